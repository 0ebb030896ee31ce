"""Synthetic tables for a small city, with realistic data quality issues. All names, addresses and lines are fictional."""

import csv
import io
import random
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from beatbook import schema
from beatbook.schema import INCIDENT_COLUMNS, INCIDENT_FIELDS

HEADER = ",".join(column.header for column in INCIDENT_FIELDS)
TIME_FORMAT = "%m/%d/%Y %I:%M:%S %p"
FEED_START = datetime(2026, 2, 1)

PRACTICE_SCHEMA = (
    "district bigint, primary_type string, location_description string, incident_year bigint, "
    "hour_of_day bigint, domestic boolean, domestic_str string, arrest boolean, label bigint"
)

# Sampling weight and arrest rate per type. Rates are non-monotonic, so frequency rank is a poor predictor of them.
TYPES = {
    "PILFERING": (30, 0.08),
    "SMUGGLING": (22, 0.92),
    "DAUBING": (18, 0.04),
    "BRAWLING": (14, 0.35),
    "LOITERING": (10, 0.75),
    "SWINDLING": (6, 0.15),
}
# Additive effect of each location type on the arrest probability.
LOCATION_EFFECTS = {
    "LANE": 0.0,
    "HOUSE": -0.1,
    "YARD": -0.1,
    "SCHOOL, PUBLIC, HALL": 0.0,
    'THE "OLD" MARKET': 0.5,
}

INVALID_TIMESTAMPS = (
    "",
    "unknown",
    "2024-03-07 00:05:00",
    "3/7/2024 12:05:00 AM",
    "02/29/2023 01:00:00 PM",
    "04/31/2024 01:00:00 PM",
    "03/07/2024 00:05:00 AM",
    "03/07/2024 13:05:00 PM",
    "03/07/2024 12:60:00 AM",
    "03/07/2024 12:05:60 AM",
    "03/07/2024 12:05:00 am",
    "03/07/2024 12:05:00",
    " 03/07/2024 12:05:00 AM",
    "03/07/2024 12:05:00 AM ",
    "03/07/0000 12:05:00 AM",
    "03/07/２０２４ 12:05:00 AM",
)
EDGE_CASE_VALUES = {
    # In the test time zone, the first valid timestamp falls in a DST gap and the second in a DST overlap.
    "occurred_text": (
        *INVALID_TIMESTAMPS,
        "03/10/2024 02:30:00 AM",
        "11/03/2024 01:30:00 AM",
        "01/01/2016 12:00:00 AM",
    ),
    # The last two values sort in opposite orders by code point and by UTF-16 code unit.
    "primary_type": ("", "pilfering", "PILFERING ", "null", "Ａ", "\U0001d400"),
    "location_description": (
        "",
        "--",
        " lane",
        "SCHOOL/PUBLIC  HALL",
        "CAFÉ",
        "Café",
        "CAFE",
        "A\\B",
    ),
    "offense_detail": ('said "no", left', '"', "word, " * 2_000),
    "case_number": ("MANY VICTIMS",) * 20,
    "block_address": ("", "7:7"),
    "district": (0, -3, 31),
    "incident_year": (0, 1999, 2**31 - 1),
    "x_coordinate": (0, -5, 2**31 - 1),
    "latitude": (float("nan"), 0.0, -0.0),
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


@dataclass(frozen=True)
class CityDataset:
    """In-memory rows for each table in a data directory."""

    incidents: list[dict] = field(default_factory=list)
    lines: list[dict] = field(default_factory=list)
    changes: list[dict] = field(default_factory=list)
    predictions: list[dict] = field(default_factory=list)
    practice: list[dict] = field(default_factory=list)

    def write(self, data_dir: Path) -> str:
        """Write each table as Parquet and return the directory path."""
        write_parquet(
            self.incidents, schema.INCIDENT_SCHEMA, data_dir / "incidents.parquet"
        )
        write_parquet(
            self.lines, schema.EXPORT_LINE_SCHEMA, data_dir / "incident_csv.parquet"
        )
        write_parquet(
            self.changes, schema.CHANGE_SCHEMA, data_dir / "incident_changes.parquet"
        )
        write_parquet(
            self.predictions,
            schema.PREDICTION_SCHEMA,
            data_dir / "prediction_log.parquet",
        )
        write_parquet(
            self.practice, PRACTICE_SCHEMA, data_dir / "practice_incidents.parquet"
        )
        return str(data_dir)


def build_arrow_table(rows: list[dict], schema_ddl: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema like ``"a int, b string"``. Missing fields become null."""
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema_ddl.split(","))
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_parquet(rows: list[dict], schema_ddl: str, path: Path) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(rows, schema_ddl), path)


def format_csv_line(fields) -> str:
    """Format the fields as a well-formed CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def record_line(record: dict) -> str:
    """Format an incident as a CSV export line."""
    return format_csv_line(record.get(name) for name in INCIDENT_COLUMNS)


def build_city(size: int = 3_000, seed: int = 7) -> CityDataset:
    """Generate all tables for a dataset of approximately ``size`` incidents."""
    rng = random.Random(seed)
    unique_incidents = _generate_incidents(rng, size, first_id=-20)
    practice = [
        {
            **row,
            "hour_of_day": i % 24,
            "domestic_str": str(row["domestic"]).lower(),
            "label": int(row["arrest"]),
        }
        for i, row in enumerate(_generate_incident(rng, 0) for _ in range(200))
    ]
    practice[0]["primary_type"] = "ONLY IN PRACTICE"
    return CityDataset(
        _add_duplicates(rng, unique_incidents),
        _generate_csv_lines(rng, unique_incidents),
        _add_duplicates(rng, _generate_changes(rng, unique_incidents)),
        _add_duplicates(rng, _generate_predictions(rng, unique_incidents)),
        practice,
    )


def _generate_incident(rng: random.Random, incident_id: int) -> dict:
    (primary_type,) = rng.choices(list(TYPES), [weight for weight, _ in TYPES.values()])
    location = rng.choice(list(LOCATION_EFFECTS))
    district = rng.randint(1, 5)
    domestic = rng.random() < 0.2
    occurred_at = datetime(2019, 1, 1) + timedelta(
        days=rng.randrange(7 * 365), minutes=30 * rng.randrange(48)
    )
    return {
        "incident_id": incident_id,
        "case_number": f"C{rng.randrange(20_000)}",
        "occurred_text": occurred_at.strftime(TIME_FORMAT),
        "block_address": (
            "1 BUSY SQUARE"
            if rng.random() < 1 / 3
            else f"{rng.randrange(150)} QUIET WALK"
        ),
        "offense_code": f"0{primary_type[:2]}{rng.randrange(3)}",
        "primary_type": primary_type,
        "offense_detail": "PLAIN",
        "location_description": location,
        "arrest": rng.random()
        < TYPES[primary_type][1] + LOCATION_EFFECTS[location] + 0.1 * domestic,
        "domestic": domestic,
        "beat": district * 100 + rng.randrange(4),
        "district": district,
        "ward": rng.randint(1, 9),
        "community_area": None,
        "class_code": "06",
        "x_coordinate": int(rng.gauss(13_000 + 1_000 * district, 900)),
        "y_coordinate": int(rng.gauss(16_000, 1_500)),
        "incident_year": occurred_at.year,
        "updated_text": "01/02/2026 03:45:00 AM",
        "latitude": round(rng.uniform(-39, -38), 4),
        "longitude": round(rng.uniform(-132, -131), 4),
        "point_text": "(-38.5, -131.5)",
    }


def _generate_incidents(rng: random.Random, size: int, first_id: int) -> list[dict]:
    rows = [_generate_incident(rng, first_id + i) for i in range(size)]
    edge_cases = [
        (name, value)
        for name in INCIDENT_COLUMNS[1:]
        for value in (None, None, None, *EDGE_CASE_VALUES.get(name, ()))
    ]
    for row, (name, value) in zip(rng.sample(rows, len(edge_cases)), edge_cases):
        row[name] = value
    rows[-1].update(dict.fromkeys(INCIDENT_COLUMNS[1:]))
    return rows


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 30)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_csv_lines(rng: random.Random, incidents: list[dict]) -> list[dict]:
    edited = [
        {**row, "arrest": not row["arrest"], "district": 9}
        for row in rng.sample(incidents, 40)
    ]
    records = (
        rng.sample(incidents, len(incidents) * 2 // 3)
        + edited
        + _generate_incidents(rng, 200, first_id=50_000)
    )
    dirty_values = (
        "",
        "n/a",
        " 7",
        "7 ",
        "+007",
        "1.5",
        "1e3",
        "TRUE",
        "t",
        "٣",
        str(2**31),
        str(2**63),
    )
    typed_columns = ("incident_id", "arrest", "domestic", "district", "incident_year")
    records += [
        {**incidents[0], name: text} for name in typed_columns for text in dirty_values
    ]
    quoted_line = record_line({**incidents[1], "offense_detail": 'a "b", c'})
    malformed_lines = [
        "",
        " ",
        HEADER,
        quoted_line + ",surplus",
        record_line(incidents[2]).replace("PLAIN", '5" BY 3"'),
    ]
    lines = [
        *map(record_line, records),
        *malformed_lines,
        *(quoted_line[:length] for length in range(1, len(quoted_line))),
    ]
    rng.shuffle(lines)
    files = {
        "a.csv": lines[40:],
        "b 2%+=.csv": lines[5:40],
        "old/é.csv": lines[:5],
        "_none.csv": [],
    }
    numbered_lines = [
        (name, *line)
        for name, body in files.items()
        for line in enumerate([HEADER, *body], start=1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(numbered_lines)
    ]


def _generate_changes(rng: random.Random, incidents: list[dict]) -> list[dict]:
    inserts = [
        {**row, "change_kind": "insert"}
        for row in _generate_incidents(rng, 600, first_id=100_000)
    ]
    inserts[200]["primary_type"] = "NEWLY OUTLAWED"
    ids = [row["incident_id"] for row in incidents[:150] + inserts[:150]] + [
        777_777
    ] * 60
    upserts = [
        {**_generate_incident(rng, rng.choice(ids)), "change_kind": kind}
        for kind in ["update"] * 500 + ["insert"] * 100 + ["restore"] * 5
    ]
    deletes = [
        {"incident_id": rng.choice(ids), "change_kind": "delete"} for _ in range(80)
    ]
    feed = inserts + upserts + deletes
    rng.shuffle(feed)
    for i, change in enumerate(feed):
        clock_skew = (
            timedelta(days=rng.uniform(-40, 40)) if rng.random() < 0.1 else timedelta()
        )
        change.update(
            change_id=i,
            changed_at=FEED_START + timedelta(hours=3 * (i // 2)) + clock_skew,
        )
    for change in rng.sample(inserts, 50):
        delay = timedelta(hours=rng.choice([-1, 5, 72]))
        change["occurred_text"] = (change["changed_at"] - delay).strftime(TIME_FORMAT)
    return [dict.fromkeys(INCIDENT_COLUMNS) | change for change in feed]


def _generate_predictions(rng: random.Random, incidents: list[dict]) -> list[dict]:
    rows = []
    for incident in rng.choices(incidents, k=500) + [
        {"incident_id": 888_888, "arrest": True}
    ]:
        label = None if incident["arrest"] is None else int(incident["arrest"])
        for model, digits in (("fine", 9), ("coarse", 1), ("Timid", 3)):
            score = round(
                min(1.0, max(0.0, rng.gauss(0.3 + 0.3 * (label or 0), 0.2))), digits
            )
            score = score / 1_000 if model == "Timid" else score
            rows.append(
                (incident["incident_id"], model, score, float(score > 0.5), label)
            )
    invalid_predictions = [
        (None, None, 1),
        (-1.0, None, 0),
        (float("nan"), 0.5, 1),
        (1.5, 1.0, 0),
        (0.5, 0.0, 2),
    ]
    rows += [(1, "fine", *values) for values in invalid_predictions]
    rows += [
        (2, "no arrests", 0.2, 0.0, 0),
        (3, "only arrests", 0.5, 0.0, 1),
        (4, "always fails", None, None, 1),
    ]
    columns = ("incident_id", "model_name", "score", "prediction", "label")
    return [
        dict(
            zip(columns, row),
            prediction_id=i,
            scored_at=datetime(2024, 12, 1) + timedelta(rng.randrange(110)),
        )
        for i, row in enumerate(rows)
    ]
