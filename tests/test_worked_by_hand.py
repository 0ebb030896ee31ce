"""Tests for every deterministic query against hand-computed results on a small synthetic dataset."""

import math
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from beatbook.plans import named_queries
from tests.support.city import HEADER, CityDataset, record_line

SECONDS_PER_DAY = 86_400
CHANGES_START_TIME = datetime(2026, 2, 2)


def records(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


# The second incident is exactly 30 days after the first; the third is one second after the second.
ONE, TWO, THREE, FOUR, FIVE, SIX = records(
    "incident_id case_number occurred_text block_address primary_type location_description arrest domestic "
    "beat district incident_year x_coordinate y_coordinate",
    (
        1,
        "A",
        "01/01/2024 12:00:00 AM",
        "ELM",
        "FRAUD",
        "Bar",
        True,
        False,
        11,
        1,
        2024,
        250,
        250,
    ),
    (
        2,
        "A",
        "01/31/2024 12:00:00 AM",
        "ELM",
        "ARSON",
        "BAR.",
        False,
        True,
        11,
        1,
        2024,
        499,
        250,
    ),
    (
        3,
        "B",
        "01/31/2024 12:00:01 AM",
        "ELM",
        "FRAUD",
        "Bar",
        False,
        False,
        11,
        2,
        2024,
        500,
        500,
    ),
    (
        4,
        "C",
        "11/30/2023 12:00:00 PM",
        "ELM",
        "ARSON",
        "Park",
        True,
        False,
        21,
        2,
        2023,
        749,
        749,
    ),
    (
        5,
        None,
        "02/30/2024 01:00:00 AM",
        "OAK",
        "ARSON",
        None,
        None,
        False,
        11,
        None,
        2023,
        0,
        0,
    ),
    (6, None, None, None, None, None, False, None, None, None, None, 2_000, 2_000),
)
NEW_INCIDENT = ONE | {
    "occurred_text": "01/30/2026 12:00:00 AM",
    "incident_year": 2026,
    "block_address": "OAK",
    "arrest": False,
}
CHANGES = [
    record
    | {
        "change_id": change_id,
        "change_kind": change_kind,
        "changed_at": CHANGES_START_TIME + timedelta(seconds=offset_seconds),
    }
    for change_id, change_kind, offset_seconds, record in [
        (
            8,
            "update",
            34 * SECONDS_PER_DAY + 1,
            NEW_INCIDENT | {"incident_id": 9, "arrest": True},
        ),
        (7, "update", 33 * SECONDS_PER_DAY, THREE),
        (6, "delete", 32 * SECONDS_PER_DAY, {"incident_id": 2}),
        (5, "update", 31 * SECONDS_PER_DAY, ONE | {"primary_type": "ARSON"}),
        (
            4,
            "update",
            30 * SECONDS_PER_DAY,
            NEW_INCIDENT | {"incident_id": 7, "arrest": True},
        ),
        (
            3,
            "insert",
            4 * SECONDS_PER_DAY,
            NEW_INCIDENT
            | {"incident_id": 9, "district": None, "location_description": None},
        ),
        (
            2,
            "insert",
            2 * SECONDS_PER_DAY,
            NEW_INCIDENT | {"incident_id": 8, "primary_type": "HOAX", "arrest": True},
        ),
        *[(1, "insert", 0, NEW_INCIDENT | {"incident_id": 7})] * 2,
    ]
]
SUNDAY = datetime(2024, 3, 3, 23, 59, 59)
MONDAY = datetime(2024, 3, 4)
PREDICTIONS = records(
    "prediction_id incident_id model_name scored_at score prediction label",
    *[(1, 1, "a", SUNDAY, 0.9, 1.0, 1)] * 2,
    (2, 2, "a", SUNDAY, 0.5, 0.0, 0),
    (3, 4, "a", SUNDAY, 0.5, 0.0, 1),
    (4, 3, "a", SUNDAY, 0.1, 0.0, 0),
    (5, 5, "a", MONDAY, -1.0, None, None),
    (6, 1, "b", SUNDAY, 1.0, 1.0, 0),
    (7, 99, "b", SUNDAY, 0.2, 0.0, 0),
)
PRACTICE_ROWS = records(
    "district primary_type hour_of_day domestic_str arrest label",
    (1, "FRAUD", 3, "true", True, 1),
    (1, "DRILL", 5, "false", False, 0),
    (1, "DRILL", 6, "false", False, 0),
)
UPDATED_INCIDENT = TWO | {"location_description": "Bar, old"}
CSV_LINES = [
    {"line_id": line_no, "file_name": "a.csv", "line_no": line_no, "line_text": text}
    for line_no, text in enumerate(
        [
            HEADER,
            record_line(ONE),
            "",
            record_line(UPDATED_INCIDENT),
            '9,"cut',
            record_line(FIVE),
        ],
        1,
    )
]
# Crime types around the 100-case minimum that some queries require. Each tuple is (row count, domestic, arrest).
CASE_COUNTS_BY_TYPE = {
    "A": [(45, True, True), (15, True, False), (5, False, True), (35, False, False)],
    "B": [(99, False, True)],
    "C": [(10, False, True), (90, False, False)],
    "D": [(100, False, None)],
    "E": [(1, False, True), (3, False, False)],
}


class PartialResult(NamedTuple):
    """Expected rows for a filtered or projected subset of a large query result."""

    rows: list[tuple]
    where: str = "true"
    columns: str = "*"


BINARY_ENTROPY_ONE_THIRD = math.log2(3) - 2 / 3
TYPE_PSI = sum(
    (new / 7 - old / 10) * math.log(new / 7 / (old / 10))
    for old, new in [(3, 3), (4, 1), (2, 1), (1, 2)]
)
NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)

EXPECTED = {
    "type_distribution": [("ARSON", 3, 1), ("FRAUD", 3, 2), (None, 1, 3)],
    "location_hotspots": [("Bar", 3, 1), (None, 2, 2), ("BAR.", 1, 3), ("Park", 1, 4)],
    "yearly_trend": [(None, 1, 1), (2023, 2, 2), (2024, 4, 3)],
    "outcome_distribution": [(False, 3, 1), (True, 3, 2), (None, 1, 3)],
    "overall_arrest_rate": [(7, 3, 3, 1, 3 / 7)],
    "arrest_rate_common_types": [
        ("ARSON", 3, 0.5, 1),
        ("FRAUD", 3, 2 / 3, 2),
        (None, 1, 0, 3),
    ],
    "arrest_rate_cube": PartialResult(
        [
            (3, "ARSON", 3, 0.5),
            (3, "FRAUD", 3, 2 / 3),
            (3, None, 1, 0),
            (7, None, 7, 0.5),
        ],
        "rolled_up IN (3, 7)",
        "rolled_up, primary_type, total, arrest_rate",
    ),
    "category_index": [
        ("primary_type", "ARSON", 3, 0),
        ("primary_type", "FRAUD", 3, 1),
        ("domestic_str", "false", 5, 0),
        ("domestic_str", "true", 1, 1),
    ],
    "prepare_model_rows": [
        *[(1, datetime(2024, 1, 1), 0, 1, "FRAUD", "false", 1)] * 2,
        (2, datetime(2024, 1, 31), 0, 1, "ARSON", "true", 0),
        (3, datetime(2024, 1, 31, 0, 0, 1), 0, 2, "FRAUD", "false", 0),
        (4, datetime(2023, 11, 30, 12), 12, 2, "ARSON", "false", 1),
    ],
    "encode_new_reports": [(1, 7, 0, 0, [1.0, 0.0, 0.0, 0.0])],
    "load_with_fallback": [
        ("present", "FRAUD", "primary", 3, 2, 0, 0),
        ("present", "ARSON", "primary", 2, 1, 1, 6),
        ("missing", "FRAUD", "fallback", 1, 1, 1, 3),
        ("missing", "DRILL", "fallback", 2, 0, 0, 5.5),
    ],
    "lookup_baseline_auc": [
        ("district", 2, 3.5 / 6),
        ("primary_type", 2, 3.5 / 6),
        ("hour_of_day", 2, 4 / 6),
        ("domestic_str", 2, 4.5 / 6),
        ("all", 4, 1),
    ],
    "practice_vs_full_rates": [
        ("FRAUD", "both", 3, 1, 3 / 7, 1 / 3, 2 / 3, 1),
        ("ARSON", "full", 3, 0, 3 / 7, 0, 0.5, None),
        (None, "full", 1, 0, 1 / 7, 0, 0, None),
        ("DRILL", "practice", 0, 2, 0, 2 / 3, None, 0),
    ],
    "district_adjusted_arrest_rate": [(1, 3, 2, 4 / 3, 1.5), (2, 2, 1, 5 / 3, 0.6)],
    "monthly_district_trend": [
        (1, NOVEMBER, 0, 0, 0, None),
        (1, DECEMBER, 0, 0, 0, None),
        (1, JANUARY, 3, 2, 3, 2 / 3),
        (2, NOVEMBER, 1, 1, 1, 1),
        (2, DECEMBER, 0, 0, 1, 1),
        (2, JANUARY, 1, 0, 2, 0.5),
    ],
    "type_location_lift": [
        ("FRAUD", "Bar", 3, 2 / 3, 1.8, 5 / 3),
        ("ARSON", "BAR.", 1, 0, 0.4, 2.5),
        ("ARSON", "Park", 1, 1, 0.4, 2.5),
    ],
    "weekday_hour_profile": [
        ("FRAUD", 1, 0, 2, 2 / 3, 1),
        ("FRAUD", 3, 0, 1, 1 / 3, 0),
        ("ARSON", 3, 0, 1, 0.5, 0),
        ("ARSON", 4, 12, 1, 0.5, 1),
    ],
    "yearly_change_by_type": [
        ("FRAUD", 2023, 0, 0, None, None),
        ("FRAUD", 2024, 3, 0.75, 0, None),
        ("ARSON", 2023, 2, 1, None, None),
        ("ARSON", 2024, 1, 0.25, 2, -0.5),
    ],
    "arrest_rate_change_causes": [(2024, 0.5, 1, 0.125, -0.625)],
    "feature_information": PartialResult(
        [
            ("primary_type", 3, 2 / 3 - BINARY_ENTROPY_ONE_THIRD / 2),
            ("location_description", 4, 1 - BINARY_ENTROPY_ONE_THIRD / 2),
            ("offense_code", 1, 0),
        ],
        "feature IN ('primary_type', 'location_description', 'offense_code')",
        "feature, n_values, explained_share",
    ),
    "feature_drift": PartialResult(
        [("primary_type", 4, TYPE_PSI, 1)], "feature = 'primary_type'"
    ),
    "type_reclassifications": [("FRAUD", "ARSON", 1, 1, 0.5)],
    "block_repeat_history": [
        (4, 0, 0, None),
        (1, 0, 0, 31.5 * SECONDS_PER_DAY),
        (2, 1, 1, 30 * SECONDS_PER_DAY),
        (3, 1, 0, 1),
    ],
    "hot_block_persistence": [(2024, 4, 1, 1, 1)],
    "hotspot_regions": [(1, 1, 2, 4, 2)],
    "top_blocks_per_district": [
        (1, "ELM", 1, 3, 2 / 3, 1, "FRAUD"),
        (2, "ELM", 1, 2, 0.5, 1, "ARSON"),
    ],
    "dropped_row_audit": [
        (2024, 4, 0, 0, 0, 0, 0, 0, 4, 0, 1),
        (2023, 2, 1, 1, 0, 0, 1, 1, 1, 0, 0),
        (None, 1, 1, 1, 1, 1, 0, 1, 0, 0, 0),
    ],
    "location_spelling_variants": [
        ("Bar", 3, "BAR", "Bar", 4),
        ("BAR.", 1, "BAR", "Bar", 4),
        ("Park", 1, "PARK", "Park", 1),
    ],
    "multi_record_cases": [("A", 2, 1, 2, 1, True)],
    "profile_incident_columns": PartialResult(
        [
            ("incident_id", "bigint", 7, 0, 6, 1, 6, None),
            ("primary_type", "string", 7, 1, 2, None, None, 5),
            ("arrest", "boolean", 7, 1, 2, None, None, None),
            ("ward", "int", 7, 7, 0, None, None, None),
        ],
        "column_name IN ('incident_id', 'primary_type', 'arrest', 'ward')",
    ),
    "monthly_coverage": [
        (NOVEMBER, 1, 62 / 151, "thin"),
        (DECEMBER, 0, 0, "missing"),
        (JANUARY, 4, 240 / 151, "normal"),
    ],
    "placeholder_time_audit": [
        ("FRAUD", 3, 2 / 3, 0, 2 / 3, 2 / 3),
        ("ARSON", 2, 1, 0.5, 0.5, 0),
    ],
    "district_corrections": [
        (3, 11, 2, 1, 2 / 3, "conflicting"),
        (5, 11, None, 1, 2 / 3, "missing"),
    ],
    "validate_incident_csv": PartialResult(
        list(enumerate(["header", "ok", "empty", "ok", "open_quote", "bad_date"], 1)),
        columns="line_no, verdict",
    ),
    "load_incident_csv": PartialResult(
        [
            (1, 0, "Bar", 1),
            (2, 0, "Bar, old", 0),
            (9, None, None, None),
            (5, None, None, None),
        ],
        columns="incident_id, hour_of_day, location_description, label",
    ),
    "analytics_report": PartialResult(
        [
            ("type", "ARSON", 2, 0),
            ("type", "FRAUD", 1, 1),
            ("type", None, 1, None),
            ("overall", None, 4, 0.25),
        ],
        "report_section IN ('type', 'type_rate', 'overall')",
    ),
    "sql_district_yearbook": [
        (1, 2024, 2, 1, 1, 0.5, "ARSON", "Bar", 0),
        (None, 2023, 1, 1, 1, None, "ARSON", None, None),
        (None, None, 1, 1, 1, None, None, None, None),
    ],
    "infer_csv_schema": PartialResult(
        [
            (1, "ID", "int", 0, 0, 3, 0, 0),
            (3, "Date", "string", 0, 0, 0, 0, 3),
            (9, "Arrest", "boolean", 1, 2, 0, 0, 0),
            (13, "Ward", "string", 3, 0, 0, 0, 0),
        ],
        "field_no IN (1, 3, 9, 13)",
    ),
    "reconcile_legacy_counts": PartialResult(
        [
            ("Bar", 1, 1, True),
            ('"Bar', 1, 0, False),
            ("Bar, old", 0, 1, False),
            ("", 1, 2, False),
        ],
        "dimension = 'location'",
        "item, legacy_count, parsed_count, is_match",
    ),
    "reconcile_export_records": [
        *((incident_id, "same", None) for incident_id in (1, 5)),
        *((incident_id, "table_only", None) for incident_id in (3, 4, 6)),
        (2, "changed", "location_description"),
        (9, "export_only", None),
    ],
    "auc_by_model": [("a", 2, 2, 3.5 / 4, True), ("b", 0, 2, None, False)],
    "average_precision_by_model": [("a", 0.5, 5 / 6), ("b", 0, None)],
    "best_f1_threshold": [("a", 0.5, 2, 1, 0, 0.8, 2 / 3)],
    "calibration_table": [
        ("a", 9, 1, 0.9, 1, 0.01),
        ("a", 5, 2, 0.5, 0.5, 0.25),
        ("a", 1, 1, 0.1, 0, 0.01),
        ("b", 9, 1, 1, 0, 1),
        ("b", 2, 1, 0.2, 0, 0.04),
    ],
    "confusion_and_metrics": [
        ("a", 2, 0, 1, 1, 0.75, 5 / 6, 0.75, 11 / 15),
        ("b", 1, 1, 0, 0, 0.5, 1, 0.5, 2 / 3),
    ],
    "gains_by_decile": [
        ("a", 1, 1, 1, 0.9, 0.5, 2),
        ("a", 3, 1, 0, 0.5, 0.5, 0),
        ("a", 6, 1, 1, 0.5, 1, 2),
        ("a", 8, 1, 0, 0.1, 1, 0),
        ("b", 1, 1, 0, 1, None, None),
        ("b", 6, 1, 0, 0.2, None, None),
    ],
    "metrics_by_segment": PartialResult(
        [
            ("a", "district", "1", 1, 0, 0, 1, 1),
            ("a", "district", "2", 1, 0, 1, 0, 1),
            ("b", "district", "1", 0, 1, 0, 0, None),
            ("b", "district", None, 1, 0, 0, 0, None),
        ],
        "segment = 'district'",
    ),
    "paired_model_comparison": [("a", "b", 0, 1, 0, 0, 1)],
    "roc_curve": [
        ("a", 0.9, 1, 0, 0.5, 0, 1),
        ("a", 0.5, 2, 1, 1, 0.5, 2 / 3),
        ("a", 0.1, 2, 2, 1, 1, 0.5),
        ("b", 1, 0, 1, None, 0.5, 0),
        ("b", 0.2, 0, 2, None, 1, 0),
    ],
    "logged_label_audit": [
        ("a", "agrees", 4),
        ("a", "no_outcome", 1),
        ("b", "contradicts", 1),
        ("b", "no_incident", 1),
    ],
    "publish_yearly_table": [
        (2024, 3, 1, 1, 3),
        (2023, 2, 1, 4, 5),
        (None, 1, 0, 6, 6),
    ],
    "merge_incident_changes": PartialResult(
        [
            (1, "ARSON", True, 5),
            (3, "FRAUD", False, 7),
            (6, None, False, None),
            (7, "FRAUD", True, 4),
        ],
        "incident_id IN (1, 2, 3, 6, 7)",
        "incident_id, primary_type, arrest, last_change_id",
    ),
    "refresh_arrest_summary": [
        ("ARSON", 2023, 2, 1, 1),
        ("ARSON", 2024, 1, 1, 1),
        ("FRAUD", 2024, 1, 0, 0),
        ("FRAUD", 2026, 2, 2, 1),
        ("HOAX", 2026, 1, 1, 1),
        (None, None, 1, 0, 0),
    ],
    "incident_status_history": PartialResult(
        [
            (2, 1, False, "ARSON", False, None, datetime(2026, 3, 6)),
            (2, 2, True, None, None, datetime(2026, 3, 6), None),
            (3, 1, False, "FRAUD", False, None, None),
        ],
        "incident_id IN (2, 3, 4)",
    ),
    "stream_csv_ingest": [
        ("a.csv", 4, 1, 2, datetime(2024, 1, 1), datetime(2024, 1, 31))
    ],
    "stream_type_arrest_rates": [
        ("ARSON", 1, 1, 1),
        ("FRAUD", 3, 2, 2 / 3),
        ("HOAX", 1, 1, 1),
    ],
    "stream_arrest_followups": [(1, 7, 4, 30 * SECONDS_PER_DAY), (3, 9, None, None)],
    "stream_block_bursts": [("OAK", CHANGES_START_TIME, datetime(2026, 2, 6), 3, 1)],
    "stream_daily_district_counts": [
        (date(2026, 1, 30), 1, 2, 1, 1),
        (date(2026, 1, 30), None, 1, 0, 1),
    ],
    "stream_weekly_location_hotspots": PartialResult(
        [
            (date(2026, 1, 30), 1, "Bar", 2),
            (date(2026, 2, 4), 1, "Bar", 1),
            (date(2026, 2, 4), 2, None, 1),
        ],
        "window_start IN (DATE '2026-01-26', DATE '2026-01-30', DATE '2026-02-04')",
    ),
    "stream_model_monitor": [
        ("a", date(2024, 2, 26), 4, 0, 2, 0, 1, 1, 0.75),
        ("a", date(2024, 3, 4), 1, 1, 0, 0, 0, 0, None),
        ("b", date(2024, 2, 26), 2, 0, 1, 1, 0, 0, 0.5),
    ],
}
EXPECTED_FOR_CASE_COUNTS = {
    "arrest_rate_ranking": [
        ("A", 100, 0.5, 1),
        ("C", 100, 0.1, 2),
        ("D", 100, None, 3),
    ],
    "domestic_arrest_gap": [
        ("A", 60, 40, 0.75, 0.125, 0.625 * math.sqrt(96)),
        ("C", 0, 100, None, 0.1, None),
    ],
    "arrest_rate_groups": [
        ("A", 100, 0.5, "high"),
        ("B", 99, 1, "high"),
        ("C", 100, 0.1, "low"),
        ("E", 4, 0.25, "low"),
    ],
}

SMALL_CITY = CityDataset(
    [ONE, ONE, TWO, THREE, FOUR, FIVE, SIX],
    CSV_LINES,
    CHANGES,
    PREDICTIONS,
    PRACTICE_ROWS,
)


def normalize_rows(rows) -> list[str]:
    def round_if_numeric(value):
        return round(value, 9) + 0.0 if type(value) in (int, float) else value

    return sorted(str([round_if_numeric(value) for value in row]) for row in rows)


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return SMALL_CITY.write(tmp_path_factory.mktemp("small"))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, small_dir, name):
    expected_rows, predicate, columns = (
        EXPECTED[name]
        if isinstance(EXPECTED[name], PartialResult)
        else PartialResult(EXPECTED[name])
    )
    actual_df = (
        named_queries()[name](spark, small_dir)
        .filter(predicate)
        .select(columns.split(", "))
    )
    assert normalize_rows(actual_df.collect()) == normalize_rows(expected_rows)


@pytest.mark.parametrize("name", EXPECTED_FOR_CASE_COUNTS)
def test_query_handles_crime_types_around_min_case_threshold(spark, tmp_path, name):
    cases = [
        (primary_type, *flags)
        for primary_type, groups in CASE_COUNTS_BY_TYPE.items()
        for n_rows, *flags in groups
        for _ in range(n_rows)
    ]
    incidents = records(
        "incident_id primary_type domestic arrest",
        *((incident_id, *case) for incident_id, case in enumerate(cases)),
    )
    actual_df = named_queries()[name](spark, CityDataset(incidents).write(tmp_path))
    assert normalize_rows(actual_df.collect()) == normalize_rows(
        EXPECTED_FOR_CASE_COUNTS[name]
    )
