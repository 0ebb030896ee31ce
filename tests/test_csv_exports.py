"""Tests for reading, validating and loading CSV exports. All malformed lines are synthetic."""

import bz2
import csv
import gzip
import random
from collections import Counter
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from beatbook.functions.csv_lines import has_all_fields, parse_text_fields
from beatbook.jobs.loading import (
    load_with_inferred_schema,
    load_export,
    validate_export,
)
from beatbook.schema import INCIDENT_COLUMNS
from beatbook.session import temporary_settings
from beatbook.sources import csv_export
from beatbook.sources.csv_export import (
    parse_records,
    read_export,
    read_headers,
    read_lines,
    read_numbered_lines,
)
from beatbook.sources.csv_layouts import HeadedFiles, read_by_header
from beatbook.sources.tables import read_export_lines
from beatbook.storage.table import StoredTable
from tests.support.city import HEADER, format_csv_line, record_line
from tests.support.compare import create_dataframe, collect_rows

N_FIELDS = len(INCIDENT_COLUMNS)


def create_lines_df(spark, lines):
    return create_dataframe(
        spark, [{"line_text": line} for line in lines], "line_text string"
    )


def write_files(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def assert_split_like_python(spark, lines):
    fields_df = create_lines_df(spark, lines).select(
        parse_text_fields(F.col("line_text"))
    )
    actual = collect_rows(
        fields_df.select(
            F.array(*INCIDENT_COLUMNS).alias("fields"),
            has_all_fields().alias("complete"),
        )
    )
    for line, row in zip(lines, actual, strict=True):
        expected = next(csv.reader([line]))
        assert row["fields"] == [
            value or None for value in (expected + [""] * N_FIELDS)[:N_FIELDS]
        ], repr(line)
        assert row["complete"] == (len(expected) == N_FIELDS), repr(line)


def test_parsing_random_and_truncated_lines_matches_python_csv(spark):
    rng = random.Random(1)
    lines = []
    for _ in range(5_000):
        n_fields = rng.choice([2, 21, 22, 22, 23])
        line = format_csv_line(
            "".join(rng.choices('a1 ,""\\#é\t\r\0', k=rng.randrange(4)))
            for _ in range(n_fields)
        )
        lines += [line, line[: rng.randint(1, len(line))]]
    assert_split_like_python(spark, lines)


def test_quotes_inside_unquoted_fields_are_literal(spark):
    assert_split_like_python(
        spark, ['1,5" nail,x', '1,a""b,x', '1, "a,b",x', '1,a"', '1,a""', 'a"b,"c,d"']
    )


def test_long_lines_are_not_truncated(spark):
    long_text = 'he said "stop", twice; ' * 5_000
    lines = [
        format_csv_line([1, long_text, *range(20)]),
        format_csv_line([1, long_text])[:-30],
        "7," * 30_000,
        f'1,"{"," * 2_000}',
    ]
    assert_split_like_python(spark, lines)


def test_parser_tolerates_malformed_quotes_and_delimiters(spark):
    prefixes = (
        "".join(chars)
        for length in range(7)
        for chars in product('a ,"', repeat=length)
    )
    lines_df = create_lines_df(spark, prefixes).select(
        F.concat("line_text", F.repeat(F.lit(","), 2_000)).alias("line_text")
    )
    assert (
        len(collect_rows(parse_records(lines_df).select("incident_id")))
        == lines_df.count()
    )


@pytest.mark.parametrize(
    ("column", "readings"),
    [
        (
            "district",
            {
                "007": 7,
                "+7": 7,
                "-7": -7,
                " 7": None,
                "7 ": None,
                "7.0": None,
                "٧": None,
                "2147483648": None,
            },
        ),
        ("incident_id", {str(2**63 - 1): 2**63 - 1, str(2**63): None, "n/a": None}),
        (
            "arrest",
            {
                "true": True,
                "FALSE": False,
                "True": True,
                "t": None,
                "1": None,
                "true ": None,
            },
        ),
        (
            "latitude",
            {"-38.25": -38.25, "4": 4.0, "1E-3": 0.001, "NaN": None, "1d": None},
        ),
        ("offense_code", {"0070": "0070", " 1 ": " 1 ", "": None}),
    ],
)
def test_values_invalid_for_column_type_parse_to_null(spark, column, readings):
    records_df = parse_records(
        create_lines_df(spark, [record_line({column: text}) for text in readings])
    )
    assert [row[column] for row in collect_rows(records_df)] == list(readings.values())


def test_read_export_handles_compression_bom_and_carriage_returns(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f"\ufeff{HEADER}\r\n1,A\r\n\r\n{HEADER}\r\n2,B\rb".encode()
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n3,C\n".encode()))
    records_df = read_export(spark, str(tmp_path)).select("incident_id", "case_number")
    assert sorted(records_df.collect()) == [(1, "A"), (2, "B\rb"), (3, "C")]


def test_read_export_warns_on_header_mismatch(spark, tmp_path, caplog):
    (tmp_path / "usual.csv.gz").write_bytes(
        gzip.compress(f"\ufeff{HEADER}\r\n1,A".encode())
    )
    (tmp_path / "6% columns.csv").write_text(
        "District,Date,Arrest,Domestic,Primary Type,Year\n"
    )
    read_export(spark, str(tmp_path))
    assert len(caplog.records) == 1 and "6% columns.csv" in caplog.text


def test_read_by_header_handles_reordered_and_extra_columns_and_repeated_headers(
    spark, tmp_path
):
    header = "Arrest,Remark,Location Description,District,Label"
    (tmp_path / "a.csv").write_text(
        f'{header}\nTRUE,x,"A, ""B""",007,1\n{header}\n\nn/a,y\n'
    )
    first, second = collect_rows(read_by_header(spark, str(tmp_path)).orderBy("Remark"))
    known_fields = {"arrest": True, "location_description": 'A, "B"', "district": 7}
    assert first == dict.fromkeys(INCIDENT_COLUMNS) | known_fields | {
        "Remark": "x",
        "Label_": 1,
    }
    assert second == dict.fromkeys(INCIDENT_COLUMNS) | {"Remark": "y", "Label_": None}


def test_load_merges_schemas_by_column_name_and_infers_types(spark, tmp_path, caplog):
    files = {
        "a/1.csv": f'n,flag,big,x.y,N\n007,TRUE,1,-0.0,1 \n7,true,{2**31},0,"open, quote\n',
        "b/1.csv": f"x.y,n,never,n\n{2**63},-3,,ignored,surplus\n1.5\n",
        "c/usual.csv": HEADER,
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_text(text)
    actual = load_with_inferred_schema(
        spark, str(tmp_path / "in"), str(tmp_path / "table")
    ).collect()
    assert actual == [
        *((name, 1, "string", 4, 0, 0, None, None) for name in HEADER.split(",")),
        ("n", 2, "int", 4, 3, 2, -3, 7),
        ("flag", 1, "boolean", 4, 2, 1, None, None),
        ("big", 1, "bigint", 4, 2, 2, 1, 2**31),
        ("x.y", 2, "double", 4, 4, 3, 0, 2**63),
        ("N", 1, "string", 4, 2, 2, None, None),
        ("never", 1, "string", 4, 0, 0, None, None),
    ]
    assert [name in caplog.text for name in files] == [True, True, False]


def test_headers_are_read_without_full_scan(spark, tmp_path, monkeypatch):
    input_dir = write_files(tmp_path, {"a.csv": b"x,y\n1,2\n", "b.csv": b"y\n3\n"})
    error_column = (
        F.raise_error(F.concat(F.lit("scanned "), "value"))
        .cast("string")
        .alias("line_text")
    )
    monkeypatch.setattr(csv_export, "_line_text", lambda: error_column)
    assert HeadedFiles.at(spark, input_dir).n_files == {"x": 1, "y": 2}


@pytest.mark.parametrize("files_to_open", [100, 1], ids=["opened", "scanned"])
def test_edge_case_files_yield_same_headers_and_records_when_opened_or_scanned(
    spark, tmp_path, monkeypatch, files_to_open
):
    contents = {
        "6% é+#?.csv": "\ufeffé\r\n1\r\n1\r\né\r\n".encode(),
        "empty.csv": b"",
        "empty.csv.gz": gzip.compress(b""),
        "only mark.csv": "\ufeff".encode(),
        "only header.csv": b"a",
        "blank start.csv": b"\nb\n",
        "returns.csv": b"c\r\r\n2",
        "packed.csv.bz2": bz2.compress(b"d\n3\n"),
        "long.csv": ("ee\n" + "é" * 5_000).encode(),
        "file_name=x%2F y/part-0": b"",
        "file_name=x%2F y/part-1": b"f\n4\n\n",
        "file_name=x%2F y/part-2": b"5\nf\n",
    }
    input_dir = write_files(tmp_path, contents)
    monkeypatch.setattr(csv_export, "_FILES_TO_OPEN", files_to_open)
    lines_df = read_lines(spark, input_dir)
    headers = dict(read_headers(lines_df).collect())
    assert headers.keys() == {line.export for line in lines_df.collect()}
    assert sorted(headers.values()) == ["", "a", "c\r", "d", "ee", "f", "é"]
    records = [
        "".join(filter(None, row))
        for row in HeadedFiles.at(spark, input_dir).text.collect()
    ]
    assert sorted(records) == ["", "1", "1", "2", "3", "4", "5", "é" * 5_000]


@pytest.mark.parametrize(
    "header", [b"a," * 5_000, "é".encode("latin-1")], ids=["long", "not UTF-8"]
)
def test_header_bytes_are_preserved(spark, tmp_path, header):
    headers_df = read_headers(
        read_lines(spark, write_files(tmp_path, {"a.csv": header + b"\n1\n"}))
    )
    assert headers_df.select(F.col("header").cast("binary")).collect() == [(header,)]


def test_directory_of_empty_files_has_no_columns(spark, tmp_path):
    assert load_with_inferred_schema(
        spark, write_files(tmp_path / "in", {"a.csv": b""}), str(tmp_path / "table")
    ).isEmpty()


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    files = {
        "a 1.csv": [f"a{i}" * (i % 3) for i in range(1, 900)],
        "b.csv": ["b1", "b2"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        actual = sorted(read_numbered_lines(spark, str(tmp_path)).collect())
    expected = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    assert actual == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_load_export_stores_all_columns_and_is_idempotent(spark, tmp_path):
    record = {
        "incident_id": 1,
        "occurred_text": "10/10/1582 12:30:00 AM",
        "arrest": True,
        "domestic": False,
    }
    source_path = tmp_path / "a.csv"
    table_path = str(tmp_path / "table")
    source_path.write_text(f"{HEADER}\n{record_line(record)}\n")
    load_export(spark, str(source_path), table_path)
    derived = {
        "occurred_at": datetime(1582, 10, 10, 0, 30),
        "hour_of_day": 0,
        "domestic_str": "false",
        "label": 1,
    }
    assert collect_rows(load_export(spark, str(source_path), table_path)) == [
        dict.fromkeys(INCIDENT_COLUMNS) | record | derived
    ]

    with pytest.raises(AnalysisException):
        load_export(spark, str(tmp_path / "missing"), table_path)
    assert StoredTable(spark, table_path).read().count() == 1


def test_validation_accounts_for_every_line(spark, city, city_dir, tmp_path):
    validation = validate_export(read_export_lines(spark, city_dir), str(tmp_path))
    verdicts = {
        row["line_id"]: row["verdict"] for row in collect_rows(validation.verdicts)
    }
    validated_lines = [
        {**line, "verdict": verdicts[line["line_id"]]} for line in city.lines
    ]
    error_codes = {
        "open_quote",
        "field_count",
        "bad_id",
        "bad_date",
        "bad_flag",
        "bad_number",
    }
    assert set(verdicts.values()) == error_codes | {"ok", "empty", "header"}

    accepted = [
        text
        for (text,) in spark.read.text(
            f"{tmp_path}/accepted", recursiveFileLookup=True
        ).collect()
    ]
    assert sorted(accepted) == sorted(
        line["line_text"] for line in validated_lines if line["verdict"] == "ok"
    )
    quarantined = collect_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").orderBy("line_id")
    )
    assert quarantined == [
        line for line in validated_lines if line["verdict"] in error_codes
    ]
    counts = {
        (row.file_name, row.verdict): row.total for row in validation.counts.collect()
    }
    assert counts == Counter(
        (line["file_name"], line["verdict"]) for line in validated_lines
    )
    with pytest.raises(FileExistsError):
        validate_export(read_export_lines(spark, city_dir), str(tmp_path))
