"""End-to-end tests that run CLI commands in sequence, as a user would."""

import pytest

from beatbook import cli
from beatbook.sources.formats import READERS
from beatbook.sources.tables import table_path
from tests.support.city import HEADER, record_line


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        cli.run(spark, cli.parse_arguments(list(map(str, args))))
        lines = capsys.readouterr().out.splitlines()
        return [
            [cell.strip() for cell in line.split("|")[1:-1]]
            for line in lines
            if line.startswith("|")
        ][1:]

    return run_command


@pytest.fixture
def export(city, tmp_path):
    """Create a directory with the city's incidents in one CSV export, ending in a deliberately truncated line."""
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "city.csv").write_text(
        "\n".join([HEADER, *map(record_line, city.incidents), "999999,C1"])
    )
    return export_dir


def test_validate_infer_and_reconcile_export(run, export, city_dir, tmp_path):
    assert ["city.csv", "field_count", "1"] in run(
        "validate", export, tmp_path / "checked"
    )
    assert run("infer", export)[8][:3] == ["9", "Arrest", "boolean"]
    findings = run(
        "reconcile", export, table_path(city_dir, "incidents"), tmp_path / "findings"
    )
    assert ["export_only", "NULL", "1"] in findings


def test_loaded_table_report_matches_export_report(run, export, city, tmp_path):
    run("load", export, tmp_path / "table")
    assert sorted(run("report", tmp_path / "table", "--format", "table")) == sorted(
        run("report", export)
    )
    assert run("ingest", export, tmp_path / "ingest")[0][:2] == [
        "city.csv",
        str(len(city.incidents) + 1),
    ]


def test_sql_can_query_derived_columns(run, export, city):
    n_arrests = sum(bool(row["arrest"]) for row in city.incidents)
    assert run("sql", export, "SELECT sum(label) FROM incident_reports") == [
        [str(n_arrests)]
    ]


def test_published_and_summary_counts_match_merged_table(
    spark, run, export, city_dir, tmp_path
):
    changes_path = table_path(city_dir, "incident_changes")
    run("merge", export, changes_path, tmp_path / "current")
    n_current = READERS["current"](spark, str(tmp_path / "current")).count()
    year_rows = run(
        "publish", tmp_path / "current", tmp_path / "years", "--format", "current"
    )
    summary_rows = run(
        "refresh", export, changes_path, tmp_path / "summary", "--show", 1_000
    )
    assert (
        sum(int(row[1]) for row in year_rows)
        == sum(int(row[2]) for row in summary_rows)
        == n_current
    )


def test_model_trained_on_generated_data_flags_city_types_as_unseen(
    run, city_dir, tmp_path
):
    assert len(run("generate", tmp_path / "practice", "--size", 50)) == 50
    run("deploy", tmp_path / "practice", tmp_path / "model", "--format", "parquet")
    scores = run(
        "score",
        table_path(city_dir, "incident_changes"),
        tmp_path / "model",
        tmp_path / "scores",
    )
    assert "unseen" in {row[2] for row in scores} <= {"unseen", "incomplete"}


def test_gather_lists_columns_with_inferred_types(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("Year,Note\n2024,x")
    assert [row[:3] for row in run("gather", tmp_path / "in", tmp_path / "table")] == [
        ["Year", "1", "int"],
        ["Note", "1", "string"],
    ]


def test_stream_returns_no_rows_for_empty_directory(run, tmp_path):
    (tmp_path / "feed").mkdir()
    assert run("stream", "bursts", tmp_path / "feed", tmp_path / "job") == []
    with pytest.raises(SystemExit, match="--model"):
        run("stream", "scores", tmp_path / "feed", tmp_path / "job")


def test_named_query_is_listed_and_can_be_saved(spark, run, city, city_dir, tmp_path):
    assert "share of arrests" in dict(run("queries"))["overall_arrest_rate"]
    run("query", "overall_arrest_rate", city_dir, "--save", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).first().total == len(
        city.incidents
    )
