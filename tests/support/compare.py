"""Helpers for creating and collecting DataFrames and comparing them with DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.city import build_arrow_table


def create_dataframe(
    spark: SparkSession, rows: list[dict], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema. Missing fields become null."""
    return spark.createDataFrame(build_arrow_table(rows, schema_ddl), schema_ddl)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the query's schema and rows, ignoring row order and floating-point rounding."""
    found = df.toArrow()
    expected = run_sql(query, data_dir)
    columns = [
        (column.name, _normalize_type_name(column.type)) for column in found.schema
    ]
    expected_columns = [
        (column.name, _normalize_type_name(column.type)) for column in expected.schema
    ]
    assert columns == expected_columns, f"columns are {columns}, not {expected_columns}"
    assert len(found) == len(
        expected
    ), f"there are {len(found)} rows, not {len(expected)}"
    for row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"found {row} in place of {expected_row}"


def _normalize_type_name(arrow_type: pa.DataType) -> str:
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return value is not None, round(value, 7) if isinstance(value, float) else value

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: list(map(sort_key, row)),
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected
