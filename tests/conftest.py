"""Shared Spark session and dataset fixtures."""

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from beatbook.models.split import split_holdout
from beatbook.operators.skew import MAX_GROUP_ROWS_SETTING
from beatbook.session import temporary_settings
from beatbook.sources.model_rows import select_usable_rows
from beatbook.sources.tables import read_incidents
from beatbook.storage.keyed_table import ROWS_PER_RANGE_SETTING
from tests.support import plain
from tests.support.city import CityDataset, build_city


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with daylight saving, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        # Generated code processes too few rows here to benefit from the optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def city() -> CityDataset:
    return build_city()


@pytest.fixture(scope="session")
def city_dir(city, tmp_path_factory) -> str:
    return city.write(tmp_path_factory.mktemp("city"))


@pytest.fixture(scope="session")
def sides(spark, city, city_dir) -> tuple[list[dict], list[dict]]:
    """Return the city's usable rows as (train, test), using the default holdout split."""
    assigned = (
        split_holdout(select_usable_rows(read_incidents(spark, city_dir)))[0]
        .select("incident_id", "side")
        .collect()
    )
    by_id = plain.group_by_key(assigned, lambda row: row.incident_id)
    splits = plain.group_by_key(
        plain.prepare_model_rows(city.incidents),
        lambda row: by_id[row["incident_id"]].pop().side,
    )
    return splits["train"], splits["test"]


@pytest.fixture(scope="session")
def sides_without_copies(sides) -> list[list[dict]]:
    """Filter `sides` to single-row incidents, whose split assignment is stable when their values change."""
    row_counts = Counter(row["incident_id"] for split in sides for row in split)
    return [
        [row for row in split if row_counts[row["incident_id"]] == 1] for split in sides
    ]


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return CityDataset().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def as_if_large(spark):
    """Force large-scale query plans on small data: many partitions and ranges, no broadcasts, low skew threshold."""
    settings = {
        MAX_GROUP_ROWS_SETTING: 5,
        ROWS_PER_RANGE_SETTING: 800,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with temporary_settings(spark, settings):
        yield
