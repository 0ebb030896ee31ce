"""Tests for stored tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from beatbook.session import PARTITION_SIZE_SETTING, temporary_settings
from beatbook.storage.keyed_table import ROWS_PER_RANGE_SETTING, KeyedTable
from beatbook.storage.scratch import (
    CHECKPOINT_DIR_SETTING,
    checkpoint_dataframe,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from beatbook.storage.table import RETAINED_COMMITS_SETTING, StoredTable
from tests.support.compare import create_dataframe


def get_input_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def create_key_value_df(spark, keys, value):
    return create_dataframe(
        spark, [{"key": key, "value": value} for key in keys], "key bigint, value int"
    )


def create_fake_cluster_session(settings):
    """Return a SparkSession stub that reports a YARN master."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="half way"):
        table.replace(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 99, "half way").isNull()
            )
        )
    assert StoredTable(spark, str(tmp_path)).read().count() == 3


def test_table_can_be_replaced_by_a_query_on_itself(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.filter("id > 0"))
    assert (original_df.count(), table.read().count()) == (3, 2)
    assert {Path(folder) for folder in table.unused_folders()} == {
        file.parent for file in get_input_paths(original_df)
    }


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    stale_head = second_writer.head()
    first_writer.replace(spark.range(3))
    with pytest.raises(FileExistsError):
        second_writer.commit(stale_head, spark.range(1).schema, [])
    assert second_writer.read().count() == 3


def test_head_returns_latest_commit(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for commit_number in range(1, 21):
        table.commit(table.head(), spark.range(1).schema, [])
        assert StoredTable(spark, str(tmp_path)).head().number == commit_number


@pytest.mark.parametrize("rows_per_range", [30, 10_000])
def test_upserts_are_preserved_across_range_splits(spark, tmp_path, rows_per_range):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    with temporary_settings(spark, {ROWS_PER_RANGE_SETTING: rows_per_range}):
        for value, keys in enumerate(
            [
                range(0, 400, 2),
                [0, None],
                range(99, 300),
                [],
                [None, 2**63 - 1, -(2**63)],
            ]
        ):
            table.upsert(create_key_value_df(spark, keys, value))
            expected |= dict.fromkeys(keys, value)
    assert sorted(table.read().collect(), key=str) == sorted(
        table.lookup(table.read(), ["value"]).collect(), key=str
    )
    assert (
        table.read().count() == len(expected)
        and dict(table.read().collect()) == expected
    )
    assert dict(table.last_upserted().collect()) == dict.fromkeys(keys, value)
    assert {row.key for row in table.read_between(150, 250).collect()} >= set(
        range(150, 251)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "keys",
    [[], [*range(3_000), 5, 5, None, None], [*range(3_000), *[5, None] * 100]],
    ids=["no rows", "few copies", "many copies"],
)
def test_removes_duplicates_and_superseded_rows_in_multi_file_range(
    spark, tmp_path, keys
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    upsert_keys = [None, *range(-40, 4_000, 3)]
    with temporary_settings(spark, {PARTITION_SIZE_SETTING: "4k"}):
        table.create_from(create_key_value_df(spark, keys, 0))
        assert sorted(table.read().collect(), key=str) == sorted(
            create_key_value_df(spark, set(keys), 0).collect(), key=str
        )
        table.upsert(
            create_key_value_df(spark, upsert_keys, None).withColumn(
                "key", F.col("key").cast("int")
            )
        )
    expected = dict.fromkeys(keys, 0) | dict.fromkeys(upsert_keys)
    assert (
        table.read().count() == len(expected)
        and dict(table.read().collect()) == expected
    )


def test_file_size_stays_bounded_as_row_count_grows(spark, tmp_path):
    max_rows_per_file = []
    for n_rows in (2_000, 20_000):
        table = KeyedTable(spark, str(tmp_path / str(n_rows)), ["id"])
        with temporary_settings(
            spark, {PARTITION_SIZE_SETTING: "4k", ROWS_PER_RANGE_SETTING: 1_000}
        ):
            table.create_from(spark.range(n_rows))
        max_rows_per_file.append(
            table.read()
            .groupBy(F.input_file_name())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max(max_rows_per_file) < 1.25 * 4096 / 8


def test_single_row_batch_reads_and_rewrites_one_range_with_sparse_keys(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    batch_df = create_key_value_df(spark, [500**6], 1)
    with temporary_settings(spark, {ROWS_PER_RANGE_SETTING: 100}):
        table.create_from(create_key_value_df(spark, [i**6 for i in range(1_000)], 0))
        original_files = set(get_input_paths(table.read()))
        lookup_files = set(get_input_paths(table.lookup(batch_df, ["value"])))
        table.upsert(batch_df)
    assert 5 <= len(original_files) <= 20 and len(lookup_files) == 1
    assert original_files - set(get_input_paths(table.read())) == lookup_files


def test_writer_deletes_own_expired_folders_and_only_lists_those_of_other_writers(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(create_key_value_df(spark, [1], 0))
    table = KeyedTable(spark, str(tmp_path), ["key"])
    version_files = [get_input_paths(table.read())[0]]
    with temporary_settings(spark, {RETAINED_COMMITS_SETTING: 2}):
        for value in range(1, 5):
            table.upsert(create_key_value_df(spark, [1], value))
            version_files += get_input_paths(table.read())
    assert [file.parents[1].exists() for file in version_files] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert set(map(Path, table.files.unused_folders())) == {
        version_files[0].parent,
        version_files[3].parent,
    }


def test_scratch_scope_deletes_checkpoints_on_exit(spark):
    def list_checkpoints():
        return set(Path(urlparse(get_shared_folder(spark)).path).rglob("rdd-*"))

    initial_checkpoints = list_checkpoints()
    with scratch_scope():
        assert (
            checkpoint_dataframe(spark.range(3)).count() == 3
            and len(list_checkpoints() - initial_checkpoints) == 1
        )
    assert list_checkpoints() == initial_checkpoints


def test_scratch_uses_shared_folder_and_scope_deletes_only_its_own_files(spark):
    unscoped_files = get_input_paths(materialize(spark.range(3), "kept"))
    with scratch_scope():
        scoped_files = get_input_paths(materialize(spark.range(3), "passing"))
    assert all(
        file.is_relative_to(urlparse(get_shared_folder(spark)).path)
        for file in unscoped_files + scoped_files
    )
    assert all(file.exists() for file in unscoped_files) and not any(
        file.exists() for file in scoped_files
    )


def test_cluster_session_requires_checkpoint_dir_setting():
    assert (
        get_shared_folder(
            create_fake_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_folder(create_fake_cluster_session({}))
