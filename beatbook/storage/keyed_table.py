"""A table with one row per key, range-partitioned so that a batch reads and rewrites only the affected ranges."""

import math
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from beatbook.functions.search import find_bucket_index, int_array_literal
from beatbook.operators.keys import null_safe_join, deduplicate_by_sort
from beatbook.operators.skew import transform_by_group_size
from beatbook.session import estimate_rows_per_partition, get_shuffle_partitions
from beatbook.storage.scratch import materialize, scratch_scope
from beatbook.storage.table import Commit, StoredTable

ROWS_PER_RANGE_SETTING = "spark.beatbook.rowsPerRange"
DEFAULT_ROWS_PER_RANGE = 2_000_000

_COMMIT_NO = "_commit_no"
_LATEST_COMMIT_NO = "_newest_commit_no"
_RANGE = "range_start"
_FILE_NO = "_file_no"
_POSITION = "_position"
# Columns that determine where a row is stored. All three are derived from its key.
_LAYOUT_COLUMNS = (_RANGE, _FILE_NO, _POSITION)
_MIN_POSITION = -(2**63)


class KeyedTable:
    """A table with one folder per range of ``position``, an integer derived from the key (default: its first column).

    Upserts are copy-on-write: they rewrite the affected ranges, so a read is a plain scan. One in `rowsPerRange` keys,
    sampled by hash, becomes a range boundary. This keeps range sizes stable as the table grows, regardless of how
    positions are distributed. Key comparison is null-safe, and null positions go to the first range.

    A write shuffles each row once, to the task that writes its file. That task drops duplicates and superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        position: Column | None = None,
    ):
        self.files = StoredTable(spark, path)
        self.key = list(key)
        self._position = (F.col(self.key[0]) if position is None else position).cast(
            "bigint"
        )

    def version(self) -> int:
        """Return the latest commit number, which increases with every write, or 0 if the table does not exist."""
        return self.files.head().number

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.files.create(
            StructType([*schema.fields, StructField(_COMMIT_NO, LongType())])
        )

    def create_from(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist, deduplicating by key.

        Rows with the same key must be exact duplicates. The keys are scanned several times before the write,
        so they should be cheap to compute.
        """
        if self.files.exists():
            return
        value_cols = [name for name in df.columns if name not in self.key]
        new_starts = (
            df.filter(self._starts_range())
            .agg(F.collect_set(self._position))
            .first()[0]
        )
        with scratch_scope():
            # Deduplicate skewed keys before the shuffle so that they do not overload a single task.
            prededuped_df = transform_by_group_size(
                df,
                self.key,
                ordinary=lambda regular_df: regular_df,
                large=lambda skewed_df: deduplicate_by_sort(
                    skewed_df, self.key, *value_cols
                ),
            )
            partitioned_df = self._in_files(
                prededuped_df,
                self._files_per_range(prededuped_df, {_MIN_POSITION, *new_starts}),
            )
            deduped_df = deduplicate_by_sort(
                partitioned_df, [*_LAYOUT_COLUMNS, *self.key], *value_cols
            ).select(*df.columns, *_LAYOUT_COLUMNS)
            self._write(Commit(), _with_commit_number(deduped_df, 1), untouched=[])

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows idempotently. ``df`` must have at most one row per key."""
        with scratch_scope():
            df, head = materialize(df, "upsert"), self.files.head()
            start_cols = (
                self._range_among(_get_range_bounds(head)),
                F.when(self._starts_range(), self._position),
            )
            affected_starts, new_starts = map(
                set, df.agg(*map(F.collect_set, start_cols)).first()
            )
            if affected_starts or not head.number:
                self._rewrite(head, df, affected_starts or {_MIN_POSITION}, new_starts)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.files.read().drop(_COMMIT_NO)

    def read_between(self, lower_bound: int, upper_bound: int) -> DataFrame:
        """Read all rows of the ranges that overlap positions ``lower_bound`` to ``upper_bound``, inclusive."""
        head = self.files.head()
        ranges = pairwise([*_get_range_bounds(head), 2**63])
        return self._read(
            head,
            {
                start
                for start, end in ranges
                if start <= upper_bound and lower_bound < end
            },
        ).drop(_COMMIT_NO)

    def lookup(self, keys_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the key and ``columns`` of the rows matching ``keys_df``, scanning only the relevant ranges."""
        head = self.files.head()
        range_starts = _get_range_bounds(head)
        if len(range_starts) > 1:
            range_starts = keys_df.agg(
                F.collect_set(self._range_among(range_starts))
            ).first()[0]
        existing_df = self._read(head, set(range_starts)).select(*self.key, *columns)
        return null_safe_join(
            existing_df, keys_df.select(self.key).distinct(), self.key, "left_semi"
        )

    def last_upserted(self) -> DataFrame:
        """Return the rows inserted or replaced by the latest commit."""
        head = self.files.head()
        written_df = self.files.read_folders(head, head.note.get("written", []))
        return written_df.filter(F.col(_COMMIT_NO) == head.number).drop(_COMMIT_NO)

    def _starts_range(self) -> Column:
        rows_per_range = int(
            self.files.spark.conf.get(
                ROWS_PER_RANGE_SETTING, str(DEFAULT_ROWS_PER_RANGE)
            )
        )
        return F.xxhash64(*self.key) % rows_per_range == 0

    def _rewrite(
        self,
        head: Commit,
        df: DataFrame,
        affected_starts: set[int],
        new_starts: set[int],
    ) -> None:
        updates_df = _with_commit_number(df, head.number + 1)
        range_starts = affected_starts | new_starts
        untouched = [
            folder
            for folder in head.folders
            if _parse_range_start(folder) not in affected_starts
        ]
        if len(untouched) < len(head.folders):
            partitioned_df = self._merged(
                updates_df, self._read(head, affected_starts), range_starts
            )
        else:
            partitioned_df = self._in_files(
                updates_df, self._files_per_range(updates_df, range_starts)
            )
        self._write(head, partitioned_df, untouched)

    def _merged(
        self, updates_df: DataFrame, existing_df: DataFrame, range_starts: set[int]
    ) -> DataFrame:
        """Merge the updates into the existing rows by key, partitioning the result with `_in_files`."""
        versions_df = updates_df.unionByName(existing_df)
        # Align the key types, since equal keys hash equally only if their types match.
        keys_df = updates_df.to(
            versions_df.select(*self.key, _COMMIT_NO).schema
        ).withColumnRenamed(_COMMIT_NO, _LATEST_COMMIT_NO)
        n_files = self._files_per_range(versions_df, range_starts)
        versions_df, keys_df = (
            self._in_files(df, n_files, for_join=True) for df in (versions_df, keys_df)
        )
        is_latest = F.isnull(_LATEST_COMMIT_NO) | (
            F.col(_COMMIT_NO) == F.col(_LATEST_COMMIT_NO)
        )
        return (
            null_safe_join(
                versions_df, keys_df, self.key, "left", within=_LAYOUT_COLUMNS
            )
            .filter(is_latest)
            .drop(_LATEST_COMMIT_NO)
        )

    def _files_per_range(self, df: DataFrame, range_starts: set[int]) -> dict[int, int]:
        """Map each range start, in ascending order, to its file count, capped at the shuffle partition count."""
        range_starts = sorted(range_starts)
        row_counts = dict(df.groupBy(self._range_among(range_starts)).count().collect())
        rows_per_file = estimate_rows_per_partition(df)
        max_files = get_shuffle_partitions(df.sparkSession)
        return {
            start: min(math.ceil(row_counts.get(start, 1) / rows_per_file), max_files)
            for start in range_starts
        }

    def _in_files(
        self, df: DataFrame, n_files: Mapping[int, int], *, for_join: bool = False
    ) -> DataFrame:
        """Add `_LAYOUT_COLUMNS` and repartition to one partition per file, bucketing by key hash within each range."""
        range_starts = list(n_files)
        file_counts = list(n_files.values())
        range_index = find_bucket_index(range_starts, self._position)
        file_offset = int_array_literal([0, *accumulate(file_counts)])[range_index]
        file_index = (
            file_offset
            + F.pmod(F.hash(*self.key), int_array_literal(file_counts)[range_index])
        ).cast("int")
        if for_join:
            # A join can reuse this shuffle only if the partitioning expression is a plain column.
            df = df.withColumn(_FILE_NO, file_index)
            file_index = F.col(_FILE_NO)
        range_start_by_file = int_array_literal(
            [start for start in range_starts for _ in range(n_files[start])]
        )
        layout_cols = {
            _RANGE: range_start_by_file[file_index],
            _FILE_NO: file_index,
            _POSITION: F.ifnull(self._position, F.lit(_MIN_POSITION)),
        }
        return df.repartitionById(sum(file_counts), file_index).withColumns(layout_cols)

    def _write(
        self, head: Commit, partitioned_df: DataFrame, untouched: list[str]
    ) -> None:
        sorted_df = partitioned_df.sortWithinPartitions(*_LAYOUT_COLUMNS).drop(
            _FILE_NO, _POSITION
        )
        written_folders = self.files.write_folders(sorted_df, _RANGE)
        self.files.commit(
            head,
            sorted_df.drop(_RANGE).schema,
            untouched + written_folders,
            written=written_folders,
        )

    def _range_among(self, range_starts: Sequence[int]) -> Column:
        return int_array_literal(range_starts)[
            find_bucket_index(range_starts, self._position)
        ]

    def _read(self, head: Commit, range_starts: Collection[int]) -> DataFrame:
        return self.files.read_folders(
            head,
            [
                folder
                for folder in head.folders
                if _parse_range_start(folder) in range_starts
            ],
        )


def _with_commit_number(df: DataFrame, commit_number: int) -> DataFrame:
    return df.withColumn(_COMMIT_NO, F.lit(commit_number).cast("bigint"))


def _get_range_bounds(head: Commit) -> list[int]:
    return sorted({_MIN_POSITION, *map(_parse_range_start, head.folders)})


def _parse_range_start(folder: str) -> int:
    return int(folder.rpartition("=")[2])
