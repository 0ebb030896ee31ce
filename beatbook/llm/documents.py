"""Helpers for reading a corpus and adding results to its rows while preserving their other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.sources.tables import table_path
from beatbook.storage.files import Location

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_TASK_BYTES = 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory.

    Text processing is expensive per byte, so a small single-file table is repartitioned to avoid running in one task.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if (size_bytes := Location(spark, path).size()) > _ROW_GROUP_BYTES or len(
        df.inputFiles()
    ) > 1:
        return df
    n_partitions = min(
        size_bytes // _SMALL_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return df.repartition(n_partitions) if n_partitions > 1 else df


def whole_text(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so Spark does not recompute or copy it per array element."""
    return F.transform(F.array(value), func)[0]


def row_key() -> Column:
    """Build a non-null key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64(F.col("doc_id").isNull(), "text").alias("digest"),
    )


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside the given columns, to avoid column name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Unpack rows nested by `packed`. Each given column replaces the original of the same name, or is appended."""
    # Evaluate in a separate select, or a reference to a temporary column could resolve to an original of the same name.
    computed = df.select(
        "row",
        F.struct(*(value.alias(name) for name, value in columns.items())).alias(
            "given"
        ),
    )
    original = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return computed.select(
        *(
            original
            | {name.lower(): F.col("given")[name].alias(name) for name in columns}
        ).values()
    )


def deduplicate_by_key(df: DataFrame, order_by: Column | str = "key") -> DataFrame:
    """Keep the first row per ``key``. Spark also applies this before the shuffle, so duplicates are dropped early."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(order_by))
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")
