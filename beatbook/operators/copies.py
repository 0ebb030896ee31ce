"""Index rows with duplicate keys deterministically, regardless of partitioning or row order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.session import get_shuffle_partitions
from beatbook.storage.scratch import materialize

DUPLICATES_PER_CHUNK = 100_000


def with_duplicate_index(
    df: DataFrame, key: Column, chunk: int = DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Add ``copy_no``, a zero-based index among rows with the same key, ordered by their column values.

    Identical rows are interchangeable, so they are counted before the shuffle and exploded again afterwards.
    Rows that occur more than ``chunk`` times are exploded in chunks across multiple tasks.
    """
    counts_df = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    end = F.sum("_copies").over(Window.partitionBy(key).orderBy(df.columns))
    ranges_df = materialize(
        counts_df.withColumns({"_first": end - F.col("_copies"), "_last": end - 1}),
        "copies",
    )
    exceeds_chunk_size = F.col("_copies") > chunk
    if not ranges_df.filter(exceeds_chunk_size).isEmpty():
        chunks_df = (
            ranges_df.filter(exceeds_chunk_size)
            .withColumn(
                "_first", F.explode(F.sequence("_first", "_last", F.lit(chunk)))
            )
            .withColumn("_last", F.least("_last", F.col("_first") + chunk - 1))
            .repartition(get_shuffle_partitions(df.sparkSession), key, "_first")
        )
        ranges_df = ranges_df.filter(~exceeds_chunk_size).unionByName(chunks_df)
    return ranges_df.select(
        *df.columns, F.explode(F.sequence("_first", "_last")).alias("copy_no")
    )
