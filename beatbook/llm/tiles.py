"""Pairwise comparison within skewed hash buckets, where one bucket may hold a third of all rows.

A large bucket is split into blocks, and each pair of blocks forms a tile. Tiles are small and are partitioned
independently, yet every pair of bucket members is covered by exactly one tile.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.llm.batches import rebatch_by_group

BLOCK_ROWS = 512
TILE_COLUMNS = ("low_block", "high_block")

_ROWS_PER_BATCH = 8192


def map_tiles(
    members: DataFrame,
    bucket_columns: Sequence[str],
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, sorted by bucket, `TILE_COLUMNS` and ``block``.

    ``members`` must contain the numeric ``bucket_columns``, ``node`` and ``bucket_size``. A tile covers all pairs
    with one member from its low block and one from its high block; in a small bucket these are the same block.
    """
    num_blocks = F.ceil(F.col("bucket_size") / block_rows).cast("int")
    with_blocks = members.select(
        "*",
        F.pmod(F.xxhash64("node"), num_blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner"),
    )
    tiled = with_blocks.withColumns(
        dict(
            zip(
                TILE_COLUMNS,
                (F.least("block", "partner"), F.greatest("block", "partner")),
            )
        )
    )
    tile_key = [*bucket_columns, *TILE_COLUMNS]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(compare, rebatch_by_group(batches, tile_key, _ROWS_PER_BATCH))

    partitioned = tiled.drop("bucket_size", "partner").repartition(*tile_key)
    return partitioned.sortWithinPartitions(*tile_key, "block").mapInArrow(
        compare_partition, schema
    )
