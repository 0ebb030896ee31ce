"""Find connected components (regions) of grid cells using hierarchical tiling.

Cells are first merged within small square tiles. Only edges that cross a tile boundary remain, and
those are resolved within tiles sixteen times as wide, and so on. The number of passes thus depends on
the grid width rather than a region's diameter, and no region has to be collected into a single task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.storage.scratch import materialize

# A tile is 2**bits cells wide. The last size covers all 32-bit coordinates.
_TILE_BITS = range(6, 35, 4)
# Half of the eight neighbors, so that each adjacent pair is found once.
_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
# A cell ID packs x into the high bits and y into the low bits, so IDs sort by x and then by y.
_Y_BITS = 32


def with_regions(cells: DataFrame) -> DataFrame:
    """Add ``region_x`` and ``region_y`` to distinct cells with non-negative ``x`` and ``y``.

    Cells that share a side or a corner (8-connectivity) belong to the same region, transitively. A region is
    identified by its cell with the lowest x, with ties broken by the lowest y.
    """
    edges = materialize(_build_adjacency_edges(cells), "links")
    labeled_df = cells.withColumn("region", _encode_cell_id("x", "y"))
    for (bits,) in sorted(edges.select("tile_bits").distinct().collect()):
        mapping_df = materialize(
            _merge_within_tiles(edges.filter(F.col("tile_bits") == bits)), "merges"
        )
        labeled_df = _relabel_components(labeled_df, "region", mapping_df)
        cross_tile_edges = edges.filter(F.col("tile_bits") > bits)
        edges = _relabel_components(
            _relabel_components(cross_tile_edges, "first", mapping_df),
            "second",
            mapping_df,
        ).distinct()
    return labeled_df.select(
        *cells.columns,
        F.shiftright("region", _Y_BITS).cast("int").alias("region_x"),
        F.col("region").bitwiseAND(2**_Y_BITS - 1).cast("int").alias("region_y"),
    )


def _encode_cell_id(x_col: str, y_col: str) -> Column:
    return F.shiftleft(F.col(x_col).cast("bigint"), _Y_BITS) + F.col(y_col)


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Return one edge per pair of adjacent cells, with the smallest tile that contains both."""
    points_df = cells.select(F.col("x").cast("bigint"), F.col("y").cast("bigint"))
    x, y = F.col("x"), F.col("y")
    neighbors = (
        F.struct((x + dx).alias("next_x"), (y + dy).alias("next_y"))
        for dx, dy in _NEIGHBOR_OFFSETS
    )
    adjacent_df = points_df.select("x", "y", F.inline(F.array(*neighbors))).join(
        points_df.toDF("next_x", "next_y"), ["next_x", "next_y"], "left_semi"
    )
    differing_bits = x.bitwiseXOR(F.col("next_x")).bitwiseOR(
        y.bitwiseXOR(F.col("next_y"))
    )
    tile_bits = F.coalesce(
        *(F.when(differing_bits < 2**bits, bits) for bits in _TILE_BITS)
    )
    return adjacent_df.withColumn("tile_bits", tile_bits).select(
        _encode_cell_id("x", "y").alias("first"),
        _encode_cell_id("next_x", "next_y").alias("second"),
        "tile_bits",
        F.expr("x >> tile_bits").alias("tile_x"),
        F.expr("y >> tile_bits").alias("tile_y"),
    )


def _merge_within_tiles(edges: DataFrame) -> DataFrame:
    """Map each edge endpoint (``part``) to the ``lowest`` ID in its connected component within the tile."""

    def find_connected_components(tile_edges: pd.DataFrame) -> pd.DataFrame:
        node_ids, endpoints = np.unique(
            tile_edges[["first", "second"]].to_numpy(), return_inverse=True
        )
        src, dst = endpoints.reshape(-1, 2).T
        parent = np.arange(len(node_ids))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return pd.DataFrame({"part": node_ids, "lowest": node_ids[parent]})

    return edges.groupBy("tile_x", "tile_y").applyInPandas(
        find_connected_components, "part bigint, lowest bigint"
    )


def _relabel_components(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.withColumnRenamed("part", column), column, "left")
    return joined_df.withColumn(column, F.coalesce("lowest", column)).drop("lowest")
