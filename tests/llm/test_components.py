"""Tests for connected components and the tiling of large buckets."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from beatbook.llm.batches import iter_chunks, rebatch_by_group
from beatbook.llm.components import components
from beatbook.llm.tiles import TILE_COLUMNS, map_tiles
from beatbook.operators.bounded import create_small_dataframe
from tests.llm.support import find_connected_components
from tests.support import plain
from tests.support.compare import collect_rows


@pytest.mark.parametrize("links_per_task", [10_000, 300])
def test_components_match_reference_for_chain_star_and_random_edges(
    spark, links_per_task
):
    rng = random.Random(1)
    chain = list(pairwise(rng.sample(range(-(2**62), 0), 400)))
    star = [(2**63 - 1, leaf) for leaf in range(10_000, 10_400)]
    edges = (
        chain
        + star
        + [(rng.randrange(900), rng.randrange(900, 1_800)) for _ in range(400)]
    )
    edges_df = create_small_dataframe(
        spark, edges + edges[:9] + [(5_000, 5_000)], "node bigint, other bigint"
    )
    labels = dict(components(edges_df, links_per_task).collect())
    members = plain.group_by_key(labels, labels.get)
    assert {
        node: set(members[label]) for node, label in labels.items()
    } == find_connected_components(sum(edges, ()), edges)


def test_tiles_are_small_and_cover_each_pair_exactly_once(spark):
    members_df = spark.range(100).selectExpr(
        "0 AS bucket", "id AS node", "100 AS bucket_size"
    )
    schema = "bucket int, node bigint, block int, low_block int, high_block int"
    tiled_rows = collect_rows(
        map_tiles(members_df, ["bucket"], lambda tiles: tiles, schema, block_rows=10)
    )
    tiles = plain.group_by_key(
        tiled_rows, lambda row: tuple(row[name] for name in TILE_COLUMNS)
    )
    pair_counts = Counter(
        frozenset([first["node"], second["node"]])
        for blocks, rows in tiles.items()
        for first, second in combinations(rows, 2)
        if (first["block"], second["block"]) == blocks
    )
    assert pair_counts == Counter(map(frozenset, combinations(range(100), 2)))
    assert max(map(len, tiles.values())) < 40


def test_rebatch_splits_only_at_group_boundaries():
    keys = sorted(random.Random(2).choices(range(40), k=300) + [7] * 100)
    batches = pa.table({"key": keys}).to_batches(max_chunksize=33)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"], 20)
    ]
    assert sum(rebatched, []) == keys and len(rebatched) > 8
    assert all(previous[-1] != current[0] for previous, current in pairwise(rebatched))


def test_chunks_contain_each_value_exactly_once():
    texts = ["", "a" * 5_000, "b", *["c" * 100] * 50]
    chunks = [
        chunk.to_pylist()
        for chunk in iter_chunks([pa.array(texts), pa.array([], pa.string())], 1_000)
    ]
    assert sum(chunks, []) == texts and max(map(len, chunks)) < 10
