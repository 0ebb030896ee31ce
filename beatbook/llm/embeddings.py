"""Near-duplicate vector detection: cross-polytope LSH candidates, verified by exact cosine similarity.

Identical vectors are first deduplicated into one node. Bucket keys are then shuffled without their vectors, which are
joined back only for buckets with candidate pairs. A pair that collides in several buckets is counted in the first.
Pairs are never shuffled: each task emits one row per node, with a link count and one edge that preserves connectivity.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.batches import find_group_starts, iter_chunks
from beatbook.llm.components import find_local_components, with_component_min
from beatbook.llm.cross_polytope import CrossPolytopeLSH
from beatbook.llm.documents import packed, unpack_rows
from beatbook.llm.steps import stored, stored_step
from beatbook.llm.tiles import BLOCK_ROWS, TILE_COLUMNS, map_tiles

_BUCKET_COLUMNS = ("scope", "table", "code")


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    hashing: CrossPolytopeLSH = CrossPolytopeLSH(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``vec_id``, ``embedding`` and ``label``.

    Two rows are linked if they have the same label and dimension, collide in an LSH bucket, and have a double-precision
    cosine similarity of at least ``min_cosine``. Identical vectors, and thus duplicate rows, always link. A row has no
    links if its label is null or its vector is null, empty, zero or contains a null or non-finite element.

    ``n_links`` counts the other directly linked rows. ``component_id`` is the smallest id in the connected component,
    including the row's own, and ``kept`` flags the rows with that id. Null ids sort last.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    rows = packed(
        vectors,
        vec_id=F.col("vec_id"),
        label=F.col("label"),
        embedding=F.col("embedding"),
    )
    valid_rows = rows.filter(
        F.col("label").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    )
    clusters = _vector_groups(valid_rows.drop("row"), min_cosine, hashing, block_rows)
    component_id = F.coalesce("smallest", "vec_id").cast("bigint")
    return unpack_rows(
        rows.join(clusters, ["label", "embedding"], "left"),
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("vec_id")),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


@stored_step
def _vector_groups(
    rows: DataFrame, min_cosine: float, hashing: CrossPolytopeLSH, block_rows: int
) -> DataFrame:
    """Return ``n_links`` and the component's ``smallest`` id for each distinct label and vector."""
    distinct = rows.groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("value")
    )
    indexed = distinct.withColumns(
        {
            "node": F.monotonically_increasing_id(),
            "scope": F.xxhash64("label", F.size("embedding")),
            "codes": _bucket_codes(F.col("embedding"), hashing),
        }
    )
    nodes = stored(indexed, "vectors")

    def verify(tiles: pa.RecordBatch) -> pa.RecordBatch:
        return _verify_candidate_pairs(tiles, min_cosine, hashing)

    payloads = nodes.select("node", "copies", "embedding", "codes")
    members = _get_candidate_bucket_members(nodes, hashing).join(payloads, "node")
    links = stored(
        map_tiles(
            members,
            _BUCKET_COLUMNS,
            verify,
            "node bigint, other bigint, gained bigint",
            block_rows,
        ),
        "links",
    )
    link_counts = links.groupBy("node").agg(F.sum("gained").alias("gained"))
    n_links = F.col("copies") - 1 + F.coalesce("gained", F.lit(0))
    clustered = with_component_min(nodes, links).join(link_counts, "node", "left")
    return clustered.select("label", "embedding", n_links.alias("n_links"), "smallest")


def _bucket_codes(vector: Column, hashing: CrossPolytopeLSH) -> Column:
    @F.arrow_udf("array<bigint>")
    def bucket_codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in iter_chunks(batches):
            dims = pc.list_value_length(vectors).to_numpy()
            codes = np.empty((len(vectors), hashing.tables, hashing.probes), np.int64)
            for dim in np.unique(dims):
                matrix = (
                    vectors.filter(dims == dim).flatten().to_numpy().reshape(-1, dim)
                )
                codes[dims == dim] = hashing.buckets(_normalise_vectors(matrix))
            yield pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * codes[0].size, codes.ravel()
            )

    return bucket_codes(vector)


def _get_candidate_bucket_members(
    nodes: DataFrame, hashing: CrossPolytopeLSH
) -> DataFrame:
    """Return the probes of buckets that contain multiple vectors and are the home bucket of at least one."""
    probes = nodes.select(
        "node", "scope", F.posexplode("codes").alias("place", "code")
    ).select(
        "node",
        "scope",
        (F.col("place") / hashing.probes).cast("int").alias("table"),
        "code",
        (F.col("place") % hashing.probes == 0).alias("at_home"),
    )
    bucket_stats = probes.groupBy(*_BUCKET_COLUMNS).agg(
        F.count("*").alias("bucket_size"), F.max("at_home").alias("is_home")
    )
    candidate_buckets = stored(
        bucket_stats.filter(F.col("is_home") & (F.col("bucket_size") > 1)).drop(
            "is_home"
        ),
        "buckets",
    )
    return probes.join(candidate_buckets, list(_BUCKET_COLUMNS))


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, min_cosine: float, hashing: CrossPolytopeLSH
) -> pa.RecordBatch:
    """Verify the candidate pairs in these tiles by cosine similarity and return one row per linked node.

    ``other`` is the representative of the node's local component, and ``gained`` counts the rows it matched.
    """
    node, copies, table, block, low_block, high_block = (
        tiles[name].to_numpy()
        for name in ("node", "copies", "table", "block", *TILE_COLUMNS)
    )
    in_home_bucket = tiles["at_home"].to_numpy(zero_copy_only=False)
    codes = (
        tiles["codes"]
        .flatten()
        .to_numpy()
        .reshape(len(tiles), hashing.tables, hashing.probes)
    )
    values = tiles["embedding"].values.to_numpy()
    offsets = tiles["embedding"].offsets.to_numpy()

    verified_pairs = [np.empty((2, 0), np.int64)]
    for start, end in pairwise(
        [*find_group_starts(tiles, [*_BUCKET_COLUMNS, *TILE_COLUMNS]), len(tiles)]
    ):
        unit_vectors = _normalise_vectors(
            values[offsets[start] : offsets[end]].reshape(end - start, -1)
        )
        home_indices = np.flatnonzero(in_home_bucket[start:end])
        left, right = np.nonzero(
            unit_vectors[home_indices] @ unit_vectors.T >= min_cosine
        )
        left = start + home_indices[left]
        right = start + right
        pairs = np.stack([left, right])[
            :,
            (left != right)
            & (block[left] + block[right] == low_block[start] + high_block[start]),
        ]
        if not pairs.size:
            continue
        # Vectors that probe each other's home bucket collide twice. Keep the match in the lower node's home bucket.
        pairs = pairs[
            :, np.less(*node[pairs]) | ~_probes_home_bucket(*codes[pairs, table[start]])
        ]
        for earlier_table in range(table[start]):
            left_codes, right_codes = codes[pairs, earlier_table]
            pairs = pairs[
                :,
                ~(
                    _probes_home_bucket(left_codes, right_codes)
                    | _probes_home_bucket(right_codes, left_codes)
                ),
            ]
        verified_pairs.append(pairs)

    pairs = np.hstack(verified_pairs)
    linked_nodes, representatives = find_local_components(*node[pairs])
    order = np.argsort(linked_nodes)
    link_counts = np.zeros(len(linked_nodes), np.int64)
    np.add.at(
        link_counts,
        order[np.searchsorted(linked_nodes, node[pairs], sorter=order)],
        copies[pairs[::-1]],
    )
    return pa.record_batch(
        [linked_nodes, representatives, link_counts], ["node", "other", "gained"]
    )


def _probes_home_bucket(probes: np.ndarray, other_probes: np.ndarray) -> np.ndarray:
    """Return whether the first vector of each pair probes the second vector's home bucket."""
    return (probes == other_probes[:, :1]).any(axis=1)


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each vector, first scaling by its largest absolute value so the squares cannot overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
