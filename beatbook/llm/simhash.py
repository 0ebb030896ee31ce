"""Near-duplicate detection with SimHash, using the pigeonring principle to filter candidate pairs.

A fingerprint's bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a
segment from which every chain of l consecutive segments differs in at most l * d / m bits (Qin and Xiao, 2018).
With 8 segments and 3 bits, the first two segments of that chain match, as do two of the next three. Using those
32 bits as the bucket key keeps buckets small for billions of documents, unlike the 16-bit key given by the pigeonhole
principle. Within a bucket, longer chains prune the candidates before all 64 bits are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.batches import find_group_starts, iter_chunks
from beatbook.llm.components import find_local_components, with_component_min
from beatbook.llm.documents import (
    deduplicate_by_key,
    packed,
    row_key,
    unpack_rows,
    whole_text,
)
from beatbook.llm.steps import stored, stored_step
from beatbook.llm.tiles import BLOCK_ROWS, TILE_COLUMNS, map_tiles

FINGERPRINT_BITS = 64
HASH_SEED = 42

_BUCKET_COLUMNS = ("pattern", "bits")
_SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class HammingSearchConfig:
    """Settings for matching fingerprints within a Hamming distance of ``max_distance``.

    ``segments`` does not affect the result: more segments give more, but smaller, buckets per fingerprint.
    """

    max_distance: int = 3
    segments: int = 8

    def __post_init__(self):
        if not 0 <= self.max_distance < self.segments <= FINGERPRINT_BITS:
            raise ValueError(f"need 0 <= max_distance < segments <= {FINGERPRINT_BITS}")

    def budget(self, length: int) -> int:
        """Return the number of bits allowed to differ in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def longest_chain(self, max_budget: int) -> int:
        """Return the length of the longest chain whose budget is at most ``max_budget`` bits."""
        return max(
            length
            for length in range(1, self.segments + 1)
            if self.budget(length) <= max_budget
        )

    def mask(self, start: int, length: int) -> int:
        """Return the bitmask of the chain of ``length`` segments beginning at ``start``."""
        return sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if (bit * self.segments // FINGERPRINT_BITS - start) % self.segments
            < length
        )

    def patterns(self) -> list[tuple[int, int]]:
        """Return (chain start, mask) pairs. Matching fingerprints are equal under a mask for their chain's start."""
        exact_length = self.longest_chain(0)
        one_bit_length = self.longest_chain(1)
        starts = range(self.segments if self.max_distance else 1)
        if exact_length == one_bit_length:
            return [(start, self.mask(start, exact_length)) for start in starts]
        return [
            (
                start,
                self.mask(start, one_bit_length)
                ^ self.mask(start + skipped_segment, 1),
            )
            for start in starts
            for skipped_segment in range(exact_length, one_bit_length)
        ]

    def chain_checks(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks, budget) for each nonzero budget below the maximum, with one longest-chain mask per pattern."""
        starts = [start for start, _ in self.patterns()]
        return [
            (
                np.array(
                    [self.mask(start, self.longest_chain(budget)) for start in starts],
                    np.uint64,
                ),
                budget,
            )
            for budget in range(1, self.max_distance)
        ]


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a bigint.

    A-Z is lowercased, and each shingle of ``shingle_words`` words is joined with spaces and hashed with XXH64. A bit is
    set if it is set in more than half of the hashes. A shorter text forms one shingle; a text with no words gives 0.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    @F.arrow_udf("bigint")
    def simhashes(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(texts):
            yield pa.array(map(compute_fingerprint, chunk.to_pylist()), pa.int64())

    return simhashes(whole_text(text).cast("binary"))


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: HammingSearchConfig = HammingSearchConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component, or null if all of its ids are null.
    Texts with no words have fingerprint 0 and are clustered like any others.
    """
    fingerprints = stored(
        docs.select("doc_id", simhash("text", shingle_words).alias("node")), "simhashes"
    )
    components = _smallest_in_group(
        fingerprints.select("node", F.col("doc_id").alias("value")), ring, block_rows
    )
    return fingerprints.join(components, "node").select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias("fingerprint"),
        F.col("smallest").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: HammingSearchConfig = HammingSearchConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster: the one with the smallest id, nulls last.

    Ties are broken deterministically by row values.
    """
    fingerprints = stored(
        docs.select(
            simhash("text", shingle_words).alias("node"), row_key().alias("value")
        ),
        "simhashes",
    )
    components = _smallest_in_group(fingerprints, ring, block_rows)
    canonical_keys = components.filter(F.col("value") == F.col("smallest")).select(
        F.col("value").alias("key")
    )
    deduplicated = deduplicate_by_key(
        packed(docs, key=row_key()), F.col("row").dropFields("text").cast("string")
    )
    return unpack_rows(deduplicated.join(canonical_keys, "key", "left_semi"))


@stored_step
def _smallest_in_group(
    prints: DataFrame, ring: HammingSearchConfig, block_rows: int
) -> DataFrame:
    """Deduplicate fingerprints, then return each one's minimum ``value`` and its component's minimum, ``smallest``."""
    nodes = stored(
        prints.groupBy("node").agg(F.min("value").alias("value")), "fingerprints"
    )
    return with_component_min(nodes, find_spanning_edges(nodes, ring, block_rows))


def find_spanning_edges(
    nodes: DataFrame,
    ring: HammingSearchConfig = HammingSearchConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return a sparse edge set that connects the distinct fingerprints in ``node`` as all matching pairs would."""
    masks = (
        np.array([mask for _, mask in ring.patterns()], np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucket_keys = F.array(
        *(F.col("node").bitwiseAND(F.lit(mask).cast("bigint")) for mask in masks)
    )
    members = nodes.select("node", F.posexplode(bucket_keys).alias(*_BUCKET_COLUMNS))
    bucket_sizes = members.groupBy(*_BUCKET_COLUMNS).agg(
        F.count("*").alias("bucket_size")
    )
    candidate_buckets = stored(bucket_sizes.filter(F.col("bucket_size") > 1), "buckets")
    chain_checks = ring.chain_checks()

    def find_edges(tiles: pa.RecordBatch) -> pa.RecordBatch:
        node = tiles["node"].to_numpy()
        pattern = tiles["pattern"].to_numpy()
        edges = [np.empty((2, 0), np.int64)]
        for left, right in _pairs(tiles):
            diff_bits = (node[left] ^ node[right]).view(np.uint64)
            for chain_masks, budget in chain_checks:
                within_budget = (
                    np.bitwise_count(diff_bits & chain_masks[pattern[left]]) <= budget
                )
                left = left[within_budget]
                right = right[within_budget]
                diff_bits = diff_bits[within_budget]
            is_match = np.bitwise_count(diff_bits) <= ring.max_distance
            edges.append(np.stack([node[left[is_match]], node[right[is_match]]]))
        return pa.record_batch(
            list(find_local_components(*np.hstack(edges))), ["node", "other"]
        )

    return map_tiles(
        members.join(candidate_buckets, list(_BUCKET_COLUMNS)),
        _BUCKET_COLUMNS,
        find_edges,
        "node bigint, other bigint",
        block_rows,
    )


def _pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tiles' candidate pairs as row indices: every row with its first candidate, then its second, and so on."""
    starts = find_group_starts(tiles, [*_BUCKET_COLUMNS, *TILE_COLUMNS])
    sizes = np.diff(starts, append=len(tiles))
    block, low, high = (tiles[name].to_numpy() for name in ("block", *TILE_COLUMNS))
    high_starts = starts + np.add.reduceat(block != high, starts, dtype=np.int64)
    left = np.flatnonzero(block == low)
    right = np.maximum(left + 1, np.repeat(high_starts, sizes)[left])
    end = np.repeat(starts + sizes, sizes)[left]
    while (in_bounds := right < end).any():
        left = left[in_bounds]
        right = right[in_bounds]
        end = end[in_bounds]
        yield left, right
        right = right + 1
