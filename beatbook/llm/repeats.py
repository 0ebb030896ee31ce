"""Exact substring deduplication across a corpus, with one suffix array per shard.

Sharding is content-defined, so no duplicates are missed across shards. The *anchor* (minimizer) of a byte window is
the minimum hash of its substrings of a fixed shorter length, and a *chunk* is a range of text whose windows share an
anchor. Equal windows have equal anchors, so a shard with all chunks of an anchor contains all their occurrences.

Chunks are first shuffled as positions only. Content is fetched only for recurring anchors, and chunks with the same
anchor and 64-bit digest are deduplicated and sent to their shard with a count. Chunks of a skewed anchor that would
overflow a shard, such as one inside a common footer, are split again using longer substrings.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.llm.batches import to_byte_buffers, run_start_mask, rebatch_by_group
from beatbook.llm.documents import (
    bind_once,
    deduplicate_by_key,
    packed,
    row_key,
    unpack_rows,
)
from beatbook.llm.steps import stored, stored_step
from beatbook.llm.suffix_array import compute_permuted_lcp, build_suffix_array

SHARD_BYTES = 2**20

_CHUNK_KEY = ["anchor", "digest"]
_WINDOWS_PER_BATCH = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class _Cutting:
    """Chunking settings: ``window``-byte windows, ``gram``-byte anchor substrings, up to ``window`` windows a chunk."""

    window: int
    gram: int
    shard_pieces: int

    def finer(self) -> "_Cutting":
        """Return settings with longer, more selective anchor substrings, eventually spanning the whole window."""
        return _Cutting(
            self.window, self.window - (self.window - self.gram) // 4, self.shard_pieces
        )


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``: the duplicate UTF-8 byte ranges of each text, and the remaining bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere, in the same row or
    another; occurrences may overlap, and all are removed. Matches never cross row boundaries, so shorter texts are
    unchanged and longer exact duplicates are removed entirely. Spans are maximal and sorted, with a zero-based
    ``start`` and an exclusive ``end``. A span may split a multi-byte character, so ``kept_bytes`` is binary.
    ``shard_bytes`` does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    rows = packed(docs, key=row_key())
    content = F.coalesce("row.text", F.lit("")).cast("binary")
    texts = rows.select(
        "key", content.alias("content"), F.lit(1).cast("bigint").alias("copies")
    )
    cutting = _Cutting(
        min_bytes, max(1, min_bytes // 4), max(1, shard_bytes // (2 * min_bytes))
    )
    with_spans = rows.join(_merged_spans(texts, cutting), "key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return unpack_rows(
        with_spans,
        removed_spans=F.col("spans"),
        kept_bytes=_remove_spans(content, F.col("spans")),
    )


@stored_step
def _merged_spans(texts: DataFrame, cutting: _Cutting) -> DataFrame:
    """Return the duplicate spans for each key, merging adjacent and overlapping spans."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _find_duplicate_spans(texts, cutting).withColumn(
        "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    span_groups = spans.withColumn(
        "run", F.count_if("opens").over(window_spec)
    ).groupBy("key", "run")
    merged = span_groups.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _find_duplicate_spans(texts: DataFrame, cutting: _Cutting) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of duplicate spans, counting each row's ``content`` ``copies`` times."""
    locations = _places_of_recurring_anchors(texts, cutting)
    chunks = _distinct_pieces(texts, locations, cutting)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_group(batches, ["anchor"], cutting.shard_pieces):
            yield _search_shard(shard, cutting.window)

    shards = (
        chunks.filter(~F.col("crowded"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    spans = shards.mapInArrow(
        search_partition, "anchor bigint, digest bigint, start bigint, end bigint"
    )
    skewed = chunks.filter("crowded").select(
        F.struct(*_CHUNK_KEY).alias("key"), "content", "copies"
    )
    if not skewed.isEmpty():
        spans = spans.unionByName(
            _find_duplicate_spans(skewed, cutting.finer()).select(
                "key.*", "start", "end"
            )
        )
    return locations.join(stored(spans, "repeats"), _CHUNK_KEY).select(
        "key",
        (F.col("offset") + F.col("start")).alias("start"),
        (F.col("offset") + F.col("end")).alias("end"),
    )


@stored_step
def _places_of_recurring_anchors(texts: DataFrame, cutting: _Cutting) -> DataFrame:
    """Return ``key``, ``offset``, ``length`` and ``copies`` for each chunk that could contain a duplicate."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _split_into_chunks(batch, cutting)

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, copies bigint, offset int, length int, anchor bigint, digest bigint, twice boolean"
    eligible_texts = texts.filter(F.octet_length("content") >= cutting.window)
    locations = stored(eligible_texts.mapInArrow(chunk_partition, schema), "places")
    anchors = locations.groupBy("anchor").agg(
        F.sum(F.col("copies") + F.col("twice").cast("int")).alias("occurrences")
    )
    recurring_anchors = stored(
        anchors.filter(F.col("occurrences") > 1).select("anchor"), "anchors"
    )
    candidates = locations.join(recurring_anchors, "anchor", "left_semi")
    return candidates.groupBy("key", "offset", "length", *_CHUNK_KEY).agg(
        F.sum("copies").alias("copies")
    )


@stored_step
def _distinct_pieces(
    texts: DataFrame, places: DataFrame, cutting: _Cutting
) -> DataFrame:
    """Return each distinct chunk with its ``content``, ``copies`` and a ``crowded`` flag for skewed anchors."""
    # A chunk can be fetched from any of its locations, as long as all location fields come from the same row.
    flat = places.select(*_CHUNK_KEY, "copies", "offset", "length", "key.*").toDF(
        *_CHUNK_KEY, "copies", "offset", "length", "major", "minor"
    )
    first_location = (
        F.first(name).alias(name) for name in ("offset", "length", "major", "minor")
    )
    distinct = stored(
        flat.groupBy(*_CHUNK_KEY).agg(F.sum("copies").alias("copies"), *first_location),
        "distinct",
    )
    is_skewed = (F.col("count") > cutting.shard_pieces) & F.lit(
        cutting.gram < cutting.window
    )
    skewed_anchors = stored(
        distinct.groupBy("anchor").count().filter(is_skewed), "crowded"
    )

    key = (
        F.struct("major", "minor")
        .cast(texts.schema["key"].dataType.simpleString())
        .alias("key")
    )
    chunk = F.struct(
        *_CHUNK_KEY,
        "copies",
        F.col("count").isNotNull().alias("crowded"),
        "offset",
        "length",
    )
    to_fetch = (
        distinct.join(skewed_anchors, "anchor", "left")
        .groupBy(key)
        .agg(F.collect_list(chunk).alias("wanted"))
    )

    def extract_chunks(content: Column) -> Column:
        return F.transform(
            "wanted",
            lambda c: c.withField(
                "content", F.substring(content, c.offset + 1, c.length)
            ),
        )

    source_texts = deduplicate_by_key(texts.select("key", "content")).join(
        to_fetch, "key"
    )
    return source_texts.select(
        F.inline(bind_once(F.col("content"), extract_chunks))
    ).drop("offset", "length")


def _split_into_chunks(texts: pa.RecordBatch, cutting: _Cutting) -> pa.RecordBatch:
    """Return one row per chunk. ``twice`` flags an anchor recurring within the chunk, a possible internal duplicate."""
    data, offsets = to_byte_buffers(texts["content"])
    window = cutting.window
    changes, anchors, recurrences = _find_anchor_changes(data, cutting)
    last_window_starts = offsets[1:] - window

    starts = np.union1d(changes, offsets[:-1])
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), last_window_starts[row_idx] + 1)
    # Starts past a text's last window yield no chunk. Periodic text, whose anchor never changes, yields several.
    counts = np.maximum(0, -((starts - ends) // window))
    chunk_idx = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, row_idx = np.repeat(starts, counts) + chunk_idx * window, np.repeat(
        row_idx, counts
    )
    ends = np.minimum(np.repeat(ends, counts), starts + window) + window - 1

    view = memoryview(data)
    digests = (
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return pa.record_batch(
        {
            "key": texts["key"].take(row_idx),
            "copies": texts["copies"].take(row_idx),
            "offset": (starts - offsets[row_idx]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "anchor": anchors[np.searchsorted(changes, starts, side="right") - 1],
            "digest": np.fromiter(digests, np.uint64).view(np.int64),
            "twice": np.searchsorted(recurrences, ends - window + 1)
            > np.searchsorted(recurrences, starts + 1),
        }
    )


def _find_anchor_changes(
    data: np.ndarray, cutting: _Cutting
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, the new anchors, and the recurrences: windows that end in a
    new occurrence of an unchanged anchor. Two equal windows in one chunk always have a recurrence between them.
    """
    grams_per_window = cutting.window - cutting.gram + 1
    changes, anchors, recurrences = ([np.empty(0, np.int64)] for _ in range(3))
    prev_anchor = None
    for start in range(0, len(data) - cutting.window + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_substrings(
            data[start : start + _WINDOWS_PER_BATCH + cutting.window - 1], cutting.gram
        )
        min_hashes, covered = hashes, 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        changed = run_start_mask(min_hashes)
        changed[0], prev_anchor = min_hashes[0] != prev_anchor, min_hashes[-1]
        changes.append(start + np.flatnonzero(changed))
        anchors.append(min_hashes[changed])
        recurrences.append(
            start
            + np.flatnonzero(~changed & (hashes[grams_per_window - 1 :] == min_hashes))
        )
    return np.concatenate(changes), np.concatenate(anchors), np.concatenate(recurrences)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position, combining two possibly overlapping halves at each step."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, covered, 2**64)) + hashes[step:]
        )
        covered = covered + step
    return (hashes * np.uint64(_HASH_BASE)).view(np.int64)


def _search_shard(chunks: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of each chunk that are covered by duplicate windows.

    Suffixes that begin with the same window are adjacent in the suffix array. The window is a duplicate if their
    occurrence counts sum to at least two; a suffix whose window would extend past its chunk counts as zero.
    """
    data, offsets = to_byte_buffers(chunks["content"])
    lengths = np.diff(offsets)
    in_bounds = np.arange(len(data)) + window <= np.repeat(offsets[1:], lengths)
    suffix_array = build_suffix_array(data)
    counts = (
        np.repeat(chunks["copies"].to_numpy().clip(max=2).astype(np.int8), lengths)
        * in_bounds
    )[suffix_array]
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(data, suffix_array) < window)[suffix_array]
    )
    is_duplicate_group = np.add.reduceat(counts, group_starts, dtype=np.int64) > 1
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[
        suffix_array[
            np.repeat(is_duplicate_group, np.diff(group_starts, append=len(data)))
        ]
    ] = True

    # One-byte windows are always in bounds, so runs must also be split at chunk boundaries.
    is_duplicate &= in_bounds
    is_run_start = run_start_mask(is_duplicate)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    starts, ends = (
        starts[is_duplicate[starts]],
        np.append(starts[1:], len(data))[is_duplicate[starts]],
    )
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    spans = {
        "start": starts - offsets[row_idx],
        "end": ends + window - 1 - offsets[row_idx],
    }
    return pa.record_batch(
        {name: chunks[name].take(row_idx) for name in _CHUNK_KEY} | spans
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. Spark concatenates strings without decoding, so split characters are safe."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(content)))

    def extract_gaps(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(bind_once(content, extract_gaps), "").cast("binary")
