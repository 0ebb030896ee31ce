"""Document fingerprints by locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

A text is parsed into short phrases, which are combined level by level until one remains. At each level, runs of a
symbol are collapsed, and deterministic coin tossing (Cole and Vishkin, 1986) chooses phrase boundaries from only a
few neighbouring symbols. Each phrase is identified by a hash of its children. A passage therefore has the same
interior phrases at any offset in any text, and an edit changes only a few hashes per level.

A fingerprint contains the root hash of the text and a weighted sample of its phrase hashes, which `likeness` uses
to estimate the similarity of two texts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.batches import to_code_points, iter_chunks, run_start_mask
from beatbook.llm.documents import bind_once, packed, unpack_rows, whole_text
from beatbook.llm.hashing import mix64

N_SLOTS = 128

_ROOT_DIGITS, _SLOT_DIGITS = 16, 4
# Four rounds reduce 64-bit hashes to six labels, so a phrase has at most 12 children.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = mix64(np.arange(16, dtype=np.uint64)) | np.uint64(1)
# Unrelated texts share many short phrases, so weights grow with the cube of the length, up to this many code points.
_INFORMATIVE_LENGTH = 16


class Phrases(NamedTuple):
    """One parse level for a batch of texts. ``start`` is a code point offset in the text; ``name`` is the phrase hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    name: np.ndarray


def with_fingerprints(docs: DataFrame, **text_columns: Column | str) -> DataFrame:
    """Add one fingerprint column per keyword argument, or by default a ``fingerprint`` column for ``text``.

    A fingerprint has 528 hex digits and depends only on the text. Empty text gives all zeros. A text that is
    duplicated in nearby rows or across the input columns is parsed only once.
    """
    text_columns = text_columns or {"fingerprint": "text"}

    @F.arrow_udf("array<string>")
    def fingerprints(*columns: pa.Array) -> pa.Array:
        encoded = pa.chunked_array(columns).dictionary_encode().combine_chunks()
        distinct = pa.concat_arrays(
            [
                _compute_fingerprints(chunk)
                for chunk in iter_chunks([encoded.dictionary])
            ]
        )
        indices = encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(indices) + 1, len(columns)), distinct.take(indices)
        )

    rows = packed(docs, prints=fingerprints(*map(whole_text, text_columns.values())))
    return unpack_rows(
        rows,
        **{name: F.col("prints")[index] for index, name in enumerate(text_columns)},
    )


def likeness(left: Column, right: Column) -> Column:
    """Estimate the weighted Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints.

    Identical texts, including empty ones, score 1. Otherwise the standard error is at most 0.05.
    """
    slot_starts = F.lit(
        list(
            range(_ROOT_DIGITS + 1, _ROOT_DIGITS + N_SLOTS * _SLOT_DIGITS, _SLOT_DIGITS)
        )
    )
    empty_slot = F.lit(b"0" * _SLOT_DIGITS)

    def extract_slots(fingerprint: Column) -> Column:
        def split_digits(digits: Column) -> Column:
            return F.transform(
                slot_starts, lambda start: F.substring(digits, start, _SLOT_DIGITS)
            )

        return bind_once(fingerprint.cast("binary"), split_digits)

    def compare_slots(left_slot: Column, right_slot: Column) -> Column:
        return F.when(left_slot != right_slot, False).when(
            left_slot != empty_slot, True
        )

    def compute_match_rate(matches: Column) -> Column:
        return F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches))

    slot_matches = F.array_compact(
        F.zip_with(extract_slots(left), extract_slots(right), compare_slots)
    )
    return F.when(left == right, 1.0).otherwise(
        bind_once(slot_matches, compute_match_rate)
    )


def compute_phrase_signatures(docs: DataFrame, min_length: int = 64) -> DataFrame:
    """Return one row per phrase of at least ``min_length`` code points.

    The columns are ``doc_id``, ``level``, ``start``, ``length`` and ``signature``. Equal signatures indicate identical
    passages, so grouping by signature locates passages shared between documents.
    """

    def extract_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_chunks([batch["text"]]):
                for level, phrases in enumerate(parse_phrases(texts), 1):
                    text_ids, starts, lengths, hashes = (
                        values[phrases.length >= min_length] for values in phrases
                    )
                    columns = [
                        batch["doc_id"].take(row_offset + text_ids),
                        np.full_like(text_ids, level),
                        starts,
                        lengths,
                    ]
                    yield pa.record_batch(
                        [*columns, hashes.view(np.int64)], column_names
                    )
                row_offset += len(texts)

    column_names = ["doc_id", "level", "start", "length", "signature"]
    rows = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    return rows.mapInArrow(
        extract_signatures,
        "doc_id bigint, level int, start int, length int, signature bigint",
    )


def parse_phrases(texts: pa.Array) -> Iterator[Phrases]:
    """Yield the phrases of all texts, level by level. Each text is parsed until it is reduced to a single phrase."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int32)
    code_points = to_code_points("".join(texts.to_pylist()))
    hashes = mix64(code_points.astype(np.uint64))
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    starts = np.arange(len(code_points), dtype=np.int32) - np.repeat(
        np.cumsum(lengths, dtype=np.int32) - lengths, lengths
    )
    while len(hashes):
        boundaries, hashes = _collapse_runs(text_ids, hashes)
        text_ids = text_ids[boundaries]
        starts = starts[boundaries]
        boundaries = np.flatnonzero(
            _find_phrase_starts(hashes, run_start_mask(text_ids))
        )
        text_ids = text_ids[boundaries]
        starts = starts[boundaries]
        hashes = _hash_phrases(hashes, boundaries)
        is_first = run_start_mask(text_ids)
        is_last = np.roll(is_first, -1)
        yield Phrases(
            text_ids,
            starts,
            np.where(is_last, lengths[text_ids], np.roll(starts, -1)) - starts,
            hashes,
        )
        if (is_root := is_first & is_last).any():
            text_ids = text_ids[~is_root]
            starts = starts[~is_root]
            hashes = hashes[~is_root]


def _collapse_runs(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a start index and hash for each run of equal symbols. Coin tossing requires adjacent symbols to differ."""
    run_starts = np.flatnonzero(run_start_mask(text_ids, hashes))
    run_lengths = np.diff(run_starts, append=len(hashes))
    hashes = hashes[run_starts]
    repeated = np.flatnonzero(run_lengths > 1)
    hashes[repeated] = mix64(hashes[repeated] + run_lengths[repeated].astype(np.uint64))
    return run_starts, hashes


def _find_phrase_starts(hashes: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return a mask of phrase starts: the first symbol of each text and each local maximum of the labels.

    Each coin-tossing round relabels a symbol with the index and value of the lowest bit in which it differs from its
    predecessor. Adjacent labels remain distinct, while b-bit labels shrink to about log b bits.
    """
    labels = hashes
    text_starts = np.flatnonzero(is_first)
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        labels = 2 * np.bitwise_count(~diff_bits & (diff_bits - 1)) + (
            (labels & diff_bits & -diff_bits) != 0
        )
    is_local_max = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    return is_first | (is_local_max & ~np.roll(is_first, -1))


def _hash_phrases(hashes: np.ndarray, phrase_starts: np.ndarray) -> np.ndarray:
    positions = np.arange(len(hashes)) - np.repeat(
        phrase_starts, np.diff(phrase_starts, append=len(hashes))
    )
    prefix_sums = np.cumsum(hashes * _POSITION_MULTIPLIERS[positions])[
        np.append(phrase_starts[1:], len(hashes)) - 1
    ]
    return mix64(np.diff(prefix_sums, prepend=np.uint64(0)))


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    """Compute a hex fingerprint for each text.

    Phrases are hashed into slots. Each slot keeps a 16-bit tag for the phrase with the lowest hash-to-weight ratio.
    """
    root_hashes = np.zeros(len(texts), ">u8")
    slot_mins = np.full(len(texts) * N_SLOTS, 1 << 62)
    for phrases in parse_phrases(texts):
        root_hashes[phrases.text] = phrases.name
        hashes = (phrases.name >> np.uint64(1)).view(np.int64)
        sampling_hash = hashes >> 24
        slot = (hashes >> 16) % N_SLOTS
        tag = np.maximum(hashes & 0xFFFF, 1)
        capped_length = np.minimum(phrases.length, _INFORMATIVE_LENGTH)
        priority = (
            sampling_hash / (capped_length * capped_length * capped_length)
        ).astype(np.int64)
        np.minimum.at(slot_mins, phrases.text * N_SLOTS + slot, priority << 16 | tag)
    tags = (slot_mins & 0xFFFF).astype(">u2")
    rows = np.hstack(
        [part.view(np.uint8).reshape(len(texts), -1) for part in (root_hashes, tags)]
    )
    return pa.array([row.tobytes().hex() for row in rows], pa.string())
