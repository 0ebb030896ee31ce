"""Byte-level BPE encoding and decoding, using a vocabulary in the ``tokenizer.json`` format.

No step needs a shuffle. Each task pre-tokenizes a chunk of texts into words, applies vectorised merges to the
distinct words, and gathers the token ids with Arrow. The vocabulary is read from a single file and broadcast.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.batches import (
    LETTER,
    SPACE,
    from_byte_buffers,
    to_byte_buffers,
    classify_code_points,
    to_code_points,
    iter_chunks,
)
from beatbook.llm.documents import whole_text

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"

# Suffixes that form a separate word together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Sentinels: the rank of a pair with no merge rule, and a token id that never merges.
_NO_MERGE, _EDGE = 2**32 - 1, -1
_SHORT_WORD_BYTES = 128
# Words repeat, so larger chunks have fewer distinct words to merge per byte.
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer that builds column expressions from a broadcast vocabulary."""

    rules: Broadcast
    token_bytes: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load a local vocabulary file, or the default one in ``$TOKENIZER_DIR``. Supports only plain byte-level BPE."""
        with open(
            path
            or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY_FILE),
            encoding="utf-8",
        ) as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _build_byte_alphabet()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        rules = {
            "byte_ids": np.array(
                [vocab[character] for character in char_to_byte], np.int32
            ),
            "pairs": np.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            "merged_ids": np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            "added": added,
        }
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab
            if token.encode() not in added
        }
        id_to_bytes |= {token_id: content for content, token_id in added.items()}
        token_bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )
        return cls(
            spark.sparkContext.broadcast(rules),
            spark.sparkContext.broadcast(token_bytes),
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as token ids. Null or empty text gives an empty array; special tokens map to their own ids."""
        rules = self.rules

        @F.arrow_udf("array<int>")
        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_Encoder(**rules.value).encode, iter_chunks(texts, _CHUNK_BYTES))

        return encode(whole_text(text))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 becomes U+FFFD.
        """
        token_bytes = self.token_bytes

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _decode_batch(lists, token_bytes.value)
                for lists in iter_chunks(batches)
            )

        return F.make_valid_utf8(decode(token_ids).cast("string"))

    def round_trip(self, text: Column | str = "text", packed: bool = False) -> Column:
        """Return a struct of ``token_ids`` (an array, or binary as in `pack_token_ids`) and their ``decoded`` text.

        Equivalent to `encode` followed by `decode`, but the ids pass through one Python worker instead of two.
        """
        rules, token_bytes = self.rules, self.token_bytes

        @F.arrow_udf(
            f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
        )
        def round_trip(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for lists in map(
                _Encoder(**rules.value).encode, iter_chunks(texts, _CHUNK_BYTES)
            ):
                fields = [
                    _pack_batch(lists) if packed else lists,
                    _decode_batch(lists, token_bytes.value).cast(pa.string()),
                ]
                yield pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

        return round_trip(whole_text(text))


def with_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and their count, ``n_tokens``, for each full text. Null and empty texts have no tokens."""
    return docs.withColumn("token_ids", tokenizer.encode()).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


def pack_token_ids(token_ids: Column | str) -> Column:
    """Pack token ids as little-endian unsigned 32-bit integers, the format that training jobs memory-map."""

    @F.arrow_udf("binary")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_pack_batch, iter_chunks(batches))

    return pack(token_ids)


class _Encoder:
    """Task-local BPE encoder. ``pairs`` holds each merge's two ids packed into one integer, ordered by rank."""

    def __init__(
        self,
        byte_ids: np.ndarray,
        pairs: np.ndarray,
        merged_ids: np.ndarray,
        added: Mapping[bytes, int],
    ):
        self._byte_ids = byte_ids
        self._pairs = pd.Index(pairs)
        self._merged_ids = merged_ids
        self._added = pa.array(added.keys(), pa.binary())
        self._added_ids = np.array([*added.values()], np.int32)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, sorted(added, key=len, reverse=True))) or b"(?!)"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        data, offsets = to_byte_buffers(texts)
        added = [
            match.span()
            for bounds in pairwise(offsets)
            for match in self._added_pattern.finditer(data, *bounds)
        ]
        word_offsets = _find_word_offsets(data, offsets, added)
        words = from_byte_buffers(data, word_offsets).dictionary_encode()
        word_indices, id_matrices = zip(*self._merged(words.dictionary))
        byte_sizes = np.repeat(
            [matrix.shape[1] * 4 for matrix in id_matrices], list(map(len, id_matrices))
        )
        merged = from_byte_buffers(
            np.concatenate(id_matrices, axis=None),
            np.concatenate([[0], np.cumsum(byte_sizes)]),
        )
        ids, id_offsets = to_byte_buffers(
            merged.take(np.argsort(np.concatenate(word_indices))).take(words.indices)
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(word_offsets, offsets)] // 4, ids.view(np.int32)
        )

    def _merged(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges, yielding (word indices, token id matrix) for groups of words with equal token counts."""
        data, offsets = to_byte_buffers(words)
        byte_ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        added_indices = pc.index_in(words, self._added).fill_null(-1).to_numpy()
        lengths[added_indices >= 0] = 0
        yield np.flatnonzero(added_indices >= 0), self._added_ids[
            added_indices[added_indices >= 0], None
        ]
        for index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            yield np.array([index]), self._merge_by_heap(
                byte_ids[offsets[index] : offsets[index + 1]]
            )[None]
            lengths[index] = 0
        yield from self._merge_by_scanning(byte_ids, offsets, lengths)

    def _merge_by_scanning(
        self, byte_ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorised BPE merges to short words, longest first.

        Each word has a row of tokens padded with `_EDGE` on both sides, and a row of ranks for its adjacent pairs.
        Each iteration merges the lowest-ranked pair in every row and recomputes the two neighbouring ranks. This
        shortens the rows by one token, and words whose byte length matches the new width are added to the batch.
        """
        max_length = lengths.max(initial=0)
        words, tokens = np.empty(0, np.int64), np.empty((0, max_length + 2), np.int32)
        ranks = np.empty((0, max_length + 1), np.uint32)
        for width in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens = np.full((len(new_words), width + 2), _EDGE, np.int32)
            new_tokens[:, 1:-1] = byte_ids[offsets[new_words, None] + np.arange(width)]
            words, tokens = np.concatenate([words, new_words]), np.concatenate(
                [tokens, new_tokens]
            )
            ranks = np.concatenate(
                [ranks, self._rank(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            can_merge = min_ranks != _NO_MERGE
            yield words[~can_merge], tokens[~can_merge, 1:-1]

            words, tokens, ranks, pos, min_ranks = (
                arr.compress(can_merge, 0)
                for arr in (words, tokens, ranks, pos, min_ranks)
            )
            row = np.arange(len(pos))
            before_merge = np.arange(width + 1) < pos[:, None]
            tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            tokens[row, pos] = merged = self._merged_ids[min_ranks]
            ranks[row, pos - 1] = self._rank(tokens[row, pos - 1], merged)
            ranks[row, pos] = self._rank(merged, tokens[row, pos + 1])

    def _merge_by_heap(self, byte_ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to a long word with a min-heap, avoiding a quadratic scan. Stale entries are skipped."""
        tokens = [*byte_ids.tolist(), _EDGE]
        prev_pos = list(range(-1, len(byte_ids)))
        next_pos = list(range(1, len(tokens)))

        def get_rank(pos: int) -> int:
            return self._rank_of_pair.get(
                tokens[pos] << 32 | tokens[next_pos[pos]], _NO_MERGE
            )

        heap = sorted(get_rank(pos) << 32 | pos for pos in range(len(byte_ids)))
        while heap[0] >> 32 != _NO_MERGE:
            min_rank, pos = divmod(heapq.heappop(heap), 2**32)
            if min_rank == get_rank(pos):
                removed_pos = next_pos[pos]
                tokens[pos], tokens[removed_pos] = (
                    self._merged_ids.item(min_rank),
                    _EDGE,
                )
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) != _NO_MERGE:
                        heapq.heappush(heap, rank << 32 | changed_pos)
        return np.array([token for token in tokens if token != _EDGE], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Missing pairs get index -1, which wraps around to `_NO_MERGE`."""
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs)}


def _find_word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, added: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return the byte offsets of word boundaries. Words never span texts, and each ``added`` span is one word.

    A word is a contraction, a run of whitespace, or a run of letters, of numbers or of other symbols with an optional
    leading space. A whitespace run followed by another word excludes its last character.
    """
    code_points = to_code_points(str(data, "utf-8") + "\0\0\0")
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    added_spans = np.searchsorted(char_offsets, added)
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[np.searchsorted(char_offsets, text_offsets)] = is_boundary[
        added_spans
    ] = True

    char_class = np.minimum(classify_code_points(code_points), LETTER)
    is_space = char_class == SPACE
    is_word_start = (char_class != np.roll(char_class, 1)) & (
        np.roll(code_points, 1) != ord(" ")
    )
    is_word_start |= is_boundary | (is_space & np.roll(~is_space & ~is_boundary, -1))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    for start, end in added_spans:
        is_word_start[start + 1 : end] = False
    return char_offsets[is_word_start[: len(char_offsets)]]


def _decode_batch(lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Decode lists of token ids to bytes. Unknown ids map to the last entry of ``token_bytes``, which is empty."""
    ids, offsets = _flatten_ids(lists)
    data, token_offsets = to_byte_buffers(
        token_bytes.take(np.minimum(ids, len(token_bytes) - 1))
    )
    return from_byte_buffers(data, token_offsets[offsets])


def _pack_batch(lists: pa.Array) -> pa.Array:
    ids, offsets = _flatten_ids(lists)
    return from_byte_buffers(ids, offsets * ids.itemsize)


def _flatten_ids(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids as uint32, with nulls mapped to the maximum value, and the list offsets."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())]
    )
    return lists.flatten().fill_null(-1).to_numpy().astype("<u4"), offsets


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes represent themselves; the rest use U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    return {
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(placeholders)
        ): byte
        for byte in range(256)
    }


def _validate_byte_level_bpe(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalising, prefixes, suffixes or dropout is supported"
        )
