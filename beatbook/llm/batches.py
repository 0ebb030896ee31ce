"""Helpers for processing Arrow batches inside a task: NumPy views, and chunking to bound memory usage."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chunks of this many bytes or tokens stay in the CPU cache across repeated NumPy passes.
DEFAULT_CHUNK_SIZE = 2**18

# Code point categories returned by `classify_code_points`.
SYMBOL, SPACE, NUMBER, LETTER, CAPITAL = range(5)
# Arrow treats the four information separators as whitespace; Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)


def iter_chunks(
    arrays: Iterable[pa.Array], chunk_size: int = DEFAULT_CHUNK_SIZE
) -> Iterator[pa.Array]:
    """Yield slices of string or list arrays with about ``chunk_size`` bytes or items each, never splitting a value."""
    for values in arrays:
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        # Add a fixed per-value overhead so that chunks of empty values are also bounded.
        chunk_ids = (
            np.cumsum(lengths.fill_null(0).to_numpy() + 64, dtype=np.int64)
            // chunk_size
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(chunk_ids)), len(values)]
        ):
            yield values.slice(start, end - start)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for values in columns:
        mask[1:] |= values[1:] != values[:-1]
    return mask


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets, from 0 to the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offset buffers. This is the inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each Unicode code point as whitespace, number, uppercase letter, other letter or (otherwise) symbol."""
    categories = np.full(int(code_points.max(initial=0)) + 1, SYMBOL, np.uint8)
    unique_points = np.flatnonzero(np.bincount(code_points))
    characters = pa.array(map(chr, unique_points.tolist()), pa.string())
    predicates = {
        SPACE: pc.utf8_is_space,
        NUMBER: pc.utf8_is_numeric,
        LETTER: pc.utf8_is_alpha,
    }
    for category, predicate in predicates.items():
        categories[
            unique_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = category
    uppercase_points = unique_points[
        pc.utf8_is_upper(characters).to_numpy(zero_copy_only=False)
    ]
    categories[uppercase_points[categories[uppercase_points] == LETTER]] = CAPITAL
    categories[_SEPARATORS] = SYMBOL
    return categories[code_points]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by numeric key columns to about ``target_rows`` rows each, never splitting a group."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_starts = find_group_starts(batch, key_columns)
        split_indices = group_starts[run_start_mask(group_starts // target_rows)]
        for start, end in pairwise(split_indices):
            yield batch.slice(start, end - start)
        pending = [batch.slice(split_indices[-1])]
    yield from pending


def find_group_starts(batch: pa.RecordBatch, key_columns: Sequence[str]) -> np.ndarray:
    """Return the index of the first row in each run of equal keys."""
    return np.flatnonzero(
        run_start_mask(*(batch[name].to_numpy() for name in key_columns))
    )
