"""Build the suffix array and permuted longest common prefix (LCP) array for one shard of a corpus.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009). A suffix is *S-type* if it sorts before the suffix starting
one symbol later, and *L-type* otherwise. An S-type suffix preceded by an L-type one is *leftmost S-type* (LMS). The LMS
suffixes are sorted using a reduced text of at most half the length, and two scans then induce the order of the rest.
"""

import numpy as np

_EMPTY_SLOT = -1
# Below this many suffixes, a plain loop is faster than vectorised NumPy calls.
_VECTORISE_THRESHOLD = 96


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of the byte array, in lexicographic order."""
    # UTF-8 never uses byte 0xFF, so there is room for the sentinel without a wider, slower dtype.
    text = np.zeros(len(data) + 1, np.min_scalar_type(int(data.max(initial=0)) + 1))
    np.add(data, 1, out=text[:-1], dtype=text.dtype)
    return _sort_suffixes(text)[1:] if len(data) else np.empty(0, np.int64)


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the previous suffix in sorted order.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous position. Only the
    remaining, irreducible positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    previous = np.full(size, size)
    previous[suffix_array[1:]] = suffix_array[:-1]
    preceding_bytes = np.concatenate([[-1], data], dtype=np.int16)
    irreducible = np.flatnonzero(
        (preceding_bytes[:-1] != preceding_bytes[previous]) | (previous == size)
    )
    predecessors = previous[irreducible]
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors, size - np.maximum(irreducible, predecessors)
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    substring_order = buckets.induce(
        lms_positions.take(text.take(lms_positions).argsort(kind="stable"))
    )
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions), dtype=np.int32)
    lms_order = lms_indices.take(
        substring_order.compress(is_lms.take(substring_order))
    ).astype(np.intp)
    reduced_text = _rank_lms_substrings(text, lms_positions, lms_order)
    if reduced_text.max() < len(reduced_text) - 1:
        lms_order = _sort_suffixes(reduced_text)
    return buckets.induce(lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. In a run of equal symbols, the symbol after the run determines the type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its rank."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    is_new = np.ones(len(lms_order), bool)
    is_new[same_length] = (
        _common_prefix_lengths(
            text, starts[same_length], starts[same_length - 1], lengths[same_length]
        )
        < lengths[same_length]
    )
    ranks = np.cumsum(is_new) - 1
    reduced_text = np.empty(
        len(lms_order), np.uint16 if ranks[-1] < 2**16 else np.uint32
    )
    reduced_text[lms_order] = ranks
    return reduced_text


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, capped at ``limits``. Compares eight bytes at a time."""
    symbols_per_word = 8 // text.itemsize
    padded = np.concatenate([text, np.zeros(symbols_per_word, text.dtype)])
    words = np.ndarray(len(text) + 1, "<u8", padded, strides=text.itemsize)

    def compute_word_lcp(
        left_offsets: np.ndarray, right_offsets: np.ndarray
    ) -> np.ndarray:
        diff_bits = words[left_offsets] ^ words[right_offsets]
        return np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // (
            8 * text.itemsize
        )

    lengths = compute_word_lcp(left, right).astype(np.int64)
    offset = symbols_per_word
    active_pairs = np.flatnonzero((lengths == offset) & (limits > offset))
    while len(active_pairs):
        word_lcp = compute_word_lcp(
            left.take(active_pairs) + offset, right.take(active_pairs) + offset
        )
        lengths[active_pairs] += word_lcp
        offset += symbols_per_word
        active_pairs = active_pairs.compress(
            (word_lcp == symbols_per_word) & (limits.take(active_pairs) > offset)
        )
    return np.minimum(lengths, limits)


class _Buckets:
    """Suffix array slots, bucketed by first symbol. S-type suffixes come last within each bucket."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        counts = np.bincount(
            2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
        )
        self._smaller_slots = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
        self._ends = np.cumsum(counts)[1::2]
        self._starts = np.concatenate([[0], self._ends[:-1]])
        # For suffix i, the bucket of suffix i - 1 if that is L-type (respectively S-type), otherwise 0.
        self._larger_before, self._smaller_before = (
            np.roll(text * type_mask, 1) for type_mask in (~is_s_type, is_s_type)
        )

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        # Suffix 0 has no predecessor, so it serves as a placeholder in slots that the first scan must skip.
        suffix_array = np.where(self._smaller_slots, 0, _EMPTY_SLOT)
        symbols = self._text[lms_positions]
        offsets = self._ends - np.cumsum(
            np.bincount(symbols, minlength=len(self._ends))
        )
        suffix_array[offsets[symbols] + np.arange(len(lms_positions))] = lms_positions
        _induce_sort(suffix_array, self._larger_before, self._starts.copy())
        np.putmask(suffix_array[1:], self._smaller_slots[1:], _EMPTY_SLOT)
        reversed_array = suffix_array[::-1].copy()
        _induce_sort(
            reversed_array, self._smaller_before, len(suffix_array) - self._ends
        )
        return reversed_array[::-1].copy()


def _induce_sort(
    suffix_array: np.ndarray, predecessor_buckets: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan the slots and, for each suffix i, insert suffix i - 1 into the next free slot of its bucket.

    All slots up to the next empty one are final, so they are processed as one batch.
    """
    slots, buckets, next_free = map(
        memoryview, (suffix_array, predecessor_buckets, bucket_heads)
    )
    position = 0
    window_size = 4 * _VECTORISE_THRESHOLD
    while position < len(suffix_array):
        window = suffix_array[position : position + window_size]
        first_empty = int((window == _EMPTY_SLOT).argmax())
        batch_size = first_empty or len(window)
        if batch_size >= _VECTORISE_THRESHOLD:
            _induce_batch(
                suffix_array, window[:batch_size], predecessor_buckets, bucket_heads
            )
        else:
            batch_size = _VECTORISE_THRESHOLD
            for suffix in slots[position : position + batch_size]:
                if bucket := buckets[suffix]:
                    slots[next_free[bucket]] = suffix - 1
                    next_free[bucket] += 1
        position = position + batch_size
        window_size = max(4 * batch_size, window_size // 2)


def _induce_batch(
    suffix_array: np.ndarray,
    suffixes: np.ndarray,
    predecessor_buckets: np.ndarray,
    bucket_heads: np.ndarray,
) -> None:
    """Induce from a batch of finalised slots. Once sorted by bucket, the new suffixes fill contiguous slot ranges."""
    buckets = predecessor_buckets.take(suffixes)
    source_indices = (buckets != 0).nonzero()[0]
    source_indices = source_indices.take(
        buckets.take(source_indices).argsort(kind="stable")
    )
    buckets = buckets.take(source_indices)
    is_boundary = np.empty(len(buckets) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    starts, ends = boundaries[:-1], boundaries[1:]
    target_buckets = buckets.take(starts).astype(np.intp)
    offsets = bucket_heads.take(target_buckets) - starts
    suffix_array[offsets.repeat(ends - starts) + np.arange(len(source_indices))] = (
        suffixes.take(source_indices) - 1
    )
    bucket_heads[target_buckets] = offsets + ends
