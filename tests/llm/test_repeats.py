"""Tests for suffix arrays against a naive sort, and substring deduplication against brute-force window counts."""

import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatbook.llm.repeats import remove_duplicate_substrings
from beatbook.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_rows

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\0a\xff"), max_size=300).map(bytes)


def assert_valid_suffix_and_lcp_arrays(content):
    data = np.frombuffer(content, np.uint8)
    expected = sorted(range(len(content)), key=lambda start: content[start:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([content[a:], content[b:]]))
        for a, b in pairwise([len(content), *expected])
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def reference_remove_repeats(rows, window):
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        content[start : start + window]
        for content in contents
        for start in range(len(content) - window + 1)
    )
    for (doc_id, _), content in zip(rows, contents):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if counts[content[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        spans = tuple(run.span() for run in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, spans, bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )


def assert_removal_matches_reference(spark, rows, window, **options):
    result_rows = collect_rows(
        remove_duplicate_substrings(
            with_colliding_columns(documents(spark, rows)), window, **options
        )
    )
    actual = (
        (
            row["doc_id"],
            tuple((span["start"], span["end"]) for span in row["removed_spans"]),
            row["kept_bytes"],
        )
        for row in result_rows
    )
    assert Counter(actual) == Counter(reference_remove_repeats(rows, window))
    assert_colliding_columns_preserved(result_rows)


@settings(deadline=None, database=None)
@given(st.binary(max_size=300) | SMALL_ALPHABET_BYTES, st.integers(1, 3))
def test_suffix_array_matches_naive_sort_on_short_inputs(content, repeats):
    assert_valid_suffix_and_lcp_arrays(content * repeats)


def test_suffix_array_handles_long_runs_and_deep_recursion():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 2_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert_valid_suffix_and_lcp_arrays(
        fibonacci
        + b"z" * 900
        + generate_text(random.Random(1), 3_000).encode()
        + b"z" * 500
    )


def test_removal_handles_boundary_lengths_overlaps_duplicates_and_edge_cases(spark):
    rng = random.Random(2)
    passage, split_text, inner, duplicate_text = (
        generate_text(rng, 90).encode("ascii", "ignore").decode() for _ in range(4)
    )
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{delimiter}{passage[:200]}{delimiter} {passage[200:398]}{delimiter}"
            for delimiter in "<>"
        ),
        *("é" + inner[:250] + "é", "ĩ" + inner[:250] + "è"),
        *(split_text[:300], split_text[:150], split_text[150:300]),
        *("x" * 200, "y" * 201, "ab" * 100 + "a", "cd" * 101, "la " * 5_000),
        *[duplicate_text] * 40,
        *["short copy"] * 2,
        long_text + long_text[32_600:33_000],
    ]
    duplicate_row = (500, generate_text(rng, 60))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (500, generate_text(rng, 60)),
        (None, duplicate_text[:280] + generate_text(rng, 50)),
    ]
    assert_removal_matches_reference(spark, rows, 200)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_anchors_exceeding_shard_size_are_split(spark):
    rng = random.Random(3)

    def generate_noise(length):
        return "".join(rng.choices("abc", k=length))

    rows = [
        (doc_id, f"{generate_noise(30)}the same footer{generate_noise(30)}")
        for doc_id in range(150)
    ]
    assert_removal_matches_reference(spark, rows, 20, shard_bytes=200)


def test_removes_thousands_of_repeats_from_multi_megabyte_texts(spark):
    rng = random.Random(4)
    passages = [rng.randbytes(100).hex() for _ in range(10_000)]
    result_df = remove_duplicate_substrings(
        documents(spark, [(1, "<".join(passages)), (2, ">".join(passages))])
    )
    assert sorted(
        result_df.selectExpr("kept_bytes", "size(removed_spans)").collect()
    ) == [
        (b"<" * 9_999, 10_000),
        (b">" * 9_999, 10_000),
    ]


def test_supports_single_byte_window(spark):
    assert_removal_matches_reference(spark, [(1, "abca"), (2, "xbby"), (3, "zz")], 1)


def test_empty_input_returns_no_rows(spark):
    assert_removal_matches_reference(spark, [], 200)


@pytest.mark.usefixtures("as_if_large")
def test_final_shuffle_includes_text_only_once(spark, capsys):
    remove_duplicate_substrings(documents(spark, [(1, "abab")]), 2).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(row#.*)\]", capsys.readouterr().out
    )
    assert [re.findall(r"(\w+)#", columns) for columns in exchange_inputs] == [
        ["row", "key"]
    ]
