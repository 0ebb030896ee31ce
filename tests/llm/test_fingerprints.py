"""Tests for locally consistent parsing and the fingerprints derived from it."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beatbook.llm.fingerprints import (
    likeness,
    parse_phrases,
    compute_phrase_signatures,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import plain
from tests.support.compare import collect_rows


def levels(texts, text_index):
    """Return the (start, length, signature) of each phrase in ``texts[text_index]``, grouped by parse level."""
    parsed = parse_phrases(pa.array(texts, pa.string()))
    level_columns = (
        [values[level.text == text_index].tolist() for values in level[1:]]
        for level in parsed
    )
    return [phrases for columns in level_columns if (phrases := list(zip(*columns)))]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(max_size=80) | st.text("ab", max_size=200), min_size=1, max_size=4)
)
def test_levels_partition_text_and_end_in_single_root_regardless_of_batch(texts):
    phrase_by_signature = {}
    for text_index, text in enumerate(texts):
        actual = levels(texts, text_index)
        assert actual == levels([text], 0)
        assert all(len(upper) < len(lower) for lower, upper in pairwise(actual))
        assert [len(level) for level in actual[-1:]] == [1] * bool(text)
        for level in actual:
            assert (
                "".join(text[start : start + length] for start, length, _ in level)
                == text
            )
            for start, length, signature in level:
                assert (
                    phrase_by_signature.setdefault(
                        signature, text[start : start + length]
                    )
                    == text[start : start + length]
                )


@pytest.mark.parametrize("shift", [1, 2, 37])
def test_interior_phrases_are_shift_invariant(shift):
    rng = random.Random(shift)
    passage = generate_text(rng, 4_000)
    shifted_levels = levels(
        [generate_text(rng, 50)[:shift] + passage + generate_text(rng, 50)], 0
    )
    for level, shifted_level in zip(levels([passage], 0), shifted_levels):
        assert {
            (start + shift, length, signature)
            for start, length, signature in level[10:-10]
        } <= set(shifted_level)


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(5)
    text = generate_text(rng, 2_000)
    other = generate_text(rng, 2_000)
    half = len(text) // 2
    variants = [
        text,
        "!" + text,
        text[half:] + text[:half],
        text[:half] + other[:half],
        other,
        "",
    ]
    pairs = [*((text, variant) for variant in variants), (None, "")]
    docs = documents(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id int, a string, b string",
    )
    scored_df = with_fingerprints(docs, a="a", b="b").withColumn(
        "likeness", likeness(F.col("a"), F.col("b"))
    )
    identical, shifted, swapped, half_shared, unrelated, empty, both_empty = (
        row.likeness for row in sorted(scored_df.collect())
    )
    assert (identical, empty, both_empty) == (1, 0, 1)
    assert (
        min(shifted, swapped) > 0.9
        and half_shared == pytest.approx(1 / 3, abs=0.15)
        and unrelated < 0.1
    )


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    long_text = generate_text(random.Random(6), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab",
        "ba",
        "aab",
        "abb",
        "a" * 300_000,
        "a" * 300_001,
        long_text,
        long_text[:-1] + "?",
    ]
    rows = [*enumerate(texts * 2), (0, None), (None, "ab")]
    actual = collect_rows(
        with_fingerprints(with_colliding_columns(documents(spark, rows)))
    )
    rows_by_fingerprint = plain.group_by_key(actual, lambda row: row["fingerprint"])
    assert len(actual) == len(rows) and len(rows_by_fingerprint) == len(texts) - 1
    assert {row["text"] for row in rows_by_fingerprint["0" * 528]} == {None, ""}
    assert_colliding_columns_preserved(actual)


def test_shared_signatures_locate_a_common_passage(spark):
    rng = random.Random(7)
    passage = generate_text(rng, 400)
    texts = [
        generate_text(rng, 100) + passage,
        passage + generate_text(rng, 100),
        generate_text(rng, 300),
        None,
    ]
    phrases = collect_rows(
        compute_phrase_signatures(documents(spark, enumerate(texts)))
    )
    shared = [
        rows
        for rows in plain.group_by_key(phrases, lambda row: row["signature"]).values()
        if len(rows) > 1
    ]
    assert shared and {row["doc_id"] for rows in shared for row in rows} == {0, 1}
    assert all(
        texts[row["doc_id"]][row["start"] :][: row["length"]] in passage
        for rows in shared
        for row in rows
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        with_fingerprints(documents(spark, [])).collect()
        == compute_phrase_signatures(documents(spark, [])).collect()
        == []
    )
