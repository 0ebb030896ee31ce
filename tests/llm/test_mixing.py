"""Tests for source mixing: targets against hand-computed values, sampling against a per-source sort in Python."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beatbook.functions.draws import uniform
from beatbook.llm.mixing import (
    MixtureConfig,
    allocate,
    mix,
    heuristic_quality_weight,
    word_count,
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

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixtureConfig(weights=(3, 1, 2), total=1.5, max_epochs=2)


def assert_near_targets(allocations):
    for rows in plain.group_by_key(allocations, lambda row: row["source"]).values():
        assert {row["source_size"] for row in rows} == {
            sum(row["size"] for row in rows)
        }
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2
        )
        assert max(row["copies"] for row in rows) <= min(
            2, min(row["copies"] for row in rows) + 1
        )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    # Of 1,500 words, B is capped at 20 and the null source at 380; b then hits its cap of 600, leaving 500 for a.
    assert RECIPE.targets({"a": 500, None: 190, "b": 300, "B": 10}) == {
        "B": 20,
        "a": 500,
        "b": 600,
        None: 380,
    }
    oversubscribed_config = MixtureConfig({"a": 1, "b": 3}, total=9, max_epochs=1.5)
    assert oversubscribed_config.targets({"a": 10, "b": 0, "c": 5}) == {
        "a": 15,
        "b": 0,
        "c": 0,
    }
    assert list(RECIPE.targets(dict.fromkeys(["\U0001d400", None, "Ａ", ""], 1))) == [
        "",
        "Ａ",
        "\U0001d400",
        None,
    ]


def test_word_count_and_quality_weight_handle_edge_cases(spark):
    texts = [None, "", "one\xa0word", "Four words of pros.", "#$%! !!"]
    actual = (
        documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(word_count(), heuristic_quality_weight())
        .collect()
    )
    assert actual == [(0, 0), (0, 0), (1, 0.5), (4, pytest.approx(15 / 19)), (2, 0)]


@pytest.mark.usefixtures("as_if_large")
def test_partial_epoch_selects_documents_in_sampling_key_order(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "other", "small", None], [8, 3, 1, 1], k=1_500)
    docs = documents(
        spark,
        [
            (doc_id, "w " * rng.randint(1, 30), source)
            for doc_id, source in enumerate(sources)
        ],
        SCHEMA,
    )
    docs = docs.withColumns(
        {"weight": 1.0 + F.col("doc_id") % 2 * 4, "draw": uniform("doc_id", "mix")}
    )
    allocations = collect_rows(
        allocate(docs, RECIPE, quality=F.col("weight"), identity=F.col("doc_id"))
    )
    assert_near_targets(allocations)
    for rows in plain.group_by_key(allocations, lambda row: row["source"]).values():
        epochs, remaining = divmod(rows[0]["target"], rows[0]["source_size"])
        for row in sorted(
            rows, key=lambda row: -math.log1p(-row["draw"]) / row["weight"]
        ):
            assert row["copies"] == epochs + (remaining >= row["size"] / 2)
            remaining -= row["size"]
    upsampled_by_weight = Counter(
        row["weight"]
        for row in allocations
        if row["source"] == "hot" and row["copies"] == 2
    )
    assert upsampled_by_weight[5] > 2 * upsampled_by_weight[1] > 0


def test_edge_case_and_duplicate_rows_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, text, "odd")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 20_000)])
    ]
    rows += [(50, generate_text(rng, 90), "flood")] * 600 + [
        (None, generate_text(rng, 50), None) for _ in range(200)
    ]
    docs = with_colliding_columns(
        documents(spark, [*rows, (60, None, "wordless")], SCHEMA)
    )
    allocations = collect_rows(allocate(docs, RECIPE))
    assert len(allocations) == len(rows) + 1 and {
        row["copies"] for row in allocations if row["source"] == "flood"
    } == {1, 2}
    assert_near_targets(allocations)
    assert_colliding_columns_preserved(allocations, but=["copies"])

    mixed_df = mix(docs.repartition(5, "text"), RECIPE)
    expected = Counter(
        (row["doc_id"], row["text"])
        for row in allocations
        for _ in range(row["copies"])
    )
    assert (
        mixed_df.columns == docs.columns
        and Counter(mixed_df.select("doc_id", "text").collect()) == expected
    )


def test_empty_input_returns_no_allocations(spark):
    assert allocate(documents(spark, [], SCHEMA), RECIPE).collect() == []
