"""Tests for SimHash clustering against a brute-force Python reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from beatbook.llm.simhash import (
    HammingSearchConfig,
    drop_near_duplicates,
    cluster_by_simhash,
    find_spanning_edges,
)
from beatbook.operators.bounded import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    find_connected_components,
    least,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    original = generate_text(rng, 300).split()
    variants = [
        " ".join(original[:i] + ["changed"] + original[i + 1 :])
        for i in range(0, 300, 5)
    ]
    normalization_cases = [
        "ONE Two É",
        "one  two\nÉ",
        "one two é",
        "one\xa0two É",
        "a b c d",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *normalization_cases,
        *variants,
        *[generate_text(rng, 40)] * 30,
        generate_text(rng, 70_000),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (4, texts[4]),
        (4, "the id recurs"),
        (None, texts[9]),
        (None, "there is no id"),
    ]


def test_fingerprints_and_components_match_brute_force(spark, rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = reference_groups(fingerprints)
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            least(
                other_id
                for (other_id, _), other in zip(rows, fingerprints)
                if other in groups[fingerprint]
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert max(map(len, groups.values())) > 10
    assert Counter(
        cluster_by_simhash(with_colliding_columns(documents(spark, rows))).collect()
    ) == Counter(expected)


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_only_lowest_id_row_per_cluster(spark, rows):
    docs = with_colliding_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs, block_rows=8)
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    groups = reference_groups(fingerprints.values())
    actual = collect_rows(deduplicated_df)
    min_ids = {
        group: least(doc_id for doc_id, text in rows if fingerprints[text] in group)
        for group in groups.values()
    }
    assert Counter(
        (groups[fingerprints[row["text"]]], row["doc_id"]) for row in actual
    ) == Counter(min_ids.items())
    assert deduplicated_df.columns == docs.columns
    assert_colliding_columns_preserved(actual)


@pytest.mark.parametrize(
    "ring",
    [
        HammingSearchConfig(),
        HammingSearchConfig(3, 4),
        HammingSearchConfig(3, 7),
        HammingSearchConfig(2, 5),
        HammingSearchConfig(1, 2),
        HammingSearchConfig(0, 1),
    ],
)
def test_chain_filter_has_no_false_negatives(ring):
    patterns = [mask for _, mask in ring.patterns()]
    checks = [(masks.tolist(), budget) for masks, budget in ring.chain_checks()]
    for bits in combinations(range(64), ring.max_distance):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            not diff_mask & mask
            and all(
                (diff_mask & masks[index]).bit_count() <= budget
                for masks, budget in checks
            )
            for index, mask in enumerate(patterns)
        )


def test_default_bucket_keys_use_32_bits():
    assert {mask.bit_count() for _, mask in HammingSearchConfig().patterns()} == {32}


@pytest.mark.parametrize("ring", [HammingSearchConfig(), HammingSearchConfig(5, 8)])
def test_spanning_edges_preserve_components_in_skewed_buckets(spark, ring):
    rng = random.Random(4)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(64), ring.max_distance)) - 2**63
        for _ in range(300)
    }
    edges = find_spanning_edges(
        create_small_dataframe(spark, zip(fingerprints), "node bigint"),
        ring,
        block_rows=7,
    ).collect()
    expected = reference_groups(fingerprints, ring.max_distance)
    assert find_connected_components(fingerprints, edges) == expected and 1 < len(
        set(expected.values())
    ) < len(fingerprints)


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_by_simhash(documents(spark, [])).collect()
        == drop_near_duplicates(documents(spark, [])).collect()
        == []
    )
