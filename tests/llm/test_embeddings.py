"""Tests for near-duplicate embedding detection against a brute-force NumPy reference."""

import math
from collections import Counter

import numpy as np
import pytest

from beatbook.llm.cross_polytope import CrossPolytopeLSH, rotate
from beatbook.llm.embeddings import cluster_embeddings
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    find_connected_components,
    with_colliding_columns,
)
from tests.support.compare import collect_rows

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def expected_adjacency(vectors, labels):
    normalized = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


def run_embedding_groups(spark, vectors, labels, **options):
    df = documents(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    return collect_rows(cluster_embeddings(df, **options).orderBy("vec_id"))


def test_rotation_matches_hadamard_transform_and_is_orthogonal():
    hadamard = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(8)]
            for row in range(8)
        ]
    )
    assert rotate(np.eye(8), np.ones((1, 8))) == pytest.approx(hadamard / math.sqrt(8))
    rotated = rotate(np.eye(64), np.random.default_rng(0).choice([-1.0, 1.0], (3, 64)))
    assert rotated.T @ rotated == pytest.approx(np.eye(64))


@pytest.mark.parametrize(("length", "recall"), [(3, 0.99), (64, 0.99), (300, 0.97)])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(length, recall):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(600, length)))
    buckets, neighbor_buckets = (
        CrossPolytopeLSH().buckets(batch)
        for batch in (vectors, make_vectors_at_cosine(rng, vectors, 0.93))
    )

    def collision_rate(other):
        return (
            ((buckets == other[:, :, :1]) | (other == buckets[:, :, :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(neighbor_buckets) >= recall
    assert length == 3 or collision_rate(np.roll(neighbor_buckets, 1, axis=0)) < 0.01


@pytest.mark.usefixtures("as_if_large")
def test_edges_are_counted_once_in_skewed_bucket(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(120, 64)))
    cluster = make_vectors_at_cosine(rng, np.repeat(base[:1], 90, axis=0), 0.99)
    vectors = np.vstack(
        [
            base,
            cluster,
            cluster[:5],
            3 * base[1:9],
            make_vectors_at_cosine(rng, base[10:40], 0.929),
        ]
    )
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    adjacency = expected_adjacency(vectors, labels)
    groups = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (adjacency[vec_id].sum(), min(group), min(group) == vec_id)
        for vec_id, group in sorted(groups.items())
    ]
    actual = run_embedding_groups(spark, vectors, labels, block_rows=16)
    assert [
        (row["n_links"], row["component_id"], row["kept"]) for row in actual
    ] == expected


def test_recall_against_brute_force_just_above_the_threshold(spark):
    rng = np.random.default_rng(3)
    steps = [l2_normalize(rng.normal(size=(250, 64)))]
    for _ in range(3):
        steps.append(make_vectors_at_cosine(rng, steps[-1], 0.9301))
    vectors = np.vstack(steps)
    labels = np.zeros(1_000, int)
    degrees = np.array(
        [row["n_links"] for row in run_embedding_groups(spark, vectors, labels)]
    )
    adjacency = expected_adjacency(vectors, labels)
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.99 * adjacency.sum() >= 0.99 * 1_500


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)] + [
        (20, [1.0], None),
        (21, [1.0], None),
    ]
    expected_invalid = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (31, [1e38, 2e38], 0),
        (32, [1e-38, 2e-38], 0),
        (None, [1.0, 2.0], 0),
        (33, [1.0, 2.0, 0.0], 0),
    ]
    rows += [(40, [-5.0], 0)] * 2
    expected_valid = [
        (31, 2, 31, True),
        (32, 2, 31, False),
        (None, 2, 31, False),
        (33, 0, 33, True),
        *[(40, 1, 40, True)] * 2,
    ]
    result_rows = collect_rows(
        cluster_embeddings(with_colliding_columns(documents(spark, rows, SCHEMA)))
    )
    actual = Counter(
        (row["vec_id"], row["n_links"], row["component_id"], row["kept"])
        for row in result_rows
    )
    assert actual == Counter(expected_invalid + expected_valid)
    assert_colliding_columns_preserved(result_rows)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(documents(spark, [], SCHEMA)).collect() == []
