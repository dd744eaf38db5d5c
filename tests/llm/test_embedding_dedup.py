"""Tests for embedding near-duplicate detection against a brute-force reference."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns, brute_force_components
from tests.support import to_multiset, create_df
from tillwind.llm import tiles
from tillwind.llm.embedding_dedup import (
    CrossPolytopeLSH,
    find_embedding_duplicates,
    hadamard_transform,
)
from tillwind.llm.vectors import l2_normalize

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def _generate_clusters(rng: np.random.Generator) -> np.ndarray:
    """Generate a cluster with a third of the rows, small near-threshold clusters and duplicates."""
    centres = l2_normalize(rng.normal(size=(100, 48)))
    large = centres[0] + 0.018 * rng.normal(size=(150, 48))
    small = centres[rng.integers(1, 100, 280)] + 0.02 * rng.normal(size=(280, 48))
    return np.vstack(
        [large * rng.uniform(0.1, 9, (150, 1)), small, small[:10], small[:10]]
    )


@pytest.mark.parametrize("tile_rows", [16, 512])
def test_degrees_and_components_match_brute_force(
    spark, no_broadcast, many_partitions, tile_rows
):
    rng = np.random.default_rng(1)
    vectors = _generate_clusters(rng)
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.choice([0, 0, 0, 1], len(vectors))
    unit_vectors = l2_normalize(vectors)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
    )
    components = brute_force_components(ids, np.argwhere(adjacency))

    df = with_conflicting_columns(
        create_df(
            spark, list(zip(ids, vectors.tolist(), labels.tolist())), EMBEDDINGS_SCHEMA
        )
    )
    actual = find_embedding_duplicates(
        df, 0.98, "label", CrossPolytopeLSH(tables=14), tile_rows
    )
    assert to_multiset(actual) == to_multiset(
        [
            (i, degree, min_id, i == min_id)
            for i, (min_id, degree) in zip(ids, components)
        ]
    )


def test_invalid_vectors_have_no_matches(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    duplicates = [
        (30, [1e-200, 2e-200], 1),
        *[(31, [1e200, 2e200], 1)] * 2,
        (None, [1.0, 2.0], 1),
    ]
    actual = find_embedding_duplicates(
        create_df(spark, rows + duplicates, EMBEDDINGS_SCHEMA), within="label"
    )
    expected = [(i, 0, i, True) for i, *_ in rows] + [
        (i, 3, 30, i == 30) for i, *_ in duplicates
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("length", [8, 64, 300])
def test_lsh_collides_for_threshold_pairs_but_not_orthogonal_pairs(length):
    rng = np.random.default_rng(2)
    base, other = (l2_normalize(rng.normal(size=(4000, length))) for _ in range(2))
    orthogonal = l2_normalize(
        other - np.sum(base * other, axis=1, keepdims=True) * base
    )
    near = 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal
    base_keys, near_keys, orthogonal_keys = map(
        CrossPolytopeLSH().buckets, (base, near, orthogonal)
    )

    def collision_rate(keys: np.ndarray) -> float:
        return (
            ((base_keys[..., :1] == keys) | (keys[..., :1] == base_keys))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(near_keys) >= 0.999 and collision_rate(orthogonal_keys) < 0.01


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / np.sqrt(2)
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.kron(h2, np.kron(h2, h2)))


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    entries = spark.range(300).selectExpr(
        "IF(id < 200, 0, id) AS bucket",
        "id AS item",
        "1 AS load",
        "id % 2 = 0 AS resides",
    )
    by_tile = {}
    for assignment in tiles.seats(entries, 20, 20).collect():
        by_tile.setdefault((assignment.bucket, assignment.tile), []).append(assignment)
    pair_counts = Counter(
        (indexed.item, probe.item)
        for assignments in by_tile.values()
        for indexed, probe in product(assignments, assignments)
        if indexed.resides and probe.visits
    )
    assert pair_counts == Counter(product(range(0, 200, 2), range(200)))
    assert max(map(len, by_tile.values())) < 70
