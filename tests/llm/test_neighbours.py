"""Tests for multi-index hashing nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df
from tillwind.llm import neighbours, queries
from tillwind.llm.vectors import l2_normalize

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
QUERY_FILTER = "vec_id % 20 = 0"


def _validate_and_get_recall(results: list, vectors: np.ndarray, k: int) -> float:
    """Validate the top-k results and return their recall. Ids must be zero-based row indices."""
    hits = []
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        query_results = sorted(row[1:] for row in results if row.query_id == query_id)
        ranks, ids, actual_scores = map(list, zip(*query_results))
        assert ranks == list(range(1, k + 1)) and len(set(ids)) == k
        assert (
            actual_scores
            == sorted(actual_scores, reverse=True)
            == pytest.approx(scores[ids], rel=1e-12)
        )
        hits.extend(np.isin(np.argsort(-scores)[:k], ids))
    return np.mean(hits)


@pytest.mark.parametrize(("count", "words"), [(1, 1), (40, 1), (3000, 2)])
def test_probing_retrieves_all_codes_within_hamming_radius(count, words):
    rng = np.random.default_rng(count)
    bits = rng.random((count, 64 * words)) < rng.random((count, 1))
    codes = np.packbits(bits, axis=1).view(np.uint64)
    index = neighbours.MultiIndex(codes)
    for query in rng.integers(count, size=3):
        distances = (bits != bits[query]).sum(axis=1)
        for radius in range(64 * words + 2):
            actual = index.within(codes[query], index.slots(codes[[query]])[0], radius)
            assert actual.tolist() == np.flatnonzero(distances <= radius).tolist()


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(20, 64))[rng.integers(20, size=800)]
        + rng.normal(size=(800, 64)) / 4
    )
    coder = neighbours.BinaryCoder.learn(vectors, 64, seed=0)
    centred = l2_normalize(vectors) - coder.centre
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert coder.planes.T @ coder.planes == pytest.approx(np.eye(64), abs=1e-9)
    assert (
        np.abs(centred @ coder.planes).sum()
        > 1.1 * np.abs(centred @ random_rotation).sum()
    )


def test_recall_over_many_shards_with_varying_norms(spark, many_partitions):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(3000, 24)) + 0.3) * rng.lognormal(0, 0.4, (3000, 1))
    df = create_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index = neighbours.build_index(df, shard_cells=32 * 700)
    index = index.calibrated(expr("vec_id % 30 = 7"), 10, 0.97)
    recall = _validate_and_get_recall(
        index.search(expr(QUERY_FILTER), 10).collect(), vectors, 10
    )
    assert index.radius < 128 and recall >= 0.9
    assert index.recall(expr(QUERY_FILTER), 10) == pytest.approx(recall)


def test_returns_k_neighbours_when_radius_is_too_small(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16))
    df = create_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index = neighbours.build_index(df, shard_cells=32 * 40)
    assert index.radius == 0
    _validate_and_get_recall(index.search(expr(QUERY_FILTER), 3).collect(), vectors, 3)


def test_handles_invalid_rows_ties_and_too_few_candidates(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(20 * i, vector) for i, vector in enumerate(invalid, 5)] + [
        (None, [9.0, 9.0])
    ]
    rows += [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -5.0]),
        (1, [-1.0, 0.0]),
    ]
    rows += [(20, [1.0, 1.0, 1.0]), (40, [2.0]), (41, [3.0])]
    df = with_conflicting_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA))
    actual = neighbours.nearest_neighbours(df, expr(QUERY_FILTER))
    assert sorted(actual.collect()) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, -1),
        (40, 1, 41, 6),
    ]


def test_ties_between_duplicates_are_broken_by_lowest_id(spark):
    df = create_df(
        spark, [(i, [0.1, 0.7, -0.3]) for i in range(300)], EMBEDDINGS_SCHEMA
    )
    actual = neighbours.nearest_neighbours(
        df, col("vec_id") == 1, k=3, shard_cells=32 * 50
    )
    assert [row.vec_id for row in actual.orderBy("rank").collect()] == [0, 2, 3]


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(queries.read_corpus_table(spark, sample_dir, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    assert (
        _validate_and_get_recall(
            queries.embedding_neighbours(spark, sample_dir).collect(), vectors, 20
        )
        >= 0.9
    )
