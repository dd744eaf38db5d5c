"""Tests for the Jaccard shingle join and T-occurrence search against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    with_conflicting_columns,
    create_documents_df,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset
from tillwind.llm import queries, tiles
from tillwind.llm.divide_skip import InvertedIndex
from tillwind.llm.jaccard import drop_near_duplicates, jaccard_groups, jaccard_join
from tillwind.llm.texts import lengths_to_offsets


def _compute_expected_rows(
    rows: list[tuple], percent: int = 80, width: int = 5
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
        if 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]
    components = brute_force_components([row[0] for row in rows], edges)
    return [
        (row[0], len(shingles), *component)
        for row, shingles, component in zip(rows, shingle_sets, components)
    ]


def _apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def _generate_edge_case_corpus() -> list[tuple]:
    """Generate duplicates, a large near-duplicate group, a chain, boilerplate and short texts."""
    rng = random.Random(1)
    base_text = generate_text(rng, 90)
    footer = generate_text(rng, 60)
    long_text = generate_text(rng, 4098)
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(_apply_random_edits(rng, chain[-1], 1))
    texts = [
        *[base_text] * 50,
        *(_apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(150)),
        *(f"{base_text} {generate_text(rng, rng.randint(1, 25))}" for _ in range(40)),
        *(f"{generate_text(rng, rng.randint(1, 30))} {footer}" for _ in range(100)),
        *(_apply_random_edits(rng, long_text, 40) for _ in range(6)),
        *(" ".join(rng.choices("aAbÉé", k=rng.randint(1, 7))) for _ in range(100)),
        *chain,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -20),
        *make_edge_case_rows(),
        (None, base_text),
        (5, "another text under a used id"),
    ]


@pytest.mark.parametrize(
    ("percent", "width", "shard_rows"), [(80, 5, 8), (50, 2, 512), (100, 5, 512)]
)
def test_join_matches_brute_force_on_edge_cases(
    spark, no_broadcast, many_partitions, percent, width, shard_rows
):
    rows = _generate_edge_case_corpus()
    actual = jaccard_join(
        with_conflicting_columns(create_documents_df(spark, rows)),
        percent,
        width,
        shard_rows,
    )
    assert to_multiset(actual) == to_multiset(
        _compute_expected_rows(rows, percent, width)
    )


@pytest.fixture
def searches(monkeypatch) -> list[int]:
    """Record the number of probe rows in each shard search."""
    probe_counts, original_seats = [], tiles.seats

    def seats_spy(entries, *loads):
        probe_counts.append(entries.where("visits").count())
        return original_seats(entries, *loads)

    monkeypatch.setattr(tiles, "seats", seats_spy)
    return probe_counts


def test_groups_match_brute_force_on_edge_cases(spark, no_broadcast, many_partitions):
    rows = _generate_edge_case_corpus()
    actual = jaccard_groups(
        with_conflicting_columns(create_documents_df(spark, rows)), shard_rows=4
    )
    assert to_multiset(actual) == to_multiset(
        row[:3] for row in _compute_expected_rows(rows)
    )


def test_similar_pairs_without_shared_hub_are_grouped(spark, searches):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(24)]
    rows = [(doc_id, " ".join(rng.sample(words, 6))) for doc_id in range(400)]
    actual = jaccard_groups(
        create_documents_df(spark, rows), percent=70, width=1, shard_rows=4
    )
    assert to_multiset(actual) == to_multiset(
        row[:3] for row in _compute_expected_rows(rows, 70, 1)
    )
    assert len(searches) == 2


def test_large_near_duplicate_group_needs_few_probes_per_document(spark, searches):
    rng = random.Random(3)
    text = generate_text(rng, 300)
    rows = [(doc_id, _apply_random_edits(rng, text, 3)) for doc_id in range(2000)]
    actual = jaccard_groups(create_documents_df(spark, rows), shard_rows=16)
    assert to_multiset(actual.groupBy("component_id").count()) == to_multiset(
        [(0, len(rows))]
    )
    assert sum(searches) < 8 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = [
        (1, make_text("a", 80)),
        (2, make_text("a", 100)),
        (3, make_text("b", 79)),
        (4, make_text("b", 99)),
    ]
    actual = sorted(jaccard_join(create_documents_df(spark, rows)).collect())
    assert actual == [(1, 80, 1, 1), (2, 100, 1, 1), (3, 79, 3, 0), (4, 99, 4, 0)]


def test_duplicates_match_brute_force_on_sample_corpus(spark, sample_dir):
    rows = (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(queries.document_duplicates(spark, sample_dir)) == to_multiset(
        _compute_expected_rows(rows)
    )


@pytest.mark.parametrize("grouping", [jaccard_join, jaccard_groups])
def test_deduplication_keeps_one_document_per_group(spark, grouping):
    rows = [
        (3, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (2, "c"),
        (4, None),
        (5, None),
        (None, "d"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs, grouping=grouping)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(rows[2:])


@pytest.mark.parametrize("seed", range(20))
def test_divide_skip_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    has_term = rng.random((rng.integers(1, 60), 40)) < rng.random(40) ** rng.choice(
        [0.1, 1, 3]
    )
    has_term[:, 0], has_term[:, 1:5] = True, has_term[:, 5:6]
    index = InvertedIndex(
        np.nonzero(has_term)[1], lengths_to_offsets(has_term.sum(axis=1))
    )
    for _ in range(50):
        query = np.flatnonzero(rng.random(45) < rng.random())
        min_overlap = int(rng.integers(1, len(query) + 2))
        stop = int(rng.integers(len(has_term) + 1))
        expected_overlaps = has_term[:stop, query[query < 40]].sum(axis=1)
        matches, overlaps = index.search(query, min_overlap, stop)
        assert (
            matches.tolist()
            == np.flatnonzero(expected_overlaps >= min_overlap).tolist()
        )
        assert overlaps.tolist() == expected_overlaps[matches].tolist()
