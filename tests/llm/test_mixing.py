"""Tests for source mixing with capped water-filling."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from tests.llm.corpus import (
    with_conflicting_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, create_df
from tillwind.llm import mixing, queries

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def _generate_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "", "é", "￮", "🙂", None], [12, *range(1, 8)], k=900
    )
    return [
        (i, generate_text(rng, rng.randint(1, 60)), source)
        for i, source in enumerate(sources)
    ]


def _compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    pending = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while pending:
        level = (Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())) / sum(
            pending.values()
        )
        capped = [
            source
            for source, weight in pending.items()
            if level * weight > 2 * sizes[source]
        ]
        for source in capped or list(pending):
            targets[source] = min(level * pending.pop(source), 2 * sizes[source])
    return targets


@pytest.mark.parametrize(
    "odd", [[], [(*row, "odd") for row in make_edge_case_rows()] + [(-1, None, "void")]]
)
def test_sampled_word_counts_match_expected_targets(
    spark, no_broadcast, many_partitions, tmp_path, odd
):
    rows = _generate_corpus() + odd
    with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.source_mix(spark, str(tmp_path)).collect()

    word_counts = [
        (i, len((text or "").encode().split()), source) for i, text, source in rows
    ]
    assert to_multiset(
        [(row.doc_id, row.size, row.source) for row in actual]
    ) == to_multiset(word_counts)
    sizes = Counter()
    for _, size, source in word_counts:
        sizes[source] += size
    for source, target in _compute_expected_targets(sizes).items():
        source_rows = [row for row in actual if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(float(target)) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


def test_mix_preserves_columns_and_is_deterministic_per_seed(spark):
    docs = with_conflicting_columns(
        create_df(spark, _generate_corpus(), DOCUMENTS_SCHEMA)
    )
    weighting = mixing.weights_by_name({"hot": 1, None: 3})
    mixed = mixing.mix(docs, weighting, 0.5, 4)
    assert mixed.columns == docs.columns
    assert {row.source for row in mixed.collect()} == {"hot", None}
    assert to_multiset(mixed) == to_multiset(
        mixing.mix(docs.repartition(5), weighting, 0.5, 4)
    )
    assert to_multiset(mixed) != to_multiset(
        mixing.mix(docs, weighting, 0.5, 4, seed=1)
    )


def test_budget_above_all_caps_uses_max_epochs(spark):
    rows = _generate_corpus()[:50]
    mixed = mixing.mix(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        mixing.round_robin_weights([1, 9]),
        10,
        3,
    )
    assert to_multiset(mixed) == to_multiset(rows * 3)
