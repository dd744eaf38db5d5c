"""Tests for each corpus pipeline stage and for every query on empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    with_conflicting_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, create_df
from tillwind.llm import queries
from tillwind.llm.staging import materialize, step_settings

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def _write(spark, data_dir, **rows_by_table) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        df = with_conflicting_columns(
            create_df(spark, rows_by_table.get(name, []), schema)
        )
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    langs = rng.choices(["north", "south"], k=300)
    clean = [
        (i, generate_text(rng, rng.randint(80, 400), lang), lang, f"s{i % 4}")
        for i, lang in enumerate(langs)
    ]
    # Synthetic low-quality documents and duplicates.
    low_quality = [
        (400 + i, generate_text(rng, 90).replace(" ", " $$$ "), "north", "s0")
        for i in range(40)
    ]
    duplicates = [
        (500 + i, text + " ul" * (i % 2), lang, "s1") for i, text, lang, _ in clean[:20]
    ]
    edge_cases = [(*row, None, None) for row in make_edge_case_rows()]
    labels = [(row[0], 1, 0) for row in clean[::2]] + [
        (row[0], 0, 0) for row in low_quality[::2]
    ]
    rows = clean + clean[:3] + low_quality + duplicates + edge_cases
    data_dir = _write(spark, tmp_path, documents=rows, labels=labels)

    results = [queries.read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    raw, language_filtered, quality_filtered, deduplicated, mixed, _ = (
        to_multiset(result) for result in results
    )
    assert all(result.columns == results[0].columns for result in results[:-1])
    assert deduplicated <= quality_filtered <= language_filtered <= raw

    def get_doc_ids(rows) -> list[int]:
        return sorted(
            row[0] for row in Counter(rows).elements() if row[0] in range(1000)
        )

    assert {row[1] for row in raw - language_filtered} >= {None, "", "..."}
    assert get_doc_ids(language_filtered) == get_doc_ids(raw)
    assert get_doc_ids(quality_filtered) == get_doc_ids(clean + clean[:3] + duplicates)
    assert get_doc_ids(deduplicated) == get_doc_ids(clean)
    assert set(mixed) <= set(deduplicated) and set(mixed.values()) == {1, 2}
    first_chunks = results[-1].where("piece = 0").select("doc_id")
    assert to_multiset(first_chunks) == to_multiset(
        [row[:1] for row in mixed.elements()]
    )


def test_step_settings_restores_session_conf(spark):
    original_conf = spark.conf.getAll
    with step_settings(spark):
        assert original_conf.items() < spark.conf.getAll.items()
    assert spark.conf.getAll == original_conf


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.document_quality,
        queries.document_toxicity,
        queries.document_languages,
        queries.document_licences,
        queries.document_duplicates,
        queries.source_mix,
        queries.sequence_packing,
        queries.token_matrices,
        queries.embedding_near_duplicates,
        queries.embedding_neighbours,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
