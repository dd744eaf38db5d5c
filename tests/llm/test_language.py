"""Tests for language identification."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df
from tillwind.llm import language, queries, training

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def _generate_corpus(seed: int, num_docs: int) -> list[tuple]:
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [8, 1, 1], k=num_docs)
    return [
        (i, generate_text(rng, rng.randint(3, 80), lang), lang)
        for i, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    edge_cases = [
        (*row, lang) for row in make_edge_case_rows() for lang in (None, "north")
    ]
    return language.fit_language(
        with_conflicting_columns(
            create_df(
                spark, _generate_corpus(1, 400) + edge_cases, LABELLED_DOCS_SCHEMA
            )
        )
    )


def test_unseen_texts_are_identified(spark, model):
    rows = model.identify(
        create_df(spark, _generate_corpus(2, 200), LABELLED_DOCS_SCHEMA)
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = model.identify(
        with_conflicting_columns(
            create_documents_df(spark, make_edge_case_rows() + [(1, "12 ½ 🙂")])
        )
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) + 1
    for row in rows:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = f"{'0 ' * 600_000} {generate_text(rng, 3000, 'east')}"
    assert (
        model.identify(create_documents_df(spark, [(1, text)])).first().lang_pred
        == "east"
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = create_df(spark, [(1, "Skok", None)], LABELLED_DOCS_SCHEMA)
    assert language.fit_language(docs).identify(docs).first().lang_pred == "und"


def test_ngram_counts_match_brute_force():
    counts = language.ngram_counts(pa.array(["Abab-É", "", "b"]))
    for row, text in enumerate([" abab é", " ", " b"]):
        ngrams = Counter(
            (text + "  ")[i : i + n] for i in range(len(text)) for n in (1, 2, 3)
        )
        assert sorted(counts.take(np.array([row])).values) == sorted(ngrams.values())


def test_l1_penalty_makes_weights_sparse():
    corpus = _generate_corpus(4, 200)
    features = language.tf_idf(
        pa.array([row[1] for row in corpus]), np.ones(language.FEATURES)
    )
    classes = np.unique([row[2] for row in corpus], return_inverse=True)[1]
    nonzero_without_l1, nonzero_with_l1 = (
        np.count_nonzero(
            language.train_ftrl(features, classes, np.arange(200), 3, config)
        )
        for config in (language.FtrlConfig(l1=0), language.FtrlConfig(l1=0.2))
    )
    assert 0 < nonzero_with_l1 < nonzero_without_l1 / 2


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(5)
    logits = rng.normal(size=(20_000, 3))
    classes = np.argmax(logits + rng.gumbel(size=logits.shape), axis=1)
    assert language.fit_temperature(3 * logits, classes) == pytest.approx(3, rel=0.08)


def test_training_sample_is_bounded_and_balanced(spark):
    labels = spark.range(5000).selectExpr(
        "id AS doc_id", "IF(id < 30, 'rare', 'hot') AS label"
    )
    sample = training.balanced_sample(
        labels, training.count_rows_per_class(labels), 200, seed=0
    )
    counts = dict(sample.groupBy("label").count().collect())
    assert counts["rare"] == 30 and 140 < counts["hot"] <= 170

    texts = sample.selectExpr("repeat('x', 10) AS text", "class", "draw")
    fitted = training.fit_on_sample(
        texts, lambda texts, _: np.array([len(texts)]), 200, 95
    )
    assert fitted.tolist() == [10]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    rows = queries.document_languages(spark, sample_dir).join(docs, "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
