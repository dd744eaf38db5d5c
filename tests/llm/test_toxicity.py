"""Tests for toxicity scoring and toxic sentence detection."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df
from tillwind.llm import queries
from tillwind.llm.toxicity import ToxicityModel, fit_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic words that stand in for insults.
TOXIC_WORDS = ["zwixel", "zwixor", "zwixaf", "quorph"]


def _generate_document_text(rng: random.Random, is_toxic: bool) -> str:
    words = generate_text(
        rng, rng.randint(20, 300), rng.choice(["north", "south"])
    ).split()
    for _ in range(is_toxic * rng.randint(1, 2)):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    rows = [
        (i, _generate_document_text(rng, i % 5 == 0)) for i in range(600)
    ] + make_edge_case_rows()
    labels = [(i, int(i % 5 == 0)) for i in range(600)] + [
        (10_000, 1),
        (10_001, 0),
        (None, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows)),
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA)),
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(2)
    rows = model.score(
        create_documents_df(
            spark, [(i, _generate_document_text(rng, i % 2)) for i in range(100)]
        )
    ).collect()
    assert all((row.score >= 0.5) == row.doc_id % 2 for row in rows)


def test_learns_toxic_word_that_only_cooccurs_with_another(spark):
    rng = random.Random(4)
    suffixes = [
        "",
        "",
        "",
        "",
        f". {TOXIC_WORDS[0]}.",
        f". {TOXIC_WORDS[0]}. {TOXIC_WORDS[-1]}.",
    ]
    rows = [(i, generate_text(rng, 60) + suffixes[i % 6]) for i in range(600)]
    labels_df = create_df(
        spark, [(i, int(i % 6 > 3)) for i in range(600)], LABELS_SCHEMA
    )
    model = fit_toxicity(create_documents_df(spark, rows), labels_df)
    assert (
        model.score(create_documents_df(spark, [(1, f"Skok {TOXIC_WORDS[-1]}.")]))
        .first()
        .score
        > 0.5
    )


def test_locates_toxic_sentence_at_end_of_long_document(spark, model):
    clean_text = generate_text(random.Random(3), 5000, "south") + "."
    docs_df = create_documents_df(
        spark, [(1, "é"), (2, f"{clean_text} Ñala ZWIXEL témi! Raso."), (3, clean_text)]
    )
    _, toxic_row, clean_row = (
        model.score(docs_df.coalesce(1)).orderBy("doc_id").collect()
    )
    assert [toxic_row.text[s.start :][: s.length] for s in toxic_row.sentences] == [
        "Ñala ZWIXEL témi!"
    ]
    assert toxic_row.score > 0.5 > clean_row.score and not clean_row.sentences


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs_df = create_documents_df(spark, [(1, "Skok zwix. Ul\nbr? Um")])
    row = model.score(docs_df, sentence_threshold=0).first()
    assert len(row.sentences) == 4
    assert row.score == pytest.approx(1 - math.prod(1 - s.score for s in row.sentences))


def test_edge_case_rows_get_valid_probabilities(spark, model):
    rows = model.score(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.score for row in rows if row.text in (None, "", "...")} == {0}


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(2, 1)], [(1, 0), (2, 1)]])
def test_fits_model_with_few_or_no_labels(spark, labels):
    docs_df = create_documents_df(spark, [(1, "Skok."), (2, None)])
    rows = (
        fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
        .score(docs_df)
        .collect()
    )
    assert all(0 <= row.score <= any(label for _, label in labels) for row in rows)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    rows = (
        queries.document_toxicity(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.predicted == row.toxic for row in rows if row.held_out]) >= 0.93
