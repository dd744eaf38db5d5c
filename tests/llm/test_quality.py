"""Tests for the quality classifier."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df
from tillwind.llm import quality, queries
from tillwind.llm.training import get_binary_labels

LABELS_SCHEMA = "doc_id bigint, quality int"
# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ### "),
    lambda text: " ".join(word for word in text.split() for _ in range(4)),
]


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(400)]
    texts[::4] = [rng.choice(TEXT_CORRUPTIONS)(text) for text in texts[::4]]
    return [(i, text, int(i % 4 > 0)) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark, labelled) -> quality.QualityModel:
    docs = create_documents_df(
        spark, [row[:2] for row in labelled] + make_edge_case_rows()
    )
    labels = create_df(
        spark, [(i, label) for i, _, label in labelled[:300]], LABELS_SCHEMA
    )
    return quality.fit_quality(
        with_conflicting_columns(docs), with_conflicting_columns(labels)
    )


def test_unseen_documents_are_classified(spark, labelled, model):
    scored = model.score(
        create_documents_df(spark, [row[:2] for row in labelled[300:]])
    ).collect()
    assert all((row.score >= 0.7) == labelled[row.doc_id][2] for row in scored)


def test_scores_match_regularised_discriminant_analysis(labelled, model):
    features = quality.compute_text_statistics(
        pa.array([text for _, text, _ in labelled[:300]])
    )
    class_samples = [
        features[[row[2] == label for row in labelled[:300]]] for label in (0, 1)
    ]
    priors = np.array([len(samples) + 1 for samples in class_samples]) / 302
    means = [samples.mean(axis=0) for samples in class_samples]
    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = (
        sum(len(samples) * cov for samples, cov in zip(class_samples, class_covs)) / 300
    )
    total_var = np.maximum(
        pooled_cov.diagonal() + priors.prod() * (means[1] - means[0]) ** 2, 1e-4
    )
    points = np.linspace(*means, 50)
    densities = []
    for mean, cov, prior in zip(means, class_covs, priors):
        cov = 0.95 * (0.25 * cov + 0.75 * pooled_cov) + 0.05 * np.diag(total_var)
        mahalanobis_sq = np.sum(
            (points - mean) @ np.linalg.inv(cov) * (points - mean), axis=1
        )
        densities.append(
            prior * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(cov))
        )
    assert model.probabilities(points) == pytest.approx(densities[1] / sum(densities))


def test_edge_case_rows_get_valid_probabilities(spark, model):
    scored = model.score(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    ).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 and row.label == "own" for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1


def test_text_statistics_are_independent_of_batching():
    texts = ["a a", "a #", "# b\nb\nb", "", "É1"]
    unbatched = [quality.compute_text_statistics(pa.array([text]))[0] for text in texts]
    assert np.array_equal(quality.compute_text_statistics(pa.array(texts)), unbatched)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_class_is_missing(spark, labels, score):
    docs = create_documents_df(spark, [(1, "Skok."), (2, None)])
    model = quality.fit_quality(docs, create_df(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score] * 2
    )


def test_invalid_and_conflicting_labels_are_dropped(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    labels = get_binary_labels(create_df(spark, rows, LABELS_SCHEMA), "quality")
    assert sorted(labels.collect()) == [(1, 1), (5, 0)]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    rows = queries.document_quality(spark, sample_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )
