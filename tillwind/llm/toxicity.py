"""Toxicity by multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and their stems, and noisy-or combines the
scores (Maron and Lozano-Perez, 1998). Only documents are labelled; training infers which sentences
are toxic. Weights are non-negative, so benign words cannot offset toxic ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillwind.llm import texts as arrays
from tillwind.llm.texts import Words
from tillwind.llm.training import (
    balanced_sample,
    get_binary_labels,
    count_rows_per_class,
    fit_on_sample,
    sigmoid,
)

FEATURE_BITS = 22
FEATURES = 1 << FEATURE_BITS
# A word's features are the word itself and its prefixes of these byte lengths.
STEM_BYTES = range(3, 11)

_ENDS_SENTENCE = arrays.byte_class(b".!?\n")
_SENTENCES_SCHEMA = "array<struct<start: bigint, length: bigint, score: double>>"

# Feature selection thresholds: the number of toxic documents that must contain a feature, and its
# minimum lift (its rate in toxic documents divided by its rate in clean ones).
_MIN_TOXIC_DOC_FREQUENCY = 2
_MIN_LIFT = 3.0
# Weight of the two pseudo-observations (one sentence per class) that keep the bias finite.
_BIAS_PRIOR = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Each step masks a ``dropout`` fraction of the sentences in toxic documents. Otherwise a single
    toxic sentence explains the label, and words in the other toxic sentences get little weight.
    The L1 penalty is ``l1`` times the square root of the number of toxic documents, matching the
    rate at which spurious evidence for a benign word grows.
    """

    l1: float = 0.05
    dropout: float = 0.5
    steps: int = 200

    def __post_init__(self):
        if self.l1 < 0 or not 0 <= self.dropout < 1:
            raise ValueError("l1 must not be negative and dropout must lie in [0, 1)")


@dataclass(frozen=True)
class _Sentences:
    """Texts as sentences of dictionary-encoded words, with hashed features per distinct word."""

    text_bounds: np.ndarray
    word_bounds: np.ndarray
    byte_spans: tuple[np.ndarray, np.ndarray]
    words: np.ndarray
    features: np.ndarray
    feature_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        data, byte_offsets = arrays.raw_bytes(texts)
        words = Words.of(texts, arrays.NOT_ASCII_SEPARATOR)
        ends = np.union1d(np.flatnonzero(_ENDS_SENTENCE[data]) + 1, byte_offsets)
        word_bounds = np.unique(np.searchsorted(words.starts, ends))
        starts = words.starts[word_bounds[:-1]]
        vocabulary, word_ids = words.numbered()
        return cls(
            np.searchsorted(word_bounds, words.bounds),
            word_bounds,
            (starts, ends[np.searchsorted(ends, starts, "right")]),
            word_ids,
            *_extract_word_features(pc.utf8_lower(vocabulary.cast(pa.large_string()))),
        )

    def cells(
        self, feature_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature index of each occurrence, optionally filtered by mask."""
        features = self.features
        offsets = self.feature_bounds
        if feature_mask is not None:
            selected = feature_mask[features]
            features = features[selected]
            offsets = arrays.lengths_to_offsets(selected)[offsets]
        counts = np.diff(offsets)[self.words]
        sentence_ids = arrays.offsets_to_run_ids(self.word_bounds).repeat(counts)
        return sentence_ids, features[arrays.concat_ranges(offsets[self.words], counts)]


def _extract_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.raw_bytes(words)
    lengths = np.diff(offsets)
    columns = [arrays.hashes(words.cast(pa.large_binary()))]
    present = [lengths > 0]
    prefix_hash = np.zeros(len(words), np.uint64)
    for length in range(1, STEM_BYTES.stop):
        prefix_hash = arrays.splitmix64(
            prefix_hash + data.take(offsets[:-1] + length - 1, mode="clip")
        )
        if length in STEM_BYTES:
            columns.append(prefix_hash)
            present.append(lengths >= length)
    present = np.column_stack(present)
    features = np.column_stack(columns)[present] >> (64 - FEATURE_BITS)
    return features.astype(np.int32), arrays.lengths_to_offsets(present.sum(axis=1))


def _compute_feature_lifts(
    batches: list[tuple[int, _Sentences]], is_toxic: np.ndarray
) -> np.ndarray:
    """Return each feature's lift in toxic over clean documents, or zero if it is not selected."""
    doc_freq = np.zeros((2, FEATURES), np.int32)
    for first_doc, batch in batches:
        sentence_ids, features = batch.cells()
        pairs = np.sort(
            arrays.offsets_to_run_ids(batch.text_bounds)[sentence_ids] << FEATURE_BITS
            | features
        )
        pairs = pairs[arrays.run_starts(pairs)]
        flat_indices = is_toxic[first_doc + (pairs >> FEATURE_BITS)] * FEATURES + (
            pairs & (FEATURES - 1)
        )
        np.add.at(doc_freq.ravel(), flat_indices, np.int32(1))
    lifts = np.zeros(FEATURES, np.float32)
    frequent = np.flatnonzero(doc_freq[1] >= _MIN_TOXIC_DOC_FREQUENCY)
    clean_rate = (doc_freq[0, frequent] + 1) / (np.sum(~is_toxic) + 1)
    lifts[frequent] = doc_freq[1, frequent] / is_toxic.sum() / clean_rate
    lifts[lifts < _MIN_LIFT] = 0
    return lifts


def _fit_parameters(
    texts: pa.Array,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    config: TrainingConfig,
    seed: int,
) -> np.ndarray:
    """Fit the model and return the bias, nonzero-weight features and their weights in one array.

    Projected Adam minimises the weighted document log loss under noisy-or plus the L1 penalty.
    Only active sentences (those with a selected feature) get a row in the sparse feature matrix;
    the rest are just counted per document.
    """
    batches = [
        (first_doc, _Sentences.of(batch))
        for first_doc, batch in arrays.iter_text_slices(texts)
    ]
    lifts = _compute_feature_lifts(batches, is_toxic)
    feature_mask = lifts > 0
    coords, doc_indices = [], []
    for first_doc, batch in batches:
        sentence_ids, features = batch.cells(feature_mask)
        coords.append(np.stack([sentence_ids + sum(map(len, doc_indices)), features]))
        doc_indices.append(first_doc + arrays.offsets_to_run_ids(batch.text_bounds))
    doc_indices, (sentence_ids, features) = np.concatenate(doc_indices), np.concatenate(
        coords, axis=1
    )
    active_sentences, row_indices = np.unique(sentence_ids, return_inverse=True)
    features, col_indices = np.unique(features, return_inverse=True)
    row_to_doc = doc_indices[active_sentences]
    inactive_counts = np.bincount(
        np.delete(doc_indices, active_sentences), minlength=len(texts)
    )
    l1 = config.l1 * np.sqrt(is_toxic.sum())
    steps = config.steps
    rng = np.random.default_rng(seed)
    toxic_doc_rows = np.flatnonzero(is_toxic[row_to_doc])

    def compute_logit_gradients(
        bias: float, logits: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the loss gradient for each active sentence's logit, and the sum for all others."""
        hazards = np.logaddexp(0, logits)
        doc_hazards = np.bincount(
            row_to_doc, hazards, len(texts)
        ) + inactive_counts * np.logaddexp(0, bias)
        doc_grads = sample_weights * np.where(
            is_toxic, -1 / np.expm1(np.clip(doc_hazards, 1e-12, 50)), 1
        )
        return doc_grads[row_to_doc] * np.exp(
            logits - hazards
        ), doc_grads @ inactive_counts * sigmoid(bias)

    def compute_gradient(bias: float, weights: np.ndarray) -> np.ndarray:
        logits = bias + np.bincount(
            row_indices, weights[col_indices], len(active_sentences)
        )
        active_grads, inactive_grad = compute_logit_gradients(bias, logits)
        bias_grad = (
            active_grads.sum() + inactive_grad + _BIAS_PRIOR * (2 * sigmoid(bias) - 1)
        )
        # Apply dropout after the bias gradient, or the bias would compensate for masked sentences.
        logits[toxic_doc_rows[rng.random(len(toxic_doc_rows)) < config.dropout]] = (
            -np.inf
        )
        dropout_grads, _ = compute_logit_gradients(bias, logits)
        return np.append(
            bias_grad,
            np.bincount(col_indices, dropout_grads[row_indices], len(features)) + l1,
        )

    base_rate = (sample_weights @ is_toxic + _BIAS_PRIOR) / (
        sample_weights[doc_indices].sum() + 2 * _BIAS_PRIOR
    )
    params = np.append(np.log(min(base_rate, 1)), np.zeros(len(features)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        grads = compute_gradient(params[0], params[1:])
        first_moment += 0.2 * (grads - first_moment)
        second_moment += 0.1 * (np.square(grads) - second_moment)
        learning_rate = 0.5 * min(1, 2 * (1 - step / (steps + 1)))
        params -= learning_rate * first_moment / (np.sqrt(second_moment) + 1)
        params[1:] = np.maximum(params[1:], 0)
    is_nonzero = params[1:] > 0
    return np.concatenate([params[:1], features[is_nonzero], params[1:][is_nonzero]])


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's log-odds are ``bias`` plus the ``weights`` of its words' hashed ``features``."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and the flagged ``sentences``.

        Sentences scoring at least ``sentence_threshold`` are flagged, each with a zero-based
        ``start`` and a ``length`` in characters. A text that is null or has no words scores 0.
        Scores depend only on the row's text, so duplicate texts get identical results.
        """
        prediction = arrays.map_text_slices(
            lambda texts: self._verdicts(texts, sentence_threshold),
            f"score double, sentences {_SENTENCES_SCHEMA}",
        )
        return docs.withColumns(
            {"score": prediction["score"], "sentences": prediction["sentences"]}
        )

    def _verdicts(self, texts: pa.Array, sentence_threshold: float) -> pa.Array:
        batch = _Sentences.of(texts)
        weights = np.zeros(FEATURES, np.float32)
        weights[self.features] = self.weights
        word_scores = arrays.run_sums(weights[batch.features], batch.feature_bounds)
        logits = self.bias + arrays.run_sums(
            word_scores[batch.words], batch.word_bounds
        )
        scores = -np.expm1(-arrays.run_sums(np.logaddexp(0, logits), batch.text_bounds))

        flagged = np.flatnonzero(sigmoid(logits) >= sentence_threshold)
        flagged_offsets = np.searchsorted(flagged, batch.text_bounds)
        data, byte_offsets = arrays.raw_bytes(texts)
        continuation_bytes = np.flatnonzero((data & 0xC0) == 0x80)
        starts, stops = (offsets[flagged] for offsets in batch.byte_spans)
        byte_positions = np.stack(
            [byte_offsets[arrays.offsets_to_run_ids(flagged_offsets)], starts, stops]
        )
        text_start, start, stop = byte_positions - np.searchsorted(
            continuation_bytes, byte_positions
        )
        sentences = pa.StructArray.from_arrays(
            [start - text_start, stop - start, sigmoid(logits[flagged])],
            ["start", "length", "score"],
        )
        return pa.StructArray.from_arrays(
            [scores, arrays.list_array(sentences, flagged_offsets)],
            ["score", "sentences"],
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 12_000,
    max_bytes: int = 48 << 20,
    config: TrainingConfig = TrainingConfig(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the ``docs`` that ``labels`` marks 0 (clean) or 1 (toxic) in ``label_col``.

    Training uses a class-balanced sample of at most ``max_rows`` untruncated texts, stopping at
    the text that reaches ``max_bytes``. Classes are reweighted to their original proportions. Null
    and conflicting labels are ignored, and a model fitted without any toxic documents scores every
    text 0.
    """
    labels = get_binary_labels(labels, label_col)
    class_counts = {0: 0, 1: 0} | count_rows_per_class(labels)

    def fit(texts: pa.Array, classes: np.ndarray) -> np.ndarray:
        if not classes.any():
            return np.array([-np.inf])
        class_weights = np.array([class_counts[0], class_counts[1]]) / np.maximum(
            np.bincount(classes), 1
        )
        return _fit_parameters(
            texts, classes == 1, class_weights[classes] / class_weights[1], config, seed
        )

    sampled_labels = balanced_sample(labels, class_counts, max_rows, seed)
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    params = fit_on_sample(sample, fit, max_rows, max_bytes)
    bias, features_and_weights = np.split(
        np.array([-np.inf]) if params is None else params, [1]
    )
    features, weights = np.split(features_and_weights, 2)
    return ToxicityModel(float(bias[0]), features.astype(np.int32), weights)
