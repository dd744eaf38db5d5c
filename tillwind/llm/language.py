"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as L2-normalized TF-IDF vectors of hashed n-grams. The weights are trained with
FTRL-Proximal under an elastic-net penalty (McMahan et al., 2013), and the probabilities are
calibrated by temperature scaling on a holdout set (Guo et al., 2017).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, make_valid_utf8

from tillwind.llm import texts as arrays
from tillwind.llm.training import (
    balanced_sample,
    count_rows_per_class,
    fit_on_sample,
    vector_sum,
)

UNDETERMINED = "und"

LONGEST_NGRAM = 3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

# Every Nth sampled text is held out for calibration.
_CALIBRATION_STRIDE = 5
_EXCERPT_CHARACTERS = (4, 200)
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for follow-the-regularised-leader (FTRL) training."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.002
    epochs: int = 2
    batch_rows: int = 32


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def stack(cls, matrices: list["SparseRows"]) -> "SparseRows":
        """Stack ``matrices`` vertically."""
        return cls(
            np.concatenate([matrix.features for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
            arrays.lengths_to_offsets(
                np.concatenate([np.diff(matrix.bounds) for matrix in matrices])
            ),
        )

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select the rows at ``indices``."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        positions = arrays.concat_ranges(self.bounds[indices], lengths)
        return SparseRows(
            self.features[positions],
            self.values[positions],
            arrays.lengths_to_offsets(lengths),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each row of ``weights``."""
        products = (row.take(self.features) * self.values for row in weights)
        return np.column_stack(
            [arrays.run_sums(terms, self.bounds) for terms in products]
        )


def _normalize_character(character: str) -> int:
    is_letter_or_mark = unicodedata.category(character)[0] in "LM"
    return ord(character.lower()[0] if is_letter_or_mark else " ")


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count each full text's hashed n-grams, lowercased and with spaces for all but letters and marks."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts, *[space] * LONGEST_NGRAM, empty)
    codes, offsets = arrays.encode_characters(padded, _normalize_character)
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
    )
    # N-grams starting in the trailing padding can overlap the next text, so map them to a sentinel row.
    sentinel = np.uint32(len(texts) << FEATURE_BITS)
    row_keys[offsets[1:, None] - 1 - np.arange(LONGEST_NGRAM)] = sentinel

    keys = np.empty((LONGEST_NGRAM, len(codes)), np.uint32)
    hashes = np.zeros(len(codes), np.uint32)
    for step in range(LONGEST_NGRAM):
        hashes = (hashes ^ (hashes >> 15) ^ np.roll(codes, -step)) * _GOLDEN_RATIO_32
        keys[step] = row_keys | (hashes >> (32 - FEATURE_BITS))
    keys = keys.ravel()
    keys.sort()
    keys = keys[: np.searchsorted(keys, sentinel)]
    starts = np.flatnonzero(arrays.run_starts(keys))
    unique_keys = keys[starts]
    return SparseRows(
        (unique_keys & (FEATURES - 1)).astype(np.int32),
        np.diff(starts, append=len(keys)).astype(np.float32),
        np.searchsorted(
            unique_keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
        ),
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors using sublinear term frequency."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(arrays.run_sums(np.square(values), counts.bounds)).astype(
        np.float32
    )
    return SparseRows(
        counts.features, values / norms.repeat(np.diff(counts.bounds)), counts.bounds
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def train_ftrl(
    matrix: SparseRows,
    labels: np.ndarray,
    order: np.ndarray,
    num_classes: int,
    config: FtrlConfig,
) -> np.ndarray:
    """Train one weight vector per class on mini-batches of ``matrix`` rows, taken in ``order``."""
    linear_accum = np.zeros((num_classes, FEATURES), np.float32)
    grad_sq_sum = np.zeros_like(linear_accum)

    def compute_weights(
        linear_accum: np.ndarray, grad_sq_sum: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = np.sign(linear_accum) * np.maximum(
            np.abs(linear_accum) - config.l1, 0
        )
        return -soft_thresholded / (
            (config.beta + np.sqrt(grad_sq_sum)) / config.alpha + config.l2
        )

    for start in range(0, len(order), config.batch_rows):
        batch_idx = order[start : start + config.batch_rows]
        batch = matrix.take(batch_idx)
        active_features, local_idx = np.unique(batch.features, return_inverse=True)
        old_sq_sum = grad_sq_sum[:, active_features]
        weights = compute_weights(linear_accum[:, active_features], old_sq_sum)
        errors = np.exp(
            _log_softmax(
                SparseRows(local_idx, batch.values, batch.bounds).times(weights)
            )
        )
        errors[np.arange(len(batch_idx)), labels[batch_idx]] -= 1
        terms = (
            error.repeat(np.diff(batch.bounds)) * batch.values for error in errors.T
        )
        gradient = np.stack(
            [np.bincount(local_idx, term, len(active_features)) for term in terms]
        )
        new_sq_sum = old_sq_sum + np.square(gradient)
        linear_accum[:, active_features] += (
            gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / config.alpha * weights
        )
        grad_sq_sum[:, active_features] = new_sq_sum
    return compute_weights(linear_accum, grad_sq_sum)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature in [0.05, 20] that minimizes log loss, or 1 for empty input.

    Targets are smoothed as in Platt scaling, so perfectly classified data does not drive it to 0.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing
    temperatures = np.geomspace(0.05, 20, 201)
    losses = [-np.sum(targets * _log_softmax(logits / value)) for value in temperatures]
    return float(temperatures[np.argmin(losses)])


def _sample_excerpts(texts: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Sample a short substring of each text so the model also learns to classify short texts."""
    lengths = np.exp(rng.uniform(*np.log(_EXCERPT_CHARACTERS), len(texts))).astype(int)
    starts = rng.integers(np.maximum(pc.utf8_length(texts).to_numpy() - lengths, 0) + 1)
    spans = zip(texts, starts, starts + lengths)
    return pa.array(
        [text.as_py()[start:stop] for text, start, stop in spans], texts.type
    )


def _fit_parameters(
    texts: pa.Array,
    labels: np.ndarray,
    num_classes: int,
    idf: np.ndarray,
    config: FtrlConfig,
    seed: int,
) -> np.ndarray:
    """Fit the model and return a flat array of the temperature followed by all weights."""
    rng = np.random.default_rng(seed)
    examples = (texts, _sample_excerpts(texts, rng))
    matrix = SparseRows.stack(
        [
            tf_idf(text_slice, idf)
            for column in examples
            for _, text_slice in arrays.iter_text_slices(column)
        ]
    )
    labels = np.tile(labels, len(examples))
    is_holdout = np.tile(
        np.arange(1, len(texts) + 1) % _CALIBRATION_STRIDE == 0, len(examples)
    )
    train_idx = np.flatnonzero(~is_holdout)
    holdout_idx = np.flatnonzero(is_holdout)
    order = np.concatenate([rng.permutation(train_idx) for _ in range(config.epochs)])
    weights = train_ftrl(matrix, labels, order, num_classes, config)
    temperature = fit_temperature(
        matrix.take(holdout_idx).times(weights), labels[holdout_idx]
    )
    return np.append(temperature, weights)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with one row of weights per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, using only each row's full ``text``.

        A text that is null or has no letters gets ``und`` and 0, as does every text if the model
        has no languages. Ties resolve to the first language in code point order.
        """
        prediction = arrays.map_text_slices(
            self._verdicts, "lang_pred string, score double"
        )
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        predicted_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            logits = tf_idf(texts, self.idf).times(self.weights) / self.temperature
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            predicted_idx[has_letter] = logits.argmax(axis=1)[has_letter]
            score[has_letter] = np.exp(_log_softmax(logits).max(axis=1))[has_letter]
        predicted_labels = pa.array([*self.languages, UNDETERMINED]).take(predicted_idx)
        return pa.StructArray.from_arrays(
            [predicted_labels, pa.array(score)], ["lang_pred", "score"]
        )


def fit_language(
    docs: DataFrame,
    label_col: str = "lang",
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    config: FtrlConfig = FtrlConfig(),
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the rows where ``label_col`` and ``text`` are not null.

    Document frequencies are counted over all those rows, including duplicates. The weights and
    temperature are fitted on a class-balanced sample of at most ``max_rows`` full texts. The
    sample is also cut off after the text that brings its total size to ``max_bytes``.
    """
    labelled = docs.select(
        "doc_id", "text", col(label_col).cast("string").alias("label")
    )
    labelled = labelled.dropna(subset=["text", "label"])
    class_counts = count_rows_per_class(labelled)

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in arrays.iter_text_slices(batch["text"]):
            yield np.bincount(ngram_counts(texts).features, minlength=FEATURES)

    texts = labelled.select(make_valid_utf8("text").alias("text"))
    doc_frequencies = vector_sum(texts, count_doc_frequencies, FEATURES)
    idf = (1 + np.log((1 + sum(class_counts.values())) / (1 + doc_frequencies))).astype(
        np.float32
    )

    def fit(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        return _fit_parameters(texts, labels, len(class_counts), idf, config, seed)

    sample_keys = balanced_sample(labelled.drop("text"), class_counts, max_rows, seed)
    sample = labelled.join(broadcast(sample_keys), ["doc_id", "label"])
    params = fit_on_sample(sample, fit, max_rows, max_bytes)
    if params is None:
        return LanguageModel((), idf, np.zeros((0, FEATURES), np.float32), 1.0)
    return LanguageModel(
        tuple(class_counts), idf, params[1:].reshape(-1, FEATURES), float(params[0])
    )
