"""Document quality scoring with a regularised quadratic discriminant on language-neutral features.

Based on Friedman, "Regularized Discriminant Analysis" (1989). Each class is modelled as a Gaussian
over variance-stabilised statistics of the full text. Fitting only requires sums, so it uses every
labelled document.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tillwind.llm import texts as arrays
from tillwind.llm.staging import collect_rows
from tillwind.llm.texts import Words
from tillwind.llm.training import get_binary_labels, sigmoid

STATISTICS = (
    "characters",
    "word_length",
    "capitals",
    "digits",
    "line_breaks",
    "punctuation",
    "symbols",
    "doubled_symbols",
    "repeated_words",
    "stuttered_words",
    "repeated_lines",
)

_LOWER, _UPPER, _DIGIT, _BLANK, _BREAK, _PUNCTUATION, _SYMBOL = _KINDS = range(7)
_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—、。，"
_NOT_LINE_BREAK = ~arrays.byte_class(b"\r\n")
# Smoothing term added to each ratio's denominator to stabilise the ratios of very short texts.
_PSEUDO_COUNT = 8


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if character.isspace():
        return _BREAK if character == "\n" else _BLANK
    if category[0] == "N":
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _arcsine_sqrt_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Apply the variance-stabilising arcsine square root transform to a smoothed ratio."""
    return np.arcsin(np.sqrt(count / (total + _PSEUDO_COUNT)))


def _equals_previous(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_repeat = np.append(~arrays.run_starts(values), False)
    is_repeat[offsets] = False
    return is_repeat[:-1]


def _count_repeats(tokens: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the total, duplicate and consecutive duplicate tokens in each text."""
    vocabulary, token_ids = tokens.numbered()
    sorted_keys = np.sort(
        arrays.offsets_to_run_ids(tokens.bounds) * len(vocabulary) + token_ids
    )
    repeats = arrays.run_sums(
        _equals_previous(sorted_keys, tokens.bounds), tokens.bounds
    )
    consecutive_repeats = arrays.run_sums(
        _equals_previous(token_ids, tokens.bounds), tokens.bounds
    )
    return np.diff(tokens.bounds), repeats, consecutive_repeats


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of transformed ``STATISTICS`` per text, all zeros for an empty text."""
    char_classes, offsets = arrays.encode_characters(texts, _classify_character)
    bin_ids = arrays.offsets_to_run_ids(offsets) * len(_KINDS) + char_classes
    counts = (
        np.bincount(bin_ids, minlength=len(texts) * len(_KINDS))
        .reshape(len(texts), -1)
        .T
    )
    length = np.diff(offsets)
    num_letters = counts[_LOWER] + counts[_UPPER]
    consecutive_symbols = arrays.run_sums(
        _equals_previous(char_classes, offsets) & (char_classes == _SYMBOL), offsets
    )
    num_words, repeated_words, consecutive_repeats = _count_repeats(Words.of(texts))
    num_lines, repeated_lines, _ = _count_repeats(Words.of(texts, _NOT_LINE_BREAK))
    features = {
        "characters": np.log1p(length),
        "word_length": np.log1p(num_letters / np.maximum(num_words, 1)),
        "capitals": _arcsine_sqrt_ratio(counts[_UPPER], num_letters),
        "digits": _arcsine_sqrt_ratio(counts[_DIGIT], length),
        "line_breaks": _arcsine_sqrt_ratio(counts[_BREAK], length),
        "punctuation": _arcsine_sqrt_ratio(counts[_PUNCTUATION], length),
        "symbols": _arcsine_sqrt_ratio(counts[_SYMBOL], length),
        "doubled_symbols": _arcsine_sqrt_ratio(consecutive_symbols, length),
        "repeated_words": _arcsine_sqrt_ratio(repeated_words, num_words),
        "stuttered_words": _arcsine_sqrt_ratio(consecutive_repeats, num_words),
        "repeated_lines": _arcsine_sqrt_ratio(repeated_lines, num_lines),
    }
    return np.column_stack([features[name] for name in STATISTICS])


@dataclass(frozen=True)
class _Gaussian:
    """A Gaussian class density with a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "_Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,kj->ik", features - self.mean, self.inverse_factor)
        return self.log_scale - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian density each for poor and good documents."""

    poor: _Gaussian
    good: _Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, ridge: float
    ) -> "QualityModel":
        """Build the model from each class's sum of outer products of ``[1, *statistics]``."""
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            zero_mean = np.zeros(len(STATISTICS))
            identity = np.eye(len(STATISTICS))
            return cls(*(_Gaussian.of(zero_mean, identity, prior) for prior in priors))
        means = sums / counts[:, None]
        scatters = products - sums[:, :, None] * means[:, None, :]
        pooled_cov = scatters.sum(axis=0) / counts.sum()
        overall_var = pooled_cov.diagonal() + priors.prod() * np.square(
            means[1] - means[0]
        )
        blended_covs = (1 - pooling) * scatters / counts[
            :, None, None
        ] + pooling * pooled_cov
        covariances = (1 - ridge) * blended_covs + ridge * np.diag(
            np.maximum(overall_var, 1e-4)
        )
        return cls(*map(_Gaussian.of, means, covariances, priors))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of ``features``."""
        return sigmoid(
            self.good.log_density(features) - self.poor.log_density(features)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is good. Null is treated as empty.

        Scores depend only on the row's text, so duplicate texts get identical scores.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(compute_text_statistics(texts)))

        return docs.withColumn("score", arrays.map_text_slices(score_texts, "double"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    pooling: float = 0.75,
    ridge: float = 0.05,
) -> QualityModel:
    """Fit a model on all ``docs`` labelled 0 (poor) or 1 (good) in ``column`` of ``labels``.

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance, then by ``ridge``
    towards the overall variances. Only the statistics are shuffled, never the texts. Duplicate
    documents each count; null and conflicting labels are ignored. If either class is missing, the
    model scores every text as the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError("pooling must lie in [0, 1] and ridge in (0, 1]")
    dim = len(STATISTICS) + 1

    def extract_features(texts: pa.Array) -> pa.Array:
        features = np.column_stack(
            [np.ones(len(texts)), compute_text_statistics(texts)]
        )
        return arrays.list_array(features.ravel(), dim * np.arange(len(texts) + 1))

    features_df = docs.select(
        "doc_id",
        arrays.map_text_slices(extract_features, "array<double>").alias("point"),
    )
    labelled = features_df.join(get_binary_labels(labels, column), "doc_id")
    return QualityModel.from_moments(
        _compute_class_moments(labelled, dim), pooling, ridge
    )


def _compute_class_moments(labelled: DataFrame, dim: int) -> np.ndarray:
    """Sum the outer products of ``point`` for each ``label``.

    The aggregation runs in the JVM: a second Python step in these tasks would double the Python
    workers that each executor keeps alive for the rest of the application.
    """
    point, (rows, columns) = col("point"), np.triu_indices(dim)
    sums = array(
        *(F.sum(point[i] * point[j]) for i, j in zip(rows.tolist(), columns.tolist()))
    )
    moments = np.zeros((2, dim, dim))
    for label, products in collect_rows(labelled.groupBy("label").agg(sums)):
        moments[label, rows, columns] = moments[label, columns, rows] = products
    return moments
