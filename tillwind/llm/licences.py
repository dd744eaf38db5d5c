"""Licence notice detection using a positional index anchored on each template's rarest words.

Each template's words are indexed with their positions. Occurrences of a template's highest-IDF
words in a file give candidate start positions. The template's remaining postings are intersected
with the file at their relative positions, and a candidate with enough coverage matches only if
the template's key phrases also appear there verbatim.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillwind.llm import texts as arrays
from tillwind.llm.texts import Words
from tillwind.llm.training import vector_sum

# Maximum distance, in words, between a word's position in a notice and in its template.
SLACK = 3

_MATCHES_SCHEMA = (
    "array<struct<template: int, label: string, start: bigint, score: double>>"
)
_CELLS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class LicenceTemplate:
    """A notice template for the licence identified by ``label``.

    A match must contain all ``key_phrases``, which are excerpts of ``text``, and at least
    ``coverage`` of the text's IDF weight. By default the full text is the only key phrase.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    coverage: float = 0.8


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), arrays.NOT_ASCII_SEPARATOR)


def _lookup_word_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is out of vocabulary."""
    return pc.fill_null(pc.index_in(words.values, vocabulary), -1).to_numpy()


@dataclass(frozen=True)
class _Postings:
    """A template's word ids and weights by position, anchor positions and key phrase spans."""

    words: np.ndarray
    weights: np.ndarray
    anchors: np.ndarray
    phrases: list[slice]
    coverage: float

    @classmethod
    def of(
        cls, template: LicenceTemplate, vocabulary: pa.Array, idf: np.ndarray
    ) -> "_Postings":
        texts = [template.text, *(template.key_phrases or [template.text])]
        word_ids, *key_phrases = (
            _lookup_word_ids(_tokenize_words(pa.array([text])), vocabulary)
            for text in texts
        )
        spans = []
        for phrase in key_phrases:
            starts = [
                i
                for i in range(len(word_ids))
                if np.array_equal(word_ids[i : i + len(phrase)], phrase)
            ]
            if not len(phrase) or not starts:
                raise ValueError(
                    f"a key phrase of {template.label} is empty or not in its text"
                )
            spans.append(slice(starts[0], starts[0] + len(phrase)))
        # Every match contains the first key phrase, so its rarest word is enough to find them all.
        anchors = spans[0].start + np.argsort(-idf[word_ids[spans[0]]], kind="stable")
        return cls(
            word_ids,
            idf[word_ids] / idf[word_ids].sum(),
            anchors,
            spans,
            template.coverage,
        )

    def match(
        self, starts: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first key phrase position and score of each matching start."""
        text_ids = np.searchsorted(offsets, starts + self.anchors[0], "right") - 1
        for anchor in self.anchors[1:]:
            has_anchor = (
                word_ids.take(starts + anchor, mode="clip") == self.words[anchor]
            )
            starts = starts[has_anchor]
            text_ids = text_ids[has_anchor]
        positions = starts[:, None] + np.arange(-SLACK, len(self.words) + SLACK)
        in_bounds = (positions >= offsets[text_ids, None]) & (
            positions < offsets[text_ids + 1, None]
        )
        windows = np.where(in_bounds, word_ids.take(positions, mode="clip"), -1)
        # Boolean mask of matching template words, indexed by (start, shift, position).
        word_matches = (
            sliding_window_view(windows, len(self.words), axis=1) == self.words
        )
        scores = 1 - ~word_matches.any(axis=1) @ self.weights
        is_match = (scores >= self.coverage) & word_matches[
            :, SLACK, self.phrases[0]
        ].all(axis=1)
        for phrase in self.phrases[1:]:
            is_match &= word_matches[:, :, phrase].all(axis=2).any(axis=1)
        first_phrase_starts = starts + self.phrases[0].start - offsets[text_ids]
        return text_ids[is_match], first_phrase_starts[is_match], scores[is_match]


@dataclass(frozen=True)
class LicenceIndex:
    """Postings for a set of templates, weighted by each word's IDF in a corpus."""

    labels: list[str]
    vocabulary: pa.Array
    postings: list[_Postings]

    def scan(self, docs: DataFrame) -> DataFrame:
        """Scan each full ``text`` and add ``n_words`` and all ``matches``, ordered by start.

        Words are runs of ASCII letters, digits and characters from other scripts, with A-Z
        lowercased. Each match has the ``template`` index, its ``label``, the zero-based word
        position of its first key phrase (``start``) and the fraction of its weight covered
        (``score``). Overlapping matches are all reported. A null text has no words and no
        matches. Results depend only on the row's text, so duplicate texts get identical results.
        """
        result = arrays.map_text_slices(
            self._reports, f"n_words bigint, matches {_MATCHES_SCHEMA}"
        )
        return docs.withColumns(
            {"n_words": result["n_words"], "matches": result["matches"]}
        )

    def _reports(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_words(texts)
        word_ids = _lookup_word_ids(words, self.vocabulary)
        anchor_ids = [postings.words[postings.anchors[0]] for postings in self.postings]
        hits = np.flatnonzero(np.isin(word_ids, anchor_ids))
        empty = np.empty(0, np.int64)
        results = [(empty, empty, np.empty(0), empty)]
        for template_id, postings in enumerate(self.postings):
            starts = (
                hits[word_ids[hits] == anchor_ids[template_id]] - postings.anchors[0]
            )
            batch_size = max(_CELLS_PER_STEP // len(postings.words), 1)
            for i in range(0, len(starts), batch_size):
                matched = postings.match(
                    starts[i : i + batch_size], word_ids, words.bounds
                )
                results.append((*matched, np.full(len(matched[0]), template_id)))

        text_ids, starts, scores, template_ids = map(np.concatenate, zip(*results))
        matches = pa.StructArray.from_arrays(
            [
                template_ids.astype(np.int32),
                pa.array(self.labels).take(template_ids),
                starts,
                scores,
            ],
            ["template", "label", "start", "score"],
        ).take(np.lexsort([template_ids, starts, text_ids]))
        offsets = arrays.lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), arrays.list_array(matches, offsets)],
            ["n_words", "matches"],
        )


def index_licences(
    docs: DataFrame, templates: Sequence[LicenceTemplate]
) -> LicenceIndex:
    """Index ``templates``, computing the document frequency of their words over all ``docs``."""
    if not templates:
        raise ValueError("at least one template is needed")
    vocabulary = _tokenize_words(
        pa.array([template.text for template in templates])
    ).values.unique()
    vocab_size = len(vocabulary)

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in arrays.iter_text_slices(batch["text"]):
            words = _tokenize_words(texts)
            word_ids = _lookup_word_ids(words, vocabulary)
            doc_word_keys = np.unique(
                (arrays.offsets_to_run_ids(words.bounds) * vocab_size + word_ids)[
                    word_ids >= 0
                ]
            )
            yield np.append(
                np.bincount(doc_word_keys % vocab_size, minlength=vocab_size),
                len(texts),
            )

    counts = vector_sum(docs.select("text"), count_doc_frequencies, vocab_size + 1)
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    postings = [_Postings.of(template, vocabulary, idf) for template in templates]
    return LicenceIndex(
        [template.label for template in templates], vocabulary, postings
    )
