"""Tokenize documents and split them losslessly into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tillwind.llm import texts as arrays

# Larger batches have a higher share of duplicate words, which are encoded only once.
ENCODE_BYTES = 2 << 20
# Each task caches token ids per word until the cache reaches this size. Nothing is evicted.
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 512

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encode text with a ``tokenizers`` file, appending ``end_id`` but no other special tokens.

    The file is read on the driver and serialized with the tasks. A byte-level tokenizer never
    merges across the space before a word, so it is only called for words missing from the task's
    cache. Any other tokenizer encodes the full texts.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        spec = json.loads(self._definition)
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.id_limit = max(end_id, *vocabulary.values()) + 1
        self._by_words = _splits_at_word_boundaries(spec)
        added_tokens = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._starts_word = ~arrays.byte_class(
            _WHITESPACE_LEAD_BYTES
            + bytes(content[0] for content in added_tokens.values())
        )
        self._token_bytes = np.zeros(self.id_limit, np.int32)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(added_tokens.get(token_id, token))
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, offsets = (
            self._encode_words(texts) if self._by_words else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = [
            np.array(encode([text], add_special_tokens=False)[0].ids, "<u4")
            for text in texts.to_pylist()
        ]
        ids = np.concatenate([np.empty(0, "<u4"), *ids_per_text])
        return ids, arrays.lengths_to_offsets(
            [len(text_ids) for text_ids in ids_per_text]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrays.raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._known_words, words)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_words = words.take(cache_misses)
        new_ids = self._ids_of_new(new_words)
        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), new_ids])
        if self._known_words.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _ids_of_new(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, concatenating only where the tokenizer will split them again."""
        data, offsets = arrays.raw_bytes(words)
        first_byte = data[offsets[:-1]]
        second_byte = data.take(offsets[:-1] + 1, mode="clip")
        can_concat = (
            (np.diff(offsets) > 1)
            & (first_byte == ord(" "))
            & self._starts_word[second_byte]
        )
        can_concat[::_WORDS_PER_CALL] = False
        word_batches = arrays.binary_array(data, offsets[np.append(~can_concat, True)])
        ids, _ = self._encode_whole(word_batches.cast(pa.large_string()))
        id_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids)


def _splits_at_word_boundaries(spec: dict) -> bool:
    """Return whether a tokenizer preserves every byte and splits at each space before a word."""
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    return (
        not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not model.get("continuing_subword_prefix")
        and not model.get("end_of_word_suffix")
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in spec["added_tokens"]
        )
    )


@dataclass(frozen=True)
class Pieces:
    """Consecutive document pieces: document index, piece number, start offset and length."""

    document: np.ndarray
    number: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def cut(cls, lengths: np.ndarray, max_length: int, short_first: bool) -> "Pieces":
        """Split documents of positive ``lengths`` into full pieces and at most one shorter each."""
        piece_counts = -(-lengths // max_length)
        doc_index = np.repeat(np.arange(len(lengths)), piece_counts)
        piece_index = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        shift = (-lengths % max_length)[doc_index] if short_first else 0
        start = np.maximum(piece_index * max_length - shift, 0)
        stop = np.minimum((piece_index + 1) * max_length - shift, lengths[doc_index])
        return cls(doc_index, piece_index.astype(np.int32), start, stop - start)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for encoding, replacing invalid UTF-8 with U+FFFD."""
    return docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, max_length: int
) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids`` for the pieces of every row, without a shuffle.

    Only documents over ``max_length`` tokens are split, and only their first piece may be shorter.
    ``ids`` holds little-endian uint32 values. A null or empty text yields only the end token id.
    Rows with a null or duplicate ``doc_id`` are encoded like any other row.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, texts in arrays.iter_text_slices(
                batch["text"], ENCODE_BYTES
            ):
                ids, offsets = encoder.encode(texts)
                pieces = Pieces.cut(np.diff(offsets), max_length, short_first=True)
                piece_ids = arrays.binary_array(
                    ids, arrays.lengths_to_offsets(pieces.length)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(first_row + pieces.document),
                        "piece": pieces.number,
                        "start": pieces.start,
                        "length": pieces.length,
                        "ids": piece_ids.cast(pa.binary()),
                    }
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)
