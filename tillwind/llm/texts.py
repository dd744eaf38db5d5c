"""Vectorized operations on text batches that avoid Python loops over characters or words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Tasks process slices of whole texts. A slice ends with the text that reaches this size.
MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 4096


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_WHITESPACE = ~byte_class(b" \t\n\v\f\r")
# Matches ASCII letters and digits, and all non-ASCII characters.
NOT_ASCII_SEPARATOR = ~byte_class(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start row, slice)`` for bounded slices of whole texts, treating nulls as empty."""
    texts = pc.fill_null(texts, "")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + max_bytes)),
            start + MAX_SLICE_ROWS,
        )
        yield start, texts[start:stop]
        start = stop
        # Arrow's memory pool retains freed memory, and Python workers are reused across tasks.
        pa.default_memory_pool().release_unused()


def map_text_slices(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to slices of the ``text`` column using an Arrow UDF."""

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(part) for _, part in iter_text_slices(texts)])

    return apply_to_slices(make_valid_utf8("text"))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values``, returning zero for empty runs."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values that mixes all bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per run of ``data``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hashes(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value."""
    digests = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(values))


def encode_characters(
    texts: pa.Array, encode_char: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return character codes and text offsets, encoding each distinct character only once."""
    joined = raw_bytes(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
    counts = np.bincount(code_points)
    distinct_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), np.uint32)
    lookup[distinct_points] = [
        encode_char(chr(code_point)) for code_point in distinct_points
    ]
    return lookup[code_points], lengths_to_offsets(pc.utf8_length(texts).to_numpy())


@dataclass(frozen=True)
class Words:
    """The words of a text batch in order: their bytes, byte positions and per-text offsets."""

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITESPACE) -> "Words":
        """Split each text into words, defined as maximal runs of ``word_bytes``."""
        data, text_offsets = raw_bytes(texts)
        in_word = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
        continues_word = np.zeros(len(data) + 1, dtype=bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        values = binary_array(data[in_word], lengths_to_offsets(lengths))
        return cls(values, starts, np.searchsorted(starts, text_offsets))

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)
