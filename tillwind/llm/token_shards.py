"""Build packed token matrices for training using best-fit-decreasing (Ding et al., 2024).

Each task tokenizes its documents, buffers a bounded shard of pieces and packs it locally, so token
ids are never shuffled. A shard of thousands of sequences packs about as tightly as a whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillwind.llm import texts as arrays
from tillwind.llm.staging import step_settings
from tillwind.llm.tokens import ENCODE_BYTES, Encoder, Pieces, select_id_and_text

SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens int, doc_ids array<bigint>, pieces array<int>,"
    " cu_seqlens array<int>, id_bytes int, input_ids binary, position_ids binary"
)

_CELLS_PER_BATCH = 1 << 19
# A sequence id has the partition id in its high bits and a per-task counter in this many low bits.
_TASK_SHIFT = 33


class CapacityTree:
    """A segment tree over remaining capacities that finds the best fit in logarithmic time.

    A leaf stores its capacity if a sequence has exactly that much free space. An internal node
    stores the maximum of its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences = [[] for _ in range(capacity + 1)]

    def add(self, seq_id: int, free_space: int) -> None:
        """Register sequence ``seq_id`` with ``free_space`` tokens of remaining capacity."""
        self._sequences[free_space].append(seq_id)
        self._set(free_space, free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as ``(seq_id, free_space)``, or None if nothing fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        seq_id = self._sequences[free_space].pop()
        if not self._sequences[free_space]:
            self._set(free_space, 0)
        return seq_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence id and offset, placing equal lengths in input order."""
    tree, num_sequences = CapacityTree(capacity), 0
    seq_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        seq_id, free_space = tree.take(length) or (num_sequences, capacity)
        num_sequences += seq_id == num_sequences
        seq_ids[piece], offsets[piece] = seq_id, capacity - free_space
        tree.add(seq_id, free_space - length)
    return seq_ids, offsets


@dataclass(frozen=True)
class _Shard:
    """A shard of whole documents: their ids, concatenated token ids and token counts."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    def sequences(
        self, capacity: int, pad_id: int, first_id: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack the documents into sequences and yield them in batches of bounded size."""
        pieces = Pieces.cut(self.lengths, capacity, short_first=False)
        source_offsets = arrays.lengths_to_offsets(pieces.length)
        seq_ids, seq_offsets = best_fit_decreasing(pieces.length, capacity)
        order = np.lexsort([seq_offsets, seq_ids])
        piece_bounds = arrays.lengths_to_offsets(np.bincount(seq_ids))
        batch_size = max(_CELLS_PER_BATCH // capacity, 1)
        for start in range(0, len(piece_bounds) - 1, batch_size):
            bounds = piece_bounds[start : start + batch_size + 1]
            piece_indices = order[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            num_rows = len(bounds) - 1
            lengths = pieces.length[piece_indices]
            doc_indices = pieces.document[piece_indices]
            flat_indices = arrays.concat_ranges(
                (seq_ids[piece_indices] - start) * capacity
                + seq_offsets[piece_indices],
                lengths,
            )
            input_ids = np.full(num_rows * capacity, pad_id, self.ids.dtype)
            input_ids[flat_indices] = self.ids[
                arrays.concat_ranges(source_offsets[piece_indices], lengths)
            ]
            position_ids = np.zeros_like(input_ids)
            position_ids[flat_indices] = arrays.concat_ranges(
                np.zeros_like(lengths), lengths
            )
            ends = (seq_offsets[piece_indices] + lengths).astype(np.int32)
            row_indices = np.arange(num_rows + 1)
            yield pa.record_batch(
                {
                    "sequence_id": first_id + start + row_indices[:-1],
                    "n_tokens": ends[bounds[1:] - 1],
                    "doc_ids": arrays.list_array(
                        self.doc_ids.take(doc_indices), bounds
                    ),
                    "pieces": arrays.list_array(pieces.number[piece_indices], bounds),
                    "cu_seqlens": arrays.list_array(
                        np.insert(ends, bounds[:-1], 0), bounds + row_indices
                    ),
                    "id_bytes": np.full(num_rows, input_ids.itemsize, np.int32),
                    "input_ids": _encode_matrix_rows(input_ids, capacity),
                    "position_ids": _encode_matrix_rows(position_ids, capacity),
                }
            )


def _encode_matrix_rows(flat_matrix: np.ndarray, capacity: int) -> pa.Array:
    return arrays.binary_array(
        flat_matrix, np.arange(0, len(flat_matrix) + 1, capacity)
    ).cast(pa.binary())


def _iter_token_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    shard_tokens: int,
    token_dtype: str,
) -> Iterator[_Shard]:
    buffer = []

    def flush() -> _Shard:
        doc_ids, token_ids, lengths = zip(*buffer)
        buffer.clear()
        return _Shard(
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(lengths),
        )

    for batch in batches:
        for start, texts in arrays.iter_text_slices(batch["text"], ENCODE_BYTES):
            token_ids, offsets = encoder.encode(texts)
            doc_ids = batch["doc_id"].take(np.arange(start, start + len(texts)))
            buffer.append((doc_ids, token_ids.astype(token_dtype), np.diff(offsets)))
            if sum(len(part[1]) for part in buffer) >= shard_tokens:
                yield flush()
    if buffer:
        yield flush()


def build_packed_sequences(
    docs: DataFrame, encoder: Encoder, capacity: int = 1024, shard_tokens: int = 8 << 20
) -> DataFrame:
    """Tokenize and pack all ``docs``, returning one row per sequence.

    ``input_ids`` is one row of the token matrix: ``capacity`` little-endian unsigned integers of
    ``id_bytes`` bytes each. The first ``n_tokens`` are tokens and the rest is EOS padding.
    ``position_ids`` has the same layout and resets to 0 for each segment. ``cu_seqlens`` holds
    cumulative segment lengths starting at 0. Segment i is piece ``pieces[i]`` of ``doc_ids[i]``.

    Only documents longer than ``capacity`` tokens are split, and concatenating their pieces in
    order restores all their tokens. Null or empty text encodes to a single EOS token. Rows with a
    null or duplicate ``doc_id`` are packed like any other, and empty input produces no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    token_dtype = "<u2" if max(encoder.id_limit, capacity) <= 1 << 16 else "<u4"

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << _TASK_SHIFT
        for shard in _iter_token_shards(batches, encoder, shard_tokens, token_dtype):
            for sequences in shard.sequences(capacity, encoder.end_id, next_id):
                next_id += len(sequences)
                yield sequences

    return select_id_and_text(docs).mapInArrow(pack_partition, SEQUENCES_SCHEMA)


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet to a new directory and read them back."""
    with step_settings(sequences.sparkSession):
        sequences.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    return sequences.sparkSession.read.schema(SEQUENCES_SCHEMA).parquet(path)


def to_training_arrays(
    sequences: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a non-empty batch of packed sequences to the input arrays for a training step.

    Returns the token id matrix, the position id matrix and the segment offsets into the flattened
    matrix. A sequence's padding counts as a separate segment.
    """
    token_dtype = f"<u{sequences['id_bytes'][0].as_py()}"
    input_ids, position_ids = (
        arrays.raw_bytes(sequences[name])[0]
        .view(token_dtype)
        .reshape(len(sequences), -1)
        for name in ("input_ids", "position_ids")
    )
    cu_seqlens = sequences["cu_seqlens"]
    row_indices = np.arange(len(sequences)).repeat(cu_seqlens.value_lengths())
    flat_offsets = row_indices * input_ids.shape[1] + cu_seqlens.flatten().to_numpy()
    return input_ids, position_ids, np.union1d(flat_offsets, [input_ids.size])
