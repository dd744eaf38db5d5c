"""Compute word shingles and keep those that occur in more than one document.

Most shingles in a corpus occur in a single document and cannot contribute to any overlap. Finding
them is the only step of a Jaccard join that shuffles every shingle, so shingles are packed into
binary blocks of one row per batch and bucket. They are partitioned by hash first, and the shared
ones are then repartitioned by document.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from tillwind.llm import texts as arrays
from tillwind.llm.texts import Words
from tillwind.llm.tiles import iter_sorted_groups
from tillwind.operators.sizing import get_shuffle_partitions

# Maximum bytes of source text per bucket, and the amount a task packs into blocks at a time.
_BUCKET_BYTES = 4 << 20

_SHUFFLE_BLOCK_SCHEMA = "bucket bigint, headers binary, rows binary, shingles binary"
_HEADER_DTYPE = np.dtype(
    [("row", "<i8"), ("id", "<i8"), ("has_id", "?"), ("size", "<i8")]
)
# During the shuffle, the lowest bit of a hash marks a shingle already known to be shared.
_SHARED_FLAG = np.uint64(1)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 63-bit hash of each ``width``-word shingle, ASCII-lowercased.

    A text with at least one but fewer than ``width`` words yields one shingle of all its words.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocabulary, word_ids = words.numbered()
    word_counts = np.diff(words.bounds)
    # Zero padding after each text completes short shingles and separates adjacent texts.
    starts = arrays.lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = arrays.hashes(vocabulary)[
        word_ids
    ]
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes = arrays.splitmix64(
            window_hashes + padded[offset : offset + len(window_hashes)]
        )
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    hashes = (
        window_hashes[arrays.concat_ranges(starts[:-1], shingle_counts)] & ~_SHARED_FLAG
    )
    return np.repeat(np.arange(len(texts), dtype=np.int32), shingle_counts), hashes


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and shingle hashes, deduplicated per text and sorted by hash."""
    parts = [
        (start, *shingle_hashes(part, width))
        for start, part in arrays.iter_text_slices(texts)
    ]
    doc_indices = np.concatenate([start + indices for start, indices, _ in parts])
    hashes = np.concatenate([hashes for *_, hashes in parts])
    order = np.argsort(hashes)
    hashes = hashes[order]
    pair_keys = np.sort(
        np.cumsum(arrays.run_starts(hashes)) * len(texts) + doc_indices[order]
    )
    is_first = arrays.run_starts(pair_keys)
    return pair_keys[is_first] % len(texts), hashes[is_first]


def _get_document_buckets(row_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return arrays.splitmix64(row_ids.astype(np.uint64)) % np.uint64(num_buckets)


def _pack_shuffle_blocks(
    headers: np.ndarray,
    row_ids: np.ndarray,
    shingles: np.ndarray,
    dest_buckets: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Pack one block per bucket, routing shingles by ``dest_buckets`` and headers by document."""
    bucket_dtype = np.min_scalar_type(num_buckets)
    doc_buckets = _get_document_buckets(headers["row"], num_buckets).astype(
        bucket_dtype
    )
    dest_buckets = dest_buckets.astype(bucket_dtype)
    header_order = np.argsort(doc_buckets, kind="stable")
    order = np.argsort(dest_buckets, kind="stable")
    doc_buckets = doc_buckets[header_order]
    dest_buckets = dest_buckets[order]
    used_buckets = np.union1d(
        doc_buckets, dest_buckets[arrays.run_starts(dest_buckets)]
    )
    bucket_edges = np.append(used_buckets, bucket_dtype.type(num_buckets))

    def pack_by_bucket(values: np.ndarray, bucket_ids: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(bucket_ids, bucket_edges) * values.itemsize
        return arrays.binary_array(values.view(np.uint8), offsets).cast(pa.binary())

    return pa.record_batch(
        {
            "bucket": used_buckets.astype(np.int64),
            "headers": pack_by_bucket(headers[header_order], doc_buckets),
            "rows": pack_by_bucket(row_ids[order], dest_buckets),
            "shingles": pack_by_bucket(shingles[order], dest_buckets),
        }
    )


def _unpack_shuffle_blocks(blocks: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    dtypes = {"headers": _HEADER_DTYPE, "rows": np.int64, "shingles": np.uint64}
    return tuple(
        arrays.raw_bytes(blocks[name])[0].view(dtype) for name, dtype in dtypes.items()
    )


def _partition_shingles(
    docs: pa.RecordBatch, texts: pa.Array, width: int, num_buckets: int
) -> pa.RecordBatch:
    """Partition the shingles of a batch of documents into shuffle blocks.

    Only a shingle's first occurrence in the batch goes to its hash bucket. The rest are known to
    be shared and go directly to their document buckets, so very common shingles cause no skew.
    """
    doc_indices, shingles = _distinct_shingles(texts, width)
    headers = np.zeros(len(docs), _HEADER_DTYPE)
    headers["row"], headers["id"] = docs["row"], pc.fill_null(docs["id"], 0)
    headers["has_id"] = docs["id"].is_valid()
    headers["size"] = np.bincount(doc_indices, minlength=len(docs))
    is_first = arrays.run_starts(shingles)
    dest_buckets = np.where(
        is_first,
        (shingles >> 1) % num_buckets,
        _get_document_buckets(headers["row"], num_buckets)[doc_indices],
    )
    shingles |= ~(is_first & np.roll(is_first, -1))
    # Sort by document because runs of equal row ids compress well.
    order = np.argsort(doc_indices.astype(np.min_scalar_type(len(docs))), kind="stable")
    return _pack_shuffle_blocks(
        headers,
        headers["row"][doc_indices[order]],
        shingles[order],
        dest_buckets[order],
        num_buckets,
    )


def _filter_shared_shingles(blocks: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Keep a bucket's shingles that occur in multiple documents and repack them by document."""
    headers, row_ids, shingles = _unpack_shuffle_blocks(blocks)
    order = np.argsort(shingles)
    is_first = arrays.run_starts(shingles[order] >> 1)
    is_shared = (shingles & _SHARED_FLAG).astype(bool)
    is_shared[order[~(is_first & np.roll(is_first, -1))]] = True
    row_ids = row_ids[is_shared]
    return _pack_shuffle_blocks(
        headers,
        row_ids,
        shingles[is_shared] >> 1,
        _get_document_buckets(row_ids, num_buckets),
        num_buckets,
    )


def _reassemble_documents(blocks: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Rebuild one row per document from a bucket's shuffle blocks."""
    headers, row_ids, shingles = _unpack_shuffle_blocks(blocks)
    headers = headers[np.argsort(headers["row"])]
    order = np.argsort(row_ids)
    shingles = shingles[order].view(np.int64)
    offsets = np.append(np.searchsorted(row_ids[order], headers["row"]), len(row_ids))
    shared_counts = np.diff(offsets)
    sizes = headers["size"].copy()
    is_candidate = (sizes > 0) & (100 * shared_counts >= percent * sizes)
    can_share_fingerprint = 100 * shared_counts >= percent * (2 * sizes - shared_counts)

    fingerprints = [None] * len(headers)
    for index in np.flatnonzero(is_candidate):
        doc_shingles = shingles[offsets[index] : offsets[index + 1]]
        doc_shingles.sort()
        suffix = [
            sizes[index],
            -1 if can_share_fingerprint[index] else headers["row"][index],
        ]
        fingerprints[index] = xxhash.xxh3_128_digest(
            np.append(doc_shingles, suffix).tobytes()
        )
    candidate_shingles = shingles[is_candidate.repeat(shared_counts)]
    return pa.record_batch(
        {
            "id": pa.array(headers["id"].copy(), mask=~headers["has_id"]),
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shingles": arrays.list_array(
                candidate_shingles,
                arrays.lengths_to_offsets(shared_counts * is_candidate),
            ),
        }
    )


def find_shared_shingles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``id, size, fingerprint, shingles`` for each row of ``docs``.

    ``size`` is the row's distinct shingle count, and ``shingles`` lists those also found in another
    row. If too few are shared to reach a Jaccard similarity of ``percent`` with any row, the list
    is empty and the fingerprint is null. Rows share a fingerprint if they have the same size and
    the same shared shingles, and that overlap meets the similarity threshold.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(docs)
    num_buckets = num_partitions * (1 + text_bytes // (_BUCKET_BYTES * num_partitions))

    def build_shuffle_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in arrays.iter_text_slices(batch["text"], _BUCKET_BYTES):
                yield _partition_shingles(
                    batch.slice(start, len(texts)), texts, width, num_buckets
                )

    def apply_per_bucket(
        blocks_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        return (
            blocks_df.repartitionById(num_partitions, col("bucket").cast("int"))
            .sortWithinPartitions("bucket")
            .mapInArrow(
                lambda batches: map(func, iter_sorted_groups(batches, ["bucket"])),
                schema,
            )
        )

    indexed_docs = docs.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("bigint").alias("id"),
        "text",
    )
    shingle_blocks = indexed_docs.mapInArrow(
        build_shuffle_blocks, _SHUFFLE_BLOCK_SCHEMA
    )
    shared_blocks = apply_per_bucket(
        shingle_blocks,
        lambda blocks: _filter_shared_shingles(blocks, num_buckets),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    schema = "id bigint, size bigint, fingerprint binary, shingles array<bigint>"
    return apply_per_bucket(
        shared_blocks, lambda blocks: _reassemble_documents(blocks, percent), schema
    )
