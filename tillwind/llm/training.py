"""Shared classifier utilities: folds, labels, corpus-wide sums and bounded training samples."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    make_valid_utf8,
    nvl,
    xxhash64,
)

from tillwind.llm.staging import collect_rows
from tillwind.sources.workspace import create_small_dataframe

MAX_CLASSES = 1000
_SUM_BLOCK = 1 << 14


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id``, as a string, hashes (CRC-32) to ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, other values and conflicts."""
    label = col(label_col).try_cast("int")
    return (
        labels.where(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
        .select("doc_id", "label")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def vector_sum(
    df: DataFrame,
    vectors_fn: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    length: int,
) -> np.ndarray:
    """Sum the vectors that ``vectors_fn`` yields for all batches of ``df``.

    Each task computes a partial sum, and a second stage merges those sums block by block, so the
    driver collects only one vector regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (vector for batch in batches for vector in vectors_fn(batch)),
            np.zeros(length),
        )
        for start in range(0, length, _SUM_BLOCK):
            if (block := total[start : start + _SUM_BLOCK]).any():
                yield pa.record_batch({"start": [start], "block": [block.tobytes()]})

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(block.as_buffer())
        for start, block in totals.items():
            yield pa.record_batch({"start": [start], "block": [block.tobytes()]})

    schema = "start bigint, block binary"
    blocks = (
        df.mapInArrow(sum_partition, schema)
        .repartition("start")
        .mapInArrow(merge_blocks, schema)
    )
    total = np.zeros(length)
    for start, block in collect_rows(blocks):
        total[start : start + _SUM_BLOCK] = np.frombuffer(block)
    return total


def count_rows_per_class(labels: DataFrame) -> dict:
    """Count rows per ``label``, in label order. Raise if there are more than MAX_CLASSES labels."""
    counts = (
        labels.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"a classifier takes at most {MAX_CLASSES} different labels")
    return dict(counts)


def balanced_sample(
    labels: DataFrame, class_counts: dict, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``labels``, balancing classes as far as their sizes allow.

    Returns ``doc_id``, ``label``, ``class`` (the label's index in ``class_counts``) and ``draw``
    (a seeded random sort key). Any prefix in ``draw`` order is also a balanced sample.
    """
    classes = create_small_dataframe(
        labels.sparkSession,
        [
            (label, index, size)
            for index, (label, size) in enumerate(class_counts.items())
        ],
        f"label {dict(labels.dtypes)['label']}, class int, size bigint",
    )
    uniform = xxhash64(lit(seed), "doc_id") / 2.0**64 + 0.5
    return (
        labels.join(broadcast(classes), "label")
        .select("doc_id", "label", "class", (uniform * col("size")).alias("draw"))
        .where(col("draw") <= max_rows)
        .orderBy("draw", "doc_id", "class")
        .limit(max_rows)
        .distinct()
    )


def fit_on_sample(
    sample: DataFrame,
    fit_fn: Callable[[pa.Array, np.ndarray], np.ndarray],
    max_rows: int,
    max_bytes: int,
) -> np.ndarray | None:
    """Run ``fit_fn`` on a sample's ``text`` and ``class`` in one task and return the parameters.

    Untruncated texts are taken in ``draw`` order until ``max_rows`` or ``max_bytes`` is reached.
    Returns None if there are no rows.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        rows_left = max_rows
        bytes_left = max_bytes
        for batch in batches:
            lengths = pc.binary_length(batch["text"]).to_numpy()
            count = min(
                rows_left, int(np.sum(np.cumsum(lengths) - lengths < bytes_left))
            )
            if count:
                buffer.append(batch[:count])
                rows_left = rows_left - count
                bytes_left = bytes_left - int(lengths[:count].sum())
        if buffer:
            train_batch = pa.concat_batches(buffer)
            buffer.clear()
            params = fit_fn(
                train_batch["text"], train_batch["class"].to_numpy()
            ).astype(np.float32)
            yield pa.record_batch({"parameters": [params.tobytes()]})

    train_df = sample.select(
        make_valid_utf8(nvl("text", lit(""))).alias("text"), "class", "draw"
    )
    sorted_df = train_df.repartition(1).sortWithinPartitions("draw", "class", "text")
    param_rows = collect_rows(sorted_df.mapInArrow(fit_partition, "parameters binary"))
    return np.frombuffer(param_rows[0][0], np.float32) if param_rows else None
