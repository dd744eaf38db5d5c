"""Pairwise comparison within arbitrarily large buckets, using tiles of bounded size.

A bucket has a build side (``resides``), which is indexed, and a probe side (``visits``), which
queries that index. A large bucket is split into a grid, with build items hashed to rows and probe
items to columns. Each build/probe pair shares exactly one tile, and pairs are never materialized.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwind.llm import texts as arrays
from tillwind.llm.staging import materialize
from tillwind.operators.sizing import get_shuffle_partitions
from tillwind.operators.skew import join_lookup

_ROWS_PER_BATCH = 4096


def seats(entries: DataFrame, max_build_load: int, max_probe_load: int) -> DataFrame:
    """Assign ``entries`` to tiles, dropping buckets that have no pairs to compare.

    Each entry has a ``bucket``, an ``item``, a ``load`` and a build-side flag ``resides``. All
    entries are on the probe side unless a ``visits`` column says otherwise. ``max_build_load`` and
    ``max_probe_load`` are approximate limits per tile.
    """
    if "visits" not in entries.columns:
        entries = entries.withColumn("visits", lit(True))
    grid_shapes = (
        entries.groupBy("bucket")
        .agg(
            ceil(F.sum(when(col("resides"), col("load"))) / max_build_load).alias(
                "rows"
            ),
            ceil(F.sum(when(col("visits"), col("load"))) / max_probe_load).alias(
                "columns"
            ),
            count("*").alias("entries"),
        )
        .where("rows > 0 AND columns > 0 AND entries > 1")
        .drop("entries")
    )
    entries_with_grid = join_lookup(
        entries, materialize(grid_shapes), ["bucket"], "inner"
    )
    return replicate_to_tiles(entries_with_grid, col("rows"), col("columns"))


def replicate_to_tiles(entries: DataFrame, rows: Column, columns: Column) -> DataFrame:
    """Replicate build items across their grid row's tiles and probe items across their column's."""
    row = pmod(xxhash64("item", lit("row")), rows)
    column = pmod(xxhash64("item", lit("column")), columns)
    empty = array().cast("array<bigint>")
    build_tiles = when(col("resides"), sequence(row * columns, (row + 1) * columns - 1))
    probe_tiles = when(col("visits"), sequence(column, rows * columns - 1, columns))
    tile = col("tile")
    return entries.withColumn(
        "tile",
        explode(
            array_union(build_tiles.otherwise(empty), probe_tiles.otherwise(empty))
        ),
    ).withColumns(
        {
            "resides": col("resides") & (tile - tile % columns == row * columns),
            "visits": col("visits") & (tile % columns == column),
        }
    )


def apply_per_tile(
    tiled_df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``bucket`` and ``tile``, sorted by ``item``.

    Tiles are sliced from sorted batches, which is far cheaper than a grouped map when there are
    millions of small tiles.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for tile in iter_sorted_groups(batches, ["bucket", "tile"]):
            if len(result := func(tile)):
                buffer.append(result)
                buffered_rows += len(result)
            if buffered_rows >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    partitioned_df = tiled_df.repartition(
        get_shuffle_partitions(tiled_df), "bucket", "tile"
    )
    return partitioned_df.sortWithinPartitions("bucket", "tile", "item").mapInArrow(
        process_partition, schema
    )


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by integer ``keys`` into one batch per key."""

    def iter_key_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            starts = np.flatnonzero(
                np.any([arrays.run_starts(c) for c in columns], axis=0)
            )
            for start, stop in pairwise([*starts, len(batch)]):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, stop - start
                )

    for _, group in groupby(iter_key_slices(), itemgetter(0)):
        parts = [part for _, part in group]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def get_flagged_rows(tile: pa.RecordBatch, flag_col: str) -> np.ndarray:
    """Return the indices of the tile's rows where ``flag_col`` is true."""
    return np.flatnonzero(tile[flag_col].to_numpy(zero_copy_only=False))
