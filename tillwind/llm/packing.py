"""Bulk-synchronous best-fit bin packing of pieces into sequences across the whole corpus.

Each iteration range-sorts the pending pieces together with the gaps (remaining capacity) of the
open sequences, largest first. In this order every preceding gap fits the current piece, and the
last free one is the smallest, and so the best fit. Gaps and pieces are therefore paired as in
bracket matching: a gap increases the nesting level, a piece decreases it, and each piece takes the
preceding gap on its level. Pieces competing for the same gap get different levels by rank. The
largest unmatched pieces open new sequences, up to a lower bound on the number needed. The gaps are
then updated and the remaining pieces carry over to the next iteration.

Only run lengths are collected to the driver: at most two rows per size and one per partition.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from tillwind.llm.staging import materialize, merge_struct_fields
from tillwind.operators.ordering import SLICE_COLUMN, partition_into_range_slices
from tillwind.sources.workspace import checkpointed, create_small_dataframe

_RUN_KEYS = [SLICE_COLUMN, "size", "is_gap"]
_RUNS_SCHEMA = (
    f"{SLICE_COLUMN} int, size bigint, is_gap boolean, first_line bigint, places bigint,"
    " start_level bigint, lowest_level bigint"
)


@dataclass(frozen=True)
class _SweepPlan:
    """Global state shared by all partitions for one iteration.

    For each run of equal rows, ``runs`` holds the starting level, the minimum level from there
    on, and the number of slots per gap (``places``). The iteration opens ``new_sequences``
    sequences for ``admitted`` of the unmatched pieces, leaving ``waiting`` pieces pending.
    """

    runs: DataFrame
    new_sequences: int
    admitted: int
    waiting: int
    smallest: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, adding each row's ``sequence_id`` and ``offset`` in that sequence.

    No sequence exceeds ``capacity``, pieces are contiguous from offset 0, and sequence ids start
    at 0. Every row is placed exactly once regardless of its other columns, so duplicates are
    preserved. Pieces of equal length are assigned in input order. A length that is null, below 1
    or above ``capacity`` raises ``ValueError``. Empty input produces an empty result.
    """
    keyed = materialize(
        pieces.select(
            monotonically_increasing_id().alias("key"),
            col("length").cast("bigint").alias("size"),
            struct("*").alias("row"),
        )
    )
    # Pieces are keyed by row id and gaps by sequence id.
    state = keyed.select("key", "size", lit(False).alias("is_gap"))
    order = [desc("size"), desc("is_gap"), col("key")]
    assignments, num_sequences = [], 0
    while True:
        sorted_df = checkpointed(
            partition_into_range_slices(state, order).sortWithinPartitions(*order)
        )
        sorted_df = sorted_df.withColumn("line", monotonically_increasing_id())
        plan = _plan_sweep(sorted_df, capacity)
        levels_df = _with_levels(sorted_df, plan)
        result = materialize(
            _update_gaps(
                _match_pieces_to_gaps(levels_df, plan, num_sequences, capacity),
                capacity,
            )
        )
        assignments.append(result.select("key", "sequence_id", "offset").dropna())
        if not plan.waiting:
            break
        num_sequences += plan.new_sequences
        unused_gaps = levels_df.where("low_level > high_level").select("key", "size")
        gaps = unused_gaps.union(result.select("sequence_id", "room_left"))
        state = (
            result.where("sequence_id IS NULL")
            .select("key", "size", lit(False).alias("is_gap"))
            .union(
                gaps.where(col("size") >= plan.smallest).withColumn("is_gap", lit(True))
            )
        )
    new_columns = {name: col(name) for name in ("sequence_id", "offset")}
    packed = keyed.join(reduce(DataFrame.union, assignments), "key")
    return packed.select(*merge_struct_fields("row", pieces.columns, new_columns))


def _plan_sweep(sorted_df: DataFrame, capacity: int) -> _SweepPlan:
    """Compute each partition's starting levels from the run lengths of the sorted rows."""
    size = when(col("size").between(1, capacity), col("size")).alias("size")
    runs = (
        sorted_df.groupBy(SLICE_COLUMN, size, "is_gap")
        .agg(F.min("line"), count("*"))
        .collect()
    )
    if any(run.size is None for run in runs):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    if not runs:
        return _SweepPlan(
            create_small_dataframe(sorted_df.sparkSession, [], _RUNS_SCHEMA),
            0,
            0,
            0,
            capacity,
        )
    runs.sort(key=lambda run: run[3])
    _, sizes, is_gap, _, counts = map(np.array, zip(*runs))

    # A gap's slot count is its size divided by that of the largest piece that fits, rounded down.
    next_piece_size = np.maximum.accumulate(np.where(is_gap, 0, sizes)[::-1])[::-1]
    slots = np.where(
        is_gap & (next_piece_size > 0), sizes // np.maximum(next_piece_size, 1), 0
    )
    deltas = np.where(is_gap, slots, -1) * counts
    levels = np.cumsum(deltas)
    min_levels = np.minimum.accumulate(levels[::-1])[::-1]
    run_stats = np.column_stack([slots, levels - deltas, min_levels]).tolist()
    run_rows = [(*run[:4], *stats) for run, stats in zip(runs, run_stats)]

    num_unmatched = max(-int(min_levels[0]), 0)
    new_sequences = 0
    num_admitted = 0
    if num_unmatched:
        pieces_per_sequence = capacity // int(sizes[np.argmax(levels < 0)])
        new_sequences = min(
            _min_sequences_needed(sizes, is_gap, counts, capacity),
            -(-num_unmatched // pieces_per_sequence),
        )
        num_admitted = min(new_sequences * pieces_per_sequence, num_unmatched)
    return _SweepPlan(
        create_small_dataframe(sorted_df.sparkSession, run_rows, _RUNS_SCHEMA),
        new_sequences,
        num_admitted,
        num_unmatched - num_admitted,
        int(sizes[~is_gap].min()),
    )


def _min_sequences_needed(
    sizes: np.ndarray, is_gap: np.ndarray, counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on the number of additional sequences needed.

    For each size, all pieces of at least that size must fit both by total length and by count.
    """
    lower_bound = 0
    for size in np.unique(sizes[~is_gap]):
        demand = np.where(is_gap, -counts, counts) * (sizes >= size)
        net_length = demand @ sizes
        net_count = demand @ np.where(is_gap, sizes // size, 1)
        lower_bound = max(
            lower_bound, -(-net_length // capacity), -(-net_count // (capacity // size))
        )
    return int(lower_bound)


def _with_levels(sorted_df: DataFrame, plan: _SweepPlan) -> DataFrame:
    """Add each row's level range: one level for a piece, or a gap's levels that pieces reach."""
    rank = col("line") - col("first_line")
    start = col("start_level")
    base_level = start + rank * col("places")
    is_gap = col("is_gap")
    levels = {
        "low_level": when(is_gap, greatest(base_level, "lowest_level") + 1).otherwise(
            start - rank
        ),
        "high_level": when(is_gap, base_level + col("places")).otherwise(start - rank),
    }
    return sorted_df.join(broadcast(plan.runs), _RUN_KEYS).withColumns(levels)


def _match_pieces_to_gaps(
    levels_df: DataFrame, plan: _SweepPlan, num_sequences: int, capacity: int
) -> DataFrame:
    """Assign each piece a ``sequence_id`` (null if pending) and its prior free space, ``room``.

    The sweep crosses a level at most twice per size, which bounds the rows in a window partition.
    Pieces with no preceding gap are the first to reach levels 0, -1, -2 and so on.
    """
    level_window = Window.partitionBy("level").orderBy("line")
    unmatched_rank = -col("level")
    new_sequence_id = when(
        unmatched_rank < plan.admitted,
        num_sequences + unmatched_rank % max(plan.new_sequences, 1),
    )
    return (
        levels_df.where("low_level <= high_level")
        .withColumn("level", explode(sequence("low_level", "high_level")))
        .select(
            "key",
            "size",
            "is_gap",
            coalesce(lag("key").over(level_window), new_sequence_id).alias(
                "sequence_id"
            ),
            coalesce(lag("size").over(level_window), lit(capacity)).alias("room"),
        )
        .where("NOT is_gap")
    )


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``offset``, and set ``room_left`` on the last piece of each sequence."""
    # Give each pending piece its own group to avoid skewing them all into a single task.
    group = coalesce("sequence_id", -1 - col("key"))
    sequence_window = Window.partitionBy("group").orderBy(desc("size"), "key")
    remaining = col("room") - F.sum("size").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return matched.withColumn("group", group).select(
        "key",
        "size",
        "sequence_id",
        (capacity - remaining - col("size")).alias("offset"),
        when(
            lead("key").over(sequence_window).isNull() & (group >= 0), remaining
        ).alias("room_left"),
    )
