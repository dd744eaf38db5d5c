"""Operators over a total ordering that avoid global windows and windows over an entire key.

Rows are range-partitioned into slices of roughly equal size. Each slice is processed independently,
and only one summary row per slice is collected or broadcast to combine it with preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillwind.sources.workspace import checkpointed, create_small_dataframe

SLICE_COLUMN = "_slice"


def partition_into_range_slices(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``order`` and add SLICE_COLUMN, the non-decreasing partition id.

    Range boundaries are sampled and vary between executions, so checkpoint the result before
    reusing it.
    """
    return df.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())


def number_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number following ``order``."""
    return number_sliced_rows(
        partition_into_range_slices(df, order).sortWithinPartitions(*order)
    )


def number_sliced_rows(sliced_df: DataFrame) -> DataFrame:
    """Replace SLICE_COLUMN with ``position``, a global row number in ascending slice order.

    Each slice's rows must already be sorted and contiguous within one partition. Their monotonic
    ids then differ from their positions by a constant offset per slice, so no rows are shuffled.
    """
    indexed_df = checkpointed(sliced_df).withColumn(
        "_line", monotonically_increasing_id()
    )
    slice_stats = sorted(
        indexed_df.groupBy(SLICE_COLUMN).agg(F.min("_line"), F.count("*")).collect()
    )
    offsets, position = [], 1
    for slice_id, first_row_id, count in slice_stats:
        offsets.append((slice_id, position - first_row_id))
        position += count
    schema = f"{SLICE_COLUMN} {dict(sliced_df.dtypes)[SLICE_COLUMN]}, _shift bigint"
    return (
        indexed_df.join(
            broadcast(create_small_dataframe(sliced_df.sparkSession, offsets, schema)),
            SLICE_COLUMN,
        )
        .withColumn("position", col("_line") + col("_shift"))
        .drop(SLICE_COLUMN, "_line", "_shift")
    )


def with_running_totals(
    df: DataFrame, order: Sequence[Column | str], values: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total over ``order`` for each named expression in ``values``.

    ``all_<name>`` holds the grand total. ``order`` must have no ties, and the values must be
    non-null.
    """
    sliced_df = checkpointed(partition_into_range_slices(df, order))
    slice_sums = sliced_df.groupBy(SLICE_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets, totals = [], dict.fromkeys(values, 0)
    for row in sorted(slice_sums.collect()):
        offsets.append((row[SLICE_COLUMN], *totals.values()))
        totals = {name: total + row[name] for name, total in totals.items()}

    window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.join(
            broadcast(
                create_small_dataframe(
                    df.sparkSession, offsets, slice_sums.schema.toDDL()
                )
            ),
            SLICE_COLUMN,
        )
        .withColumns(
            {name: col(name) + F.sum(values[name]).over(window) for name in values}
        )
        .withColumns({f"all_{name}": lit(total) for name, total in totals.items()})
        .drop(SLICE_COLUMN)
    )


def build_scd2_intervals(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's rows, by ``time_col``, into SCD2 intervals of unchanged ``value_cols``.

    Returns the keys, a 1-based ``version``, ``valid_from``, ``valid_to`` (the next interval's
    start, or null) and the value columns. Keys must be non-null, and timestamps unique per key.
    """
    slice_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy("valid_from")
    states = df.select(
        *keys, col(time_col).alias("valid_from"), struct(*value_cols).alias("state")
    )
    intervals = checkpointed(
        partition_into_range_slices(states, [*keys, "valid_from"])
        .withColumn("same", col("state").eqNullSafe(lag("state").over(slice_window)))
        .where("NOT same")
        .select(
            SLICE_COLUMN,
            *states.columns,
            F.row_number().over(slice_window).alias("place"),
            lead("valid_from").over(slice_window).alias("valid_to"),
        )
    )
    return (
        intervals.join(
            broadcast(_reconcile_slice_boundaries(intervals, keys)),
            [SLICE_COLUMN, *keys],
            "left",
        )
        .where("place > 1 OR continues IS NOT TRUE")
        .select(
            *keys,
            (col("place") + coalesce("shift", lit(0))).cast("int").alias("version"),
            "valid_from",
            coalesce("valid_to", "next_start").alias("valid_to"),
            "state.*",
        )
    )


def _reconcile_slice_boundaries(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return adjustments for keys that cross a slice boundary, at most two rows per slice.

    ``continues`` is true if the key's first interval in the slice extends the previous one,
    ``shift`` converts per-slice row numbers to versions, and ``next_start`` ends its last interval.
    """
    row_number = col("place")
    slice_summaries = intervals.groupBy(SLICE_COLUMN, *keys).agg(
        F.max("place").alias("spans"),
        min_by("state", "place").alias("first_state"),
        max_by("state", "place").alias("last_state"),
        F.min("valid_from").alias("first_start"),
        F.min(when(row_number == 2, col("valid_from"))).alias("second_start"),
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    boundary_summaries = slice_summaries.withColumns(
        {
            "continues": col("first_state").eqNullSafe(
                lag("last_state").over(key_window)
            ),
            "crosses": coalesce(
                lag(SLICE_COLUMN).over(key_window), lead(SLICE_COLUMN).over(key_window)
            ).isNotNull(),
        }
    ).where("crosses")
    num_new_intervals = col("spans") - col("continues").cast("int")
    first_new_start = when(col("continues"), col("second_start")).otherwise(
        col("first_start")
    )
    return boundary_summaries.select(
        SLICE_COLUMN,
        *keys,
        "continues",
        (F.sum(num_new_intervals).over(key_window) - col("spans")).alias("shift"),
        F.min(first_new_start)
        .over(key_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_start"),
    )
