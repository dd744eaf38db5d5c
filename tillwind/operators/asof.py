"""As-of join: enrich each row with the latest reading for its key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, asc_nulls_last, col, explode, expr, last, when

from tillwind.functions.times import truncate_to_date
from tillwind.operators.skew import SALT_COLUMN, find_hot_keys, salt_hot_keys


def asof_join_within_24h(
    df: DataFrame, readings: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest reading in the 24 hours up to the row's ``time_col``.

    Both bounds are inclusive, and unmatched rows get null. ``readings`` must contain ``key_col``,
    ``time_col`` and a non-null ``value_col``, with one row per key and timestamp.

    Both sides are unioned and sorted, then readings are forward-filled, so each row is compared
    with at most one reading. The window is partitioned by day and key, and hot pairs are salted.
    """
    day = truncate_to_date(time_col)
    measured_at = col(time_col).alias("_measured_at")
    readings = readings.dropna(subset=[key_col]).select(
        key_col,
        time_col,
        value_col,
        measured_at,
        explode(array(day, day + 1)).alias("_day"),
    )
    dated_df = df.withColumn("_day", day)
    join_keys = [key_col, "_day"]
    dated_df, readings = salt_hot_keys(
        dated_df, readings, join_keys, find_hot_keys(dated_df, join_keys)
    )

    window = (
        Window.partitionBy("_day", key_col, SALT_COLUMN)
        .orderBy(time_col, asc_nulls_last("_measured_at"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_time, last_value = (
        last(name, True).over(window) for name in ("_measured_at", value_col)
    )
    within_tolerance = last_time >= col(time_col) - expr("INTERVAL 24 HOURS")
    return (
        dated_df.unionByName(readings, allowMissingColumns=True)
        .withColumn(value_col, when(within_tolerance, last_value))
        .where(col("_measured_at").isNull())
        .select(*df.columns, value_col)
    )
