"""Weather observations. Readings are keyed by location (city and country) and local time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lag, max_by

from tillwind.functions.numbers import is_finite
from tillwind.functions.times import truncate_to_date, hours_between

LOCATION_KEYS = ("city", "country")

# Round means so that results do not depend on Spark's floating-point summation order.
DECIMALS = 9


def build_daily_summary(weather: DataFrame) -> DataFrame:
    """Deduplicate readings and compute the daily min, max and mean temperature per location."""
    return (
        weather.where(is_finite("current_temp_c"))
        .groupBy(*LOCATION_KEYS, "local_time")
        .agg(max_by("current_temp_c", "id").alias("temp_c"))
        .groupBy(*LOCATION_KEYS, truncate_to_date("local_time").alias("reading_date"))
        .agg(
            count("*").alias("readings"),
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
            F.round(avg("temp_c"), DECIMALS).alias("mean_temp_c"),
        )
    )


def get_observed_highs(weather: DataFrame) -> DataFrame:
    """Return each location's observed daily high, with the date as join key ``forecast_date``."""
    return (
        weather.where(is_finite("current_temp_c"))
        .groupBy(*LOCATION_KEYS, truncate_to_date("local_time").alias("forecast_date"))
        .agg(F.max("current_temp_c").alias("observed"))
    )


def find_feed_gaps(weather: DataFrame) -> DataFrame:
    """Find gaps of more than 24 hours between consecutive readings for each location.

    Such a gap always crosses a date boundary, so only each day's first and last readings are
    compared. This limits each window partition to one row per day.
    """
    return (
        weather.groupBy(*LOCATION_KEYS, truncate_to_date("local_time").alias("day"))
        .agg(F.min("local_time").alias("gap_end"), F.max("local_time").alias("day_end"))
        .withColumn(
            "gap_start",
            lag("day_end").over(Window.partitionBy(*LOCATION_KEYS).orderBy("day")),
        )
        .where("gap_end - gap_start > INTERVAL 24 HOURS")
        .select(*LOCATION_KEYS, "gap_start", "gap_end")
        .withColumn("gap_hours", hours_between("gap_start", "gap_end"))
    )
