"""Forecast version history, accuracy metrics and the latest forecasts table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    date_sub,
    datediff,
    expr,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from tillwind.functions.numbers import is_finite
from tillwind.functions.times import truncate_to_date, start_of_month
from tillwind.operators.latest import latest_per_key
from tillwind.operators.ordering import build_scd2_intervals
from tillwind.operators.sizing import with_accurate_size_stats
from tillwind.operators.skew import join_lookup
from tillwind.plans.feeds.ingest import Delivery
from tillwind.plans.weather.readings import DECIMALS, LOCATION_KEYS, get_observed_highs
from tillwind.sources.tables import AppendTable, PartitionedTable
from tillwind.sources.workspace import checkpointed

LOCATION_DAY_KEYS = (*LOCATION_KEYS, "forecast_date")
FORECAST_VALUE_COLUMNS = ("forecast_temp_c", "wind_speed_kph", "condition")
MIN_FORECASTS_TO_FIT = 3


def _rounded(value: Column, name: str) -> Column:
    return F.round(value, DECIMALS).alias(name)


def _rmse(error: Column, name: str) -> Column:
    return _rounded(sqrt(avg(error * error)), name)


def _get_latest_finite_values(weather: DataFrame, value_column: str) -> DataFrame:
    """Return the latest finite value of ``value_column`` for each location and forecast date."""
    finite_rows = weather.where(is_finite(value_column)).select(
        *LOCATION_DAY_KEYS, "local_time", "id", value_column
    )
    return latest_per_key(finite_rows, LOCATION_DAY_KEYS, ["local_time", "id"]).select(
        *LOCATION_DAY_KEYS, value_column
    )


def compute_forecast_accuracy(weather: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of forecast highs by location and lead time in days."""
    forecasts = (
        weather.where(is_finite("forecast_temp_c"))
        .groupBy(*LOCATION_DAY_KEYS, "local_time")
        .agg(max_by("forecast_temp_c", "id").alias("forecast"))
    )
    error = col("forecast") - col("observed")
    return (
        join_lookup(
            forecasts,
            get_observed_highs(weather),
            LOCATION_DAY_KEYS,
            "inner",
            skewed_like=weather,
        )
        .groupBy(
            *LOCATION_KEYS,
            datediff("forecast_date", truncate_to_date("local_time")).alias("lead_days")
        )
        .agg(
            count("*").alias("forecasts"),
            _rounded(avg(error), "bias_c"),
            _rounded(avg(F.abs(error)), "mae_c"),
            _rmse(error, "rmse_c"),
        )
    )


def fit_correction_model(weather: DataFrame) -> DataFrame:
    """Fit a least-squares regression of observed highs on next-day forecast highs per country.

    The corrected RMSE is computed in a second pass. Deriving it from the regression sums would
    lose half its significant digits when the fit is good.
    """
    next_day_forecasts = weather.where(
        col("forecast_date") == truncate_to_date("local_time") + 1
    )
    samples = checkpointed(
        _get_latest_finite_values(next_day_forecasts, "forecast_temp_c")
        .join(get_observed_highs(weather), list(LOCATION_DAY_KEYS))
        .selectExpr("country", "forecast_temp_c AS forecast", "observed")
    )
    can_fit = countDistinct("forecast") >= MIN_FORECASTS_TO_FIT
    coefficients = samples.groupBy("country").agg(
        when(can_fit, regr_slope("observed", "forecast")).alias("slope"),
        when(can_fit, regr_intercept("observed", "forecast")).alias("intercept"),
    )
    return (
        join_lookup(
            samples, with_accurate_size_stats(coefficients), ["country"], "inner"
        )
        .groupBy("country")
        .agg(
            count("*").alias("samples"),
            _rounded(F.max("slope"), "slope"),
            _rounded(F.max("intercept"), "intercept"),
            _rmse(expr("forecast - observed"), "rmse_before"),
            _rmse(expr("intercept + slope * forecast - observed"), "rmse_after"),
        )
    )


def build_version_history(weather: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the forecasts for each location and forecast date."""
    dedup_keys = [*LOCATION_DAY_KEYS, "local_time"]
    deduplicated = latest_per_key(
        weather.select(*dedup_keys, "id", *FORECAST_VALUE_COLUMNS), dedup_keys, ["id"]
    )
    return build_scd2_intervals(
        deduplicated, LOCATION_DAY_KEYS, "local_time", FORECAST_VALUE_COLUMNS
    )


def find_windy_periods(
    weather: DataFrame, min_wind_kph: float = 30, min_days: int = 2
) -> DataFrame:
    """Find runs of consecutive windy days per location, using each day's latest forecast."""
    # Gaps and islands: date minus row number is constant over consecutive dates.
    # This relies on having one row per location and day.
    row_number = F.row_number().over(
        Window.partitionBy(*LOCATION_KEYS).orderBy("forecast_date")
    )
    return (
        _get_latest_finite_values(weather, "wind_speed_kph")
        .where(col("wind_speed_kph") >= min_wind_kph)
        .withColumn("spell", date_sub("forecast_date", row_number))
        .groupBy(*LOCATION_KEYS, "spell")
        .agg(
            F.min("forecast_date").alias("first_date"),
            F.max("forecast_date").alias("last_date"),
            count("*").cast("int").alias("spell_days"),
            F.max("wind_speed_kph").alias("peak_wind_kph"),
        )
        .where(col("spell_days") >= min_days)
        .drop("spell")
    )


def latest_forecasts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of the latest forecast per location and day, partitioned by month.

    ``origin``, ``source_id`` and ``day_index`` record each row's lineage and act as tie-breakers.
    """
    schema = (
        "city string, country string, local_time timestamp_ntz, current_temp_c double,"
        " forecast_date date, forecast_temp_c double, wind_speed_kph double, condition string,"
        " origin string, source_id bigint, day_index int, forecast_month date"
    )
    return PartitionedTable(spark, path, schema, "forecast_month")


def _get_latest_forecasts(df: DataFrame) -> DataFrame:
    flagged = df.withColumn("from_feed", col("origin") == "feed")
    order_by = ["local_time", "from_feed", "source_id", "day_index"]
    latest = latest_per_key(flagged, LOCATION_DAY_KEYS, order_by).drop("from_feed")
    return latest.withColumn("forecast_month", start_of_month("forecast_date"))


def build_latest_forecasts(weather: DataFrame, target: PartitionedTable) -> None:
    """Overwrite ``target`` with the latest forecasts from the stored weather data."""
    df = weather.withColumnRenamed("id", "source_id")
    target.replace(
        _get_latest_forecasts(
            df.selectExpr("*", "'stored' AS origin", "0 AS day_index")
        )
    )


def upsert_latest_forecasts(
    forecasts: Delivery, target: PartitionedTable, quarantine: AppendTable
) -> None:
    """Quarantine invalid responses and upsert valid ones into the affected month partitions.

    An older forecast never overwrites a newer one.
    """
    forecasts.set_aside(quarantine)
    valid_rows = forecasts.good_rows().withColumnRenamed("response_id", "source_id")
    changes = _get_latest_forecasts(
        valid_rows.drop("run_id", "fetched_at").withColumn("origin", lit("feed"))
    )
    target.merge(
        changes,
        lambda existing, incoming: _get_latest_forecasts(
            existing.unionByName(incoming)
        ),
    )
