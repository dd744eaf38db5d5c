"""Daily exchange rate time series and derived metrics.

The source table contains many duplicates of most rates. Each transform first reduces it to one rate
per currency and day, so window partitions by currency are bounded by the number of calendar days.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    countDistinct,
    exp,
    expr,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from tillwind.functions.numbers import exceeds_with_tolerance, is_finite
from tillwind.functions.times import truncate_to_date, start_of_month
from tillwind.operators.pairs import generate_ordered_pairs

TRAILING_DAYS = 31
MIN_RATES_TO_FIT = 10

_TASKS_PER_CROSS_DAY = 4


def filter_usable_rates(rates: DataFrame) -> DataFrame:
    """Return the rows with a finite, positive rate."""
    return rates.where(is_finite("rate_usd") & (col("rate_usd") > 0))


def get_daily_rates(rates: DataFrame) -> DataFrame:
    """Deduplicate to the last loaded usable ``rate_usd`` per ``currency`` and ``rate_date``."""
    return (
        filter_usable_rates(rates)
        .groupBy("currency", truncate_to_date("currency_date").alias("rate_date"))
        .agg(max_by("rate_usd", "id").alias("rate_usd"))
    )


def latest_rate_date(rates: DataFrame) -> Column:
    """Return the latest date on which any currency has a usable rate, as a scalar subquery."""
    return (
        filter_usable_rates(rates)
        .agg(F.max(truncate_to_date("currency_date")))
        .scalar()
    )


def _currency_date_window() -> WindowSpec:
    return Window.partitionBy("currency").orderBy("rate_date")


def _build_validity_intervals(rates: DataFrame) -> DataFrame:
    """Add ``valid_until`` to daily rates: the day before the next rate, or the latest rate date."""
    valid_until = coalesce(
        lead("rate_date").over(_currency_date_window()) - 1, latest_rate_date(rates)
    )
    return get_daily_rates(rates).withColumn("valid_until", valid_until)


def forward_fill_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill each currency's daily rates; ``age_days`` counts days since the last quote."""
    return (
        _build_validity_intervals(rates)
        .withColumn(
            "age_days", expr("explode(sequence(0, datediff(valid_until, rate_date)))")
        )
        .selectExpr(
            "currency", "rate_date + age_days AS rate_date", "rate_usd", "age_days"
        )
    )


def find_missing_ranges(rates: DataFrame) -> DataFrame:
    """Return the date ranges with no usable rate after each currency's first rate."""
    return (
        _build_validity_intervals(rates)
        .where("valid_until > rate_date")
        .selectExpr(
            "currency",
            "rate_date + 1 AS first_missing",
            "valid_until AS last_missing",
            "datediff(valid_until, rate_date) AS missing_days",
        )
    )


def find_revisions(rates: DataFrame) -> DataFrame:
    """Return the first and last loaded rate for each currency and day with differing usable rates."""
    return (
        filter_usable_rates(rates)
        .groupBy("currency", truncate_to_date("currency_date").alias("rate_date"))
        .agg(
            countDistinct("rate_usd").alias("rates"),
            min_by("rate_usd", "id").alias("first_rate"),
            max_by("rate_usd", "id").alias("last_rate"),
        )
        .where("rates > 1")
        .withColumn("revision_ratio", col("last_rate") / col("first_rate"))
    )


def compare_latest_to_average(rates: DataFrame) -> DataFrame:
    """Return each currency's latest usable rate and whether it is ``above`` the mean of its rows."""
    return (
        filter_usable_rates(rates)
        .groupBy("currency", "currency_date")
        .agg(
            max_by("rate_usd", "id").alias("rate_usd"),
            F.sum("rate_usd").alias("total"),
            count("*").alias("copies"),
        )
        .groupBy("currency")
        .agg(
            F.max("currency_date").alias("latest_date"),
            max_by("rate_usd", "currency_date").alias("latest_rate"),
            F.sum("copies").alias("row_count"),
            (F.sum("total") / F.sum("copies")).alias("mean_rate"),
        )
        .withColumn("above", exceeds_with_tolerance("latest_rate", "mean_rate"))
    )


def compute_trailing_stats(rates: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Compute each daily rate's ratio to the previous one, and rolling mean/stddev over ``days``."""
    day_window = Window.partitionBy("currency").orderBy("day")
    trailing_window = day_window.rangeBetween(1 - days, 0)
    rate = col("rate_usd")
    stat_columns = {
        "change_ratio": rate / lag(rate).over(day_window),
        f"days_{days}": count(rate).over(trailing_window).cast("int"),
        f"mean_{days}": avg(rate).over(trailing_window),
        f"stddev_{days}": stddev_samp(rate).over(trailing_window),
    }
    daily_rates = get_daily_rates(rates).withColumn("day", unix_date("rate_date"))
    return daily_rates.withColumns(stat_columns).drop("day")


def compute_monthly_ohlc(rates: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and mean of the daily rates per currency and month."""
    return (
        get_daily_rates(rates)
        .groupBy("currency", start_of_month("rate_date").alias("rate_month"))
        .agg(
            min_by("rate_usd", "rate_date").alias("open_rate"),
            F.max("rate_usd").alias("high_rate"),
            F.min("rate_usd").alias("low_rate"),
            max_by("rate_usd", "rate_date").alias("close_rate"),
            avg("rate_usd").alias("mean_rate"),
            count("*").cast("int").alias("quoted_days"),
        )
    )


def compute_cross_rates(rates: DataFrame) -> DataFrame:
    """Compute ``quote_currency`` units per ``base_currency`` for each pair quoted on the same day.

    Every generated pair is an output row. The row count depends on the number of currencies and
    days, not on the size of the source table.
    """
    quotes = get_daily_rates(rates).select(
        "rate_date", struct("currency", "rate_usd").alias("quote")
    )
    return generate_ordered_pairs(
        quotes, "rate_date", "quote", lit(_TASKS_PER_CROSS_DAY)
    ).selectExpr(
        "rate_date",
        "low.currency AS base_currency",
        "high.currency AS quote_currency",
        "high.rate_usd / low.rate_usd AS cross_rate",
    )


def compute_ewma(rates: DataFrame, span: int = TRAILING_DAYS) -> DataFrame:
    """Compute the exponentially weighted moving average over each currency's full daily history."""

    def add_ewma(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("rate_date")
        rate = days["rate_usd"]
        ewma = rate.ewm(span=span, adjust=False).mean()
        return days.assign(smoothed=ewma.clip(rate.cummin(), rate.cummax()))

    schema = "currency string, rate_date date, rate_usd double, smoothed double"
    return get_daily_rates(rates).groupBy("currency").applyInPandas(add_ewma, schema)


def forecast_next_day(rates: DataFrame) -> DataFrame:
    """Forecast each currency's next-day rate with an AR(1) regression on daily log rates.

    Falls back to the latest rate if there are too few distinct rates to fit, e.g. a pegged currency.
    """
    is_consecutive_day = (
        lag("rate_date").over(_currency_date_window()) == col("rate_date") - 1
    )
    log_rate = log("rate_usd")
    prev_log_rate = log("earlier_rate")
    predicted_rate = exp(col("intercept") + col("slope") * log("latest_rate"))
    forecast = when(col("levels") >= MIN_RATES_TO_FIT, predicted_rate)
    return (
        get_daily_rates(rates)
        .withColumn(
            "earlier_rate",
            when(is_consecutive_day, lag("rate_usd").over(_currency_date_window())),
        )
        .groupBy("currency")
        .agg(
            count("earlier_rate").alias("samples"),
            countDistinct("earlier_rate").alias("levels"),
            regr_slope(log_rate, prev_log_rate).alias("slope"),
            regr_intercept(log_rate, prev_log_rate).alias("intercept"),
            max_by("rate_usd", "rate_date").alias("latest_rate"),
            (F.max("rate_date") + 1).alias("forecast_date"),
        )
        .withColumn("forecast_rate", coalesce(forecast, "latest_rate"))
        .drop("levels", "slope", "intercept")
    )
