"""Exchange rate reports and jobs. The data folder is read-only; jobs write to a work folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from tillwind.plans.feeds.payloads import CURRENCY
from tillwind.plans.rates import refetch, series
from tillwind.session import run_concurrently
from tillwind.sources.catalog import SCHEMAS, read_table, table_path
from tillwind.sources.database import session_database
from tillwind.sources.tables import AppendTable
from tillwind.sources.workspace import checkpointed, create_work_folder


def _read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "currency_data")


def rates_latest_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each currency's latest rate with its all-time average."""
    return series.compare_latest_to_average(_read_rates(spark, data_dir))


def rates_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill rates so that each currency has a rate for every calendar day."""
    return series.forward_fill_rates(_read_rates(spark, data_dir))


def rates_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges that have no valid rate and need to be refetched."""
    return series.find_missing_ranges(_read_rates(spark, data_dir))


def rates_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose rate changed between reloads, making the currency gate check ambiguous."""
    return series.find_revisions(_read_rates(spark, data_dir))


def rates_trailing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily changes and trailing 31-day stats to detect spikes and decimal point errors."""
    return series.compute_trailing_stats(_read_rates(spark, data_dir))


def rates_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's monthly open, high, low, close (OHLC) and mean rate."""
    return series.compute_monthly_ohlc(_read_rates(spark, data_dir))


def rates_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cross rates for every currency pair from their USD rates."""
    return series.compute_cross_rates(_read_rates(spark, data_dir))


def rates_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average (EWMA) baseline for each currency."""
    return series.compute_ewma(_read_rates(spark, data_dir))


def rates_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each currency's rate for the day after its latest observation."""
    return series.forecast_next_day(_read_rates(spark, data_dir))
