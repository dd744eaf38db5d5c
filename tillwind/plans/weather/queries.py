"""Weather reports and jobs. The input data directory is never modified."""

from pyspark.sql import DataFrame, SparkSession
from tillwind.plans.feeds.payloads import WEATHER
from tillwind.plans.weather import forecasts, readings
from tillwind.session import run_concurrently
from tillwind.sources.catalog import read_table
from tillwind.sources.workspace import create_work_folder


def _read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_data")


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily minimum, maximum and mean temperature for each location."""
    return readings.build_daily_summary(_read_weather(spark, data_dir))


def weather_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than 24 hours between readings for each location."""
    return readings.find_feed_gaps(_read_weather(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for forecast highs by location and lead time."""
    return forecasts.compute_forecast_accuracy(_read_weather(spark, data_dir))


def forecast_correction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear correction to next-day forecast highs for each country."""
    return forecasts.fit_correction_model(_read_weather(spark, data_dir))


def forecast_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an SCD Type 2 history built from successive forecast loads."""
    return forecasts.build_version_history(_read_weather(spark, data_dir))


def windy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's runs of two or more days with forecast winds of at least 30 km/h."""
    return forecasts.find_windy_periods(_read_weather(spark, data_dir))
