"""Single-run ingestion: call the services, land the responses and write the parsed rows."""

import logging
from datetime import date
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, when

from tillwind.operators.ordering import number_rows
from tillwind.plans.feeds import fetch
from tillwind.plans.feeds.payloads import (
    CURRENCY,
    FEEDS,
    FORECAST_DAYS,
    WEATHER,
    Feed,
    is_bad_response,
    weather_feed,
)
from tillwind.session import run_concurrently
from tillwind.sources import csv_files, yaml_files
from tillwind.sources.database import Database, DatabaseTable, configured_database
from tillwind.sources.services import HttpService, Service
from tillwind.sources.tables import AppendTable
from tillwind.sources.workspace import checkpointed

log = logging.getLogger(__name__)

# Name of the API key query parameter for each service.
KEY_PARAMETERS = {"currency": "access_key", "weather": "key"}

LANDING_SETTING = "spark.tillwind.landing"


def get_configured_service(spark: SparkSession, feed: Feed) -> HttpService | None:
    """The live service in the settings ``spark.tillwind.<feed>.url`` and ``.secret``, if any."""
    url = spark.conf.get(f"spark.tillwind.{feed.name}.url", None)
    if not url:
        return None
    secret = spark.conf.get(f"spark.tillwind.{feed.name}.secret")
    return HttpService(url, KEY_PARAMETERS[feed.name], secret)


def get_configured_endpoints(
    spark: SparkSession,
) -> tuple[HttpService, HttpService, Database] | None:
    """Return both services and the database, if configured; raise on a partial configuration."""
    endpoints = (
        *(get_configured_service(spark, feed) for feed in FEEDS),
        configured_database(spark),
    )
    if any(endpoints) and not all(endpoints):
        raise ValueError(
            "set spark.tillwind.<currency|weather|database>.url, all three"
        )
    return endpoints if all(endpoints) else None


def _validate_responses(
    responses: DataFrame, feed: Feed, errors_path: str
) -> DataFrame:
    """Validate responses, appending missing and invalid ones to the table at ``errors_path``."""
    outcome = when(col("answered"), col("outcome")).otherwise("unanswered")
    validated = checkpointed(
        feed.judge(responses).withColumn("outcome", outcome).drop("body")
    )
    errors = validated.where(is_bad_response()).drop("rows")
    AppendTable(responses.sparkSession, errors_path, errors.schema.toDDL()).append(
        errors
    )
    log.info("unanswered and bad %s requests are listed in %s", feed.name, errors_path)
    return validated


def ingest_to_database(
    cities: DataFrame,
    quote_service: Service,
    forecast_service: Service,
    landing_dir: str,
    database: Database,
    as_of: date | None = None,
) -> DataFrame:
    """Fetch and load quotes up to ``as_of`` (default: today) and forecasts for all cities.

    Raw responses are stored under ``landing_dir``. Each feed's valid responses are appended to its
    database table in one transaction, and errors are recorded alongside the raw responses. Returns
    the ``requests`` and ``rows_loaded`` counts per ``feed`` and ``outcome``.
    """
    as_of = as_of or date.today()
    run = fetch.daily_runs(cities.sparkSession, as_of, as_of)
    # Loads create and drop tables, so concurrent loads can deadlock on the database catalog.
    load_lock = Lock()

    def load_feed(feed: Feed, responses: DataFrame, sort_cols: list[str]) -> DataFrame:
        validated = _validate_responses(
            responses, feed, f"{landing_dir}/{feed.name}_problems"
        )
        rows = validated.selectExpr("inline(rows)").drop("day_index")
        numbered_rows = number_rows(rows, sort_cols)
        with load_lock:
            DatabaseTable(database, feed.target, feed.target).append_with_ids(
                numbered_rows
            )
        return validated.groupBy(lit(feed.name).alias("feed"), "outcome").agg(
            count("*").alias("requests"),
            coalesce(F.sum(array_size("rows")), lit(0)).alias("rows_loaded"),
        )

    def load_rates() -> DataFrame:
        responses = fetch.fetch_quotes(
            run, quote_service, f"{landing_dir}/currency_answers"
        )
        return load_feed(CURRENCY, responses, ["currency_date", "currency"])

    def load_weather() -> DataFrame:
        responses = fetch.fetch_forecasts(
            cities, forecast_service, f"{landing_dir}/weather_answers"
        )
        return load_feed(
            WEATHER, responses, ["city", "country", "local_time", "forecast_date"]
        )

    return reduce(DataFrame.union, run_concurrently(load_rates, load_weather))


def write_weather_report(
    spark: SparkSession,
    cities_path: str,
    service: Service,
    landing_dir: str,
    report_path: str,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Fetch forecasts for the cities in YAML lists and write them as CSV files sorted by city.

    Raw responses, and the cities with missing or invalid responses, are stored under
    ``landing_dir``. Returns the report read back from ``report_path``.
    """
    feed = weather_feed(days)
    cities = yaml_files.read_yaml(spark, cities_path, "city_name string")
    responses = fetch.fetch_forecasts(
        cities, service, f"{landing_dir}/weather_answers", days
    )
    validated = _validate_responses(responses, feed, f"{landing_dir}/weather_problems")
    rows = validated.selectExpr("request_city", "inline(rows)")
    csv_files.write_sorted_csv(rows, report_path, ["city", "request_city", "day_index"])
    return csv_files.read_csv(spark, report_path, rows.schema)
