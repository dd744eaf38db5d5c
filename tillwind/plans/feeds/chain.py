"""End-to-end ingestion: fetch both feeds, land and load the responses, and evaluate the gate."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwind.operators.ordering import number_rows
from tillwind.operators.skew import join_lookup
from tillwind.plans.feeds import catchup, fetch
from tillwind.plans.feeds.ingest import Delivery
from tillwind.plans.feeds.payloads import CURRENCY, FEEDS, WEATHER
from tillwind.plans.rates.gate import gate_up_to_ids
from tillwind.session import run_concurrently
from tillwind.sources.catalog import table_path
from tillwind.sources.services import Service
from tillwind.sources.tables import AppendTable
from tillwind.sources.workspace import create_small_dataframe

_RUN_KEY_COLUMNS = ["run_id", "feed"]


def ingest_and_evaluate_gate(
    services: tuple[Service, Service],
    start_date: date,
    end_date: date,
    city_lists: DataFrame,
    targets: tuple[AppendTable, AppendTable],
    state_dir: str,
) -> DataFrame:
    """Ingest one currency run per day and one weather run per list, and return a row per run.

    ``services`` and ``targets`` are ordered as (currency, weather). ``city_lists`` has a
    ``list_id`` and a ``city_name``, which is null for an empty list. ``state_dir`` stores the runs,
    the load log, and the two raw response tables in the data folder layout.

    Each currency run includes the gate result as of that run. Runs and responses are written once
    per date range, so the call is safe to retry after an interruption at any point.
    """
    spark = city_lists.sparkSession
    load_name = f"{start_date}_{end_date}"
    runs = _plan_runs(
        fetch.daily_runs(spark, start_date, end_date), city_lists, state_dir, load_name
    )
    cities = join_lookup(city_lists.dropna().distinct(), runs, ["list_id"], "inner")
    requests = (
        fetch.quote_requests(runs.where(col("feed") == CURRENCY.name)),
        fetch.forecast_requests(cities).withColumnRenamed("city_name", "request_city"),
    )
    landing_tables = [
        fetch.response_table(spark, table_path(state_dir, feed.source), feed)
        for feed in FEEDS
    ]
    run_concurrently(
        *(
            partial(fetch.land, *args, load_name)
            for args in zip(requests, services, landing_tables)
        )
    )

    deliveries = (
        Delivery(feed, table.read()) for feed, table in zip(FEEDS, landing_tables)
    )
    load_log = catchup.load_log_table(spark, f"{state_dir}/load_log")
    log_entries = catchup.load_pending_responses(
        list(zip(deliveries, targets)), load_log
    )
    empty_run_defaults = {
        "responses": 0,
        "bad_responses": 0,
        "outcome": "empty",
        "rows_loaded": 0,
    }
    run_summary = runs.join(log_entries, _RUN_KEY_COLUMNS, "left").fillna(
        empty_run_defaults
    )
    return run_summary.join(
        _evaluate_gate_per_run(runs, log_entries, targets[0]), "run_id", "left"
    ).drop("run_id")


def _plan_runs(
    days: DataFrame, city_lists: DataFrame, state_dir: str, load_name: str
) -> DataFrame:
    """Assign a ``run_id`` to each day and city list, reusing the IDs from any previous attempt."""
    schema = "run_id bigint, feed string, as_of date, list_id bigint"
    runs_table = AppendTable(days.sparkSession, f"{state_dir}/runs", schema, "run_id")
    if runs_table.has_load(load_name):
        return runs_table.read_load(load_name)
    weather_runs = city_lists.select(
        "list_id", lit(WEATHER.name).alias("feed")
    ).distinct()
    runs = days.withColumn("feed", lit(CURRENCY.name)).unionByName(weather_runs, True)
    return runs_table.append_with_ids(
        number_rows(runs, ["feed", "as_of", "list_id"]), load_name
    )


def _evaluate_gate_per_run(
    runs: DataFrame, log_entries: DataFrame, rates_table: AppendTable
) -> DataFrame:
    """Evaluate the gate as of each daily currency run.

    Rate IDs are assigned in run order, so rows from later runs have higher IDs.
    """
    is_currency = col("feed") == CURRENCY.name
    min_run_id, max_run_id = (
        runs.where(is_currency).agg(F.min("run_id"), F.max("run_id")).first()
    )
    run_row_counts = log_entries.where(
        is_currency & (col("run_id") >= min_run_id)
    ).select("run_id", "rows_loaded")
    last_id_by_run = {}
    cutoff_id = rates_table.highest_id() or 0
    for run_id, rows_loaded in sorted(run_row_counts.collect(), reverse=True):
        if run_id <= max_run_id:
            last_id_by_run[run_id] = cutoff_id
        cutoff_id -= rows_loaded
    run_cutoffs = create_small_dataframe(
        rates_table.spark, list(last_id_by_run.items()), "run_id bigint, last_id bigint"
    )
    return run_cutoffs.join(
        gate_up_to_ids(rates_table.read(), last_id_by_run.values()), "last_id"
    ).drop("last_id")
