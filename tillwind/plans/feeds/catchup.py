"""Incremental ingestion of landed responses that are not yet recorded in the load log."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    nvl,
    when,
)

from tillwind.operators.skew import join_lookup
from tillwind.plans.feeds.ingest import Delivery
from tillwind.session import run_concurrently
from tillwind.sources.tables import AppendTable
from tillwind.sources.workspace import tabled

_LOG_KEY_COLUMNS = ["run_id", "feed"]
_SUMMARY_COLUMNS = [
    *_LOG_KEY_COLUMNS,
    "responses",
    "bad_responses",
    "outcome",
    "rows_loaded",
]


def load_log_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the log table that records each incremental load per run and feed.

    An entry counts the new responses in that load, up to the ``last_response_id`` high-water mark,
    and records the failure ``reason`` of the first invalid one.
    """
    schema = (
        "run_id bigint, feed string, responses bigint, bad_responses bigint, outcome string,"
        " rows_loaded bigint, last_response_id bigint, reason string"
    )
    return AppendTable(spark, path, schema)


def load_pending_responses(
    loads: Sequence[tuple[Delivery, AppendTable]], load_log: AppendTable
) -> DataFrame:
    """Load each feed's pending responses into its target table and return totals for all runs.

    Landed responses are loaded all-or-nothing per run and feed, and feeds are independent. A run
    is reopened to process late-arriving responses. An invalid one fails the run from then on;
    previously loaded rows are retained, so ``rows_loaded`` still reconciles with the table.

    Retries are idempotent: the log is written last and every table uses the log's next load name,
    so a restart overwrites the output of an interrupted attempt.
    """
    load_name = load_log.next_load("catchup")
    has_prior_load = bool(load_log.last_load())
    log_summary = _aggregate_log_entries(load_log.read())

    def load_feed(delivery: Delivery, target: AppendTable) -> DataFrame:
        feed_log = log_summary.where(col("feed") == delivery.feed.name)
        if has_prior_load:
            delivery = _get_pending_responses(delivery, feed_log)
        delivery.append(delivery.whole_run_rows(), target, load_name)
        return _count_responses_per_run(delivery)

    counts = reduce(
        DataFrame.union,
        run_concurrently(*(partial(load_feed, *load_args) for load_args in loads)),
    )
    feed_names = explode(lit([delivery.feed.name for delivery, _ in loads])).alias(
        "feed"
    )
    unlogged_keys = counts.select("run_id", feed_names).join(
        log_summary, _LOG_KEY_COLUMNS, "left_anti"
    )
    load_log.append(
        _aggregate_log_entries(
            counts.unionByName(unlogged_keys, allowMissingColumns=True)
        ),
        load_name,
    )
    return _aggregate_log_entries(load_log.read()).select(*_SUMMARY_COLUMNS)


def _get_pending_responses(delivery: Delivery, feed_log: DataFrame) -> Delivery:
    """Return the responses above each run's high-water mark, without reading older bodies."""
    id_ranges = delivery.responses.groupBy("run_id").agg(
        F.min("response_id").alias("oldest"), F.max("response_id").alias("newest")
    )
    pending_runs = tabled(
        id_ranges.join(feed_log, "run_id", "left")
        .withColumn("resume_from", nvl(col("last_response_id") + 1, "oldest"))
        .where("newest >= resume_from")
        .select("run_id", "resume_from", "outcome")
    )
    min_resume_id = pending_runs.agg(F.min("resume_from")).first()[0]
    recent_responses = delivery.responses.where(col("response_id") >= min_resume_id)
    pending_responses = join_lookup(
        recent_responses, pending_runs, ["run_id"], "inner"
    ).where("response_id >= resume_from")
    failed_runs = pending_runs.where("outcome = 'failed'").select("run_id")
    return Delivery(
        delivery.feed, pending_responses.select(*recent_responses.columns), failed_runs
    )


def _count_responses_per_run(delivery: Delivery) -> DataFrame:
    counts = delivery.judged.groupBy(
        "run_id", lit(delivery.feed.name).alias("feed")
    ).agg(
        count("*").alias("responses"),
        F.sum(array_size("rows")).alias("rows_loaded"),
        F.max("response_id").alias("last_response_id"),
    )
    rejected_runs = delivery.refused_runs().distinct().withColumn("refused", lit(True))
    return (
        counts.join(
            delivery.failed_runs().drop("feed", "response_id"), "run_id", "left"
        )
        .join(rejected_runs, "run_id", "left")
        .withColumn("rows_loaded", when(isnull("refused"), col("rows_loaded")))
    )


def _aggregate_log_entries(log_entries: DataFrame) -> DataFrame:
    """Aggregate log entries to one row per run and feed, treating null counts as 0."""
    count_cols = ("responses", "bad_responses", "rows_loaded")
    outcome = when(col("bad_responses") > 0, "failed").when(
        col("rows_loaded") == 0, "empty"
    )
    return (
        log_entries.groupBy(_LOG_KEY_COLUMNS)
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
            F.max("last_response_id").alias("last_response_id"),
            F.min("reason").alias("reason"),
        )
        .withColumn("outcome", outcome.otherwise("loaded"))
    )
