"""Streaming ingestion and run status tracking for raw feed responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from tillwind.plans.feeds.fetch import QUOTED_DAYS
from tillwind.plans.feeds.ingest import Delivery
from tillwind.plans.feeds.payloads import Feed
from tillwind.sources.tables import AppendTable, PartitionedTable
from tillwind.sources.workspace import checkpointed
from tillwind.streaming.runner import FoldedTable, Runner, batch_name

# Streamed rows use response_id instead of a surrogate key, which would depend on batch boundaries.
_ROW_SCHEMAS = {
    "currency": "response_id bigint, currency string, currency_date timestamp_ntz, rate_usd double",
    "weather": (
        "response_id bigint, day_index int, city string, country string, local_time timestamp_ntz,"
        " current_temp_c double, forecast_date date, forecast_temp_c double,"
        " wind_speed_kph double, condition string"
    ),
}

# Run ID ranges of this size are assigned to buckets round-robin, so a batch touches few buckets.
RUNS_PER_RANGE = 4096
RUN_BUCKETS = 16


def streamed_rows_table(spark: SparkSession, path: str, feed: Feed) -> AppendTable:
    """Return the append-only sink table for a feed's stream."""
    return AppendTable(spark, path, _ROW_SCHEMAS[feed.name])


def ingest_continuously(
    responses: DataFrame,
    feed: Feed,
    target: AppendTable,
    quarantine: AppendTable,
    runner: Runner,
) -> StreamingQuery:
    """Append rows from valid responses exactly once and quarantine invalid responses."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery(feed, batch_df)
        target.append(delivery.good_rows(), batch_name(batch_id))
        quarantine.append(delivery.bad_responses(), batch_name(batch_id))

    return runner.start(responses, write_batch, target)


def run_status_table(spark: SparkSession, path: str) -> FoldedTable:
    """Return the table that tracks ingestion progress for each run."""
    schema = (
        "run_id bigint, currency_dates bigint, weather_cities bigint,"
        " first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz, complete boolean,"
        " bucket int"
    )
    return FoldedTable(
        PartitionedTable(spark, path, schema, "bucket"), _aggregate_run_status
    )


def _run_bucket() -> Column:
    return expr(f"int(pmod(run_id DIV {RUNS_PER_RANGE}, {RUN_BUCKETS}))")


def track_runs(
    quotes: DataFrame, forecasts: DataFrame, status: FoldedTable, runner: Runner
) -> StreamingQuery:
    """Count the distinct dates and cities with a successful response in each run.

    A run is complete once it has all its quoted days and at least one city. Counted requests are
    persisted alongside the status table to deduplicate responses across batches.
    """
    request_keys = ["run_id", "feed", "asked"]
    schema = "run_id bigint, feed string, asked string, batch_id bigint, bucket int"
    requests = PartitionedTable(
        status.base.spark, f"{status.base.path}/_counted", schema, "bucket"
    )
    counted_requests = FoldedTable(requests, lambda df: df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        successful_df = (
            batch_df.where("status BETWEEN 200 AND 299")
            .select(*request_keys)
            .distinct()
        )
        if batch_id > 0:
            buckets = [
                row[0] for row in batch_df.select(_run_bucket()).distinct().collect()
            ]
            seen_df = counted_requests.read(buckets).where(col("batch_id") < batch_id)
            successful_df = successful_df.join(seen_df, request_keys, "left_anti")
        metadata_columns = {"batch_id": lit(batch_id), "bucket": _run_bucket()}
        successful_df = checkpointed(successful_df.withColumns(metadata_columns))
        counted_requests.add(successful_df, batch_id)
        times_df = batch_df.selectExpr(
            "run_id", "fetched_at AS first_fetched_at", "fetched_at AS last_fetched_at"
        )
        counts_df = successful_df.selectExpr(
            "run_id",
            "bigint(feed = 'currency') AS currency_dates",
            "bigint(feed = 'weather') AS weather_cities",
        )
        delta_df = _aggregate_run_status(
            times_df.unionByName(counts_df, allowMissingColumns=True)
        )
        status.add(delta_df, batch_id)

    columns = ("run_id", "fetched_at", "status")
    responses = quotes.selectExpr(
        *columns, "'currency' AS feed", "string(request_date) AS asked"
    )
    responses = responses.union(
        forecasts.selectExpr(*columns, "'weather'", "request_city")
    )
    return runner.start(responses, write_batch, status.base)


def _aggregate_run_status(partials_df: DataFrame) -> DataFrame:
    return (
        partials_df.groupBy("run_id")
        .agg(
            expr("coalesce(sum(currency_dates), 0) AS currency_dates"),
            expr("coalesce(sum(weather_cities), 0) AS weather_cities"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        .withColumn(
            "complete", expr(f"currency_dates >= {QUOTED_DAYS} AND weather_cities >= 1")
        )
        .withColumn("bucket", pmod(F.hash("run_id"), lit(RUN_BUCKETS)))
    )
