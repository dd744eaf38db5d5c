"""Approximate aggregations that shuffle small, mergeable sketches instead of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    lit,
    sequence,
    when,
)

from tillwind.functions.times import truncate_to_date, start_of_month
from tillwind.sources.tables import AppendTable

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8% in at most 16 kB.
_REGISTER_BITS = 14

# A KLL sketch of this size has a rank error below 0.07% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096

_TASKS_PER_MERGE = 1024


def _sketch_merge_key() -> Column:
    """Return a grouping key to merge large sketches in two stages, so no task receives them all."""
    return expr(f"spark_partition_id() div {_TASKS_PER_MERGE} AS task_block")


def _build_buyer_sketches(orders: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        orders.dropna(subset=["buy_time", "customer_id"])
        .groupBy(*keys)
        .agg(
            count("*").alias("order_rows"),
            hll_sketch_agg("customer_id", _REGISTER_BITS).alias("buyers"),
        )
    )


def estimate_buyers_per_city_month(orders: DataFrame) -> DataFrame:
    """Estimate the number of distinct buyers per city and month."""
    sketches = _build_buyer_sketches(
        orders, start_of_month("buy_time").alias("buy_month"), "city_id"
    )
    return sketches.withColumn("buyers", hll_sketch_estimate("buyers"))


def buyer_sketch_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of daily buyer sketches."""
    return AppendTable(spark, path, "buy_date date, order_rows bigint, buyers binary")


def append_buyer_sketches(
    orders: DataFrame, table: AppendTable, load_id: str | None = None
) -> None:
    """Append one sketch per order date in the batch; late-arriving orders add another for their date."""
    table.append(
        _build_buyer_sketches(orders, truncate_to_date("buy_time").alias("buy_date")),
        load_id,
    )


def estimate_trailing_buyers(sketches: DataFrame, days: int = 31) -> DataFrame:
    """Estimate distinct buyers per day and over the trailing ``days``, using only the sketches."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("buy_date", "age").alias("buy_date"))
        .agg(
            F.sum(when(is_same_day, col("order_rows"))).alias("order_rows"),
            hll_union_agg(when(is_same_day, col("buyers"))).alias("day"),
            hll_union_agg("buyers").alias("trailing"),
        )
        .where("order_rows IS NOT NULL")
        .select(
            "buy_date",
            "order_rows",
            hll_sketch_estimate("day").alias("day_buyers"),
            hll_sketch_estimate("trailing").alias(f"buyers_{days}"),
        )
    )


def estimate_cost_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order line costs per city."""
    cents = (col("costs") * 100).cast("bigint")
    quantiles = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, 0.{percentile}D) * 0.01 AS decimal(18,2))"
        f" AS p{percentile}"
        for percentile in (50, 90, 99)
    )
    return (
        orders.where("costs IS NOT NULL")
        .groupBy("city_id", _sketch_merge_key())
        .agg(kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("city_id")
        .agg(kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .selectExpr(
            "city_id", "kll_sketch_get_n_bigint(sketch) AS order_rows", *quantiles
        )
    )


def find_heavy_hitters(
    orders: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_id", "city_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Return all values that occur in at least ``min_share`` of rows, and none below half that share.

    The sketch is sized to keep the frequency error below a quarter of ``min_share``, and the filter
    threshold is the midpoint of the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    sketches = (
        expr(f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}")
        for name in columns
    )
    return (
        orders.groupBy(_sketch_merge_key())
        .agg(count("*").alias("all_rows"), *sketches)
        .unpivot("all_rows", list(columns), "key_column", "sketch")
        .groupBy("key_column")
        .agg(
            F.sum("all_rows").alias("all_rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "all_rows", "key_column", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .where(isnotnull("item") & (col("count") >= 0.75 * min_share * col("all_rows")))
        .selectExpr("key_column", "item AS key_value", "count AS order_rows")
    )
