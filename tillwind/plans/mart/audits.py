"""Data quality checks that explain discrepancies between the mart and the orders fact table."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    timestamp_add,
    when,
    zeroifnull,
)

from tillwind.functions.numbers import MONEY_TOTAL_TYPE, money_or_zero
from tillwind.functions.times import truncate_to_date, start_of_day
from tillwind.operators.skew import join_lookups
from tillwind.plans.mart.star import (
    ORDER_LINE_COLUMNS,
    Star,
    get_customer_fanout,
    get_join_fanout,
)

DAILY_RUN_HOUR = 5

# (foreign key column, relationship name, referenced dimension table).
_ORDER_FOREIGN_KEYS = (
    ("city_id", "order_city", "d_cities"),
    ("product_id", "order_product", "d_products"),
    ("customer_id", "order_customer", "d_customers"),
)


def reconcile_daily_totals(star: Star) -> DataFrame:
    """Compare daily totals before and after dimension joins to detect duplicate-key fan-out."""
    fanout_lookups = {
        "customer_id": get_customer_fanout(star),
        "product_id": get_join_fanout(star.order_products(), "product_id"),
        "city_id": get_join_fanout(star.order_cities(), "city_id"),
    }
    fanout = math.prod(coalesce(f"{key}_times", lit(1)) for key in fanout_lookups)
    totals_by_fanout = (
        join_lookups(
            star.orders.where("buy_time IS NOT NULL").drop("loaded_at"), fanout_lookups
        )
        .groupBy(
            truncate_to_date("buy_time").alias("buy_date"), fanout.alias("matches")
        )
        .agg(
            count("*").alias("rows"),
            *(F.sum(name).alias(name) for name in ("amount", "costs")),
        )
    )
    metric_types = {"rows": "bigint", "amount": "bigint", "costs": MONEY_TOTAL_TYPE}
    agg_exprs = (
        F.sum(col(name) * factor).cast(data_type).alias(f"{prefix}_{name}")
        for prefix, factor in (("fact", lit(1)), ("mart", col("matches")))
        for name, data_type in metric_types.items()
    )
    return (
        totals_by_fanout.groupBy("buy_date")
        .agg(*agg_exprs)
        .withColumnRenamed("mart_rows", "matched_rows")
        .withColumn("balanced", col("matched_rows") == col("fact_rows"))
    )


def count_late_orders(orders: DataFrame, run_hour: int = DAILY_RUN_HOUR) -> DataFrame:
    """Count each day's orders that arrived too late for the next day's run at ``run_hour``."""
    run_start = timestamp_add("HOUR", lit(24 + run_hour), start_of_day("buy_time"))
    is_late = col("loaded_at") >= run_start
    return (
        orders.where("buy_time IS NOT NULL")
        .groupBy(truncate_to_date("buy_time").alias("buy_date"))
        .agg(
            count("*").alias("order_rows"),
            count_if(is_late).alias("missed_rows"),
            money_or_zero(F.sum(when(is_late, col("costs")))).alias("missed_costs"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def summarize_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Count duplicate order lines per day and sum the amount and costs they add to the mart."""
    num_duplicates = col("count") - 1
    return (
        orders.where("buy_time IS NOT NULL")
        .groupBy(*ORDER_LINE_COLUMNS)
        .count()
        .groupBy(truncate_to_date("buy_time").alias("buy_date"))
        .agg(
            F.sum("count").alias("order_rows"),
            F.sum(num_duplicates).alias("extra_rows"),
            zeroifnull(F.sum(num_duplicates * col("amount"))).alias("extra_amount"),
            money_or_zero(
                F.sum(when(num_duplicates > 0, num_duplicates * col("costs")))
            ).alias("extra_costs"),
        )
    )


def _count_key_references(orders: DataFrame) -> DataFrame:
    """Count the orders that reference each ``id`` of each dimension in a single scan."""
    keys, relationships, dimensions = (
        list(column) for column in zip(*_ORDER_FOREIGN_KEYS, strict=True)
    )
    counts = orders.select(posexplode(array(*keys))).groupBy("pos", "col").count()
    index = col("pos")
    labelled = counts.select(
        lit(relationships)[index], lit(dimensions)[index], "col", "count"
    )
    return labelled.toDF("link", "dimension", "id", "count")


def _union_dimensions(star: Star) -> DataFrame:
    """Union the three dimensions, labelling each row with its table and dropping null ids."""
    tables = {
        "d_cities": star.cities,
        "d_products": star.products,
        "d_customers": star.customers,
    }
    labelled = (
        table.withColumn("dimension", lit(name)) for name, table in tables.items()
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, labelled).where("id IS NOT NULL")


def find_orphan_keys(star: Star) -> DataFrame:
    """Return foreign key values with no dimension match, including null, and their row counts."""
    home_city_counts = star.customers.groupBy("city_id").count()
    key_counts = _count_key_references(star.orders).union(
        home_city_counts.selectExpr("'customer_city'", "'d_cities'", "*")
    )
    dimension_keys = (
        _union_dimensions(star)
        .selectExpr("dimension", "id", "true AS known")
        .distinct()
    )
    # Spark would push an anti join below the aggregation and shuffle every order on skewed keys.
    orphans = key_counts.join(dimension_keys, ["dimension", "id"], "left").where(
        "known IS NULL"
    )
    return orphans.selectExpr("link", "id AS missing_id", "count AS row_count")


def find_duplicate_keys(star: Star) -> DataFrame:
    """Return duplicate dimension keys and the number of orders that reference each one."""
    dimensions = _union_dimensions(star)
    return (
        dimensions.groupBy(*dimensions.columns)
        .count()
        .groupBy("dimension", "id")
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .where("copies > 1")
        .join(_count_key_references(star.orders), ["dimension", "id"], "left")
        .selectExpr(
            "dimension", "id", "copies", "variants", "coalesce(count, 0) AS order_rows"
        )
    )
