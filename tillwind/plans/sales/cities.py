"""City-level sales trends and customer flows between cities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, expr, unix_date, when

from tillwind.functions.numbers import money_or_zero
from tillwind.functions.times import truncate_to_date
from tillwind.operators.graph import page_rank
from tillwind.operators.skew import join_lookups
from tillwind.plans.mart.star import Star, total_costs

PAGERANK_ITERATIONS = 20


def compute_weekly_trend(orders: DataFrame) -> DataFrame:
    """Compute each city's rolling 7-day sales and their growth over the previous 7 days."""
    # Each window partition has at most one row per calendar day.
    day_window = Window.partitionBy("city_id").orderBy("day")
    weekly_totals = {
        "week_costs": money_or_zero(
            F.sum("day_costs").over(day_window.rangeBetween(-6, 0))
        ),
        "prior_week_costs": money_or_zero(
            F.sum("day_costs").over(day_window.rangeBetween(-13, -7))
        ),
    }
    growth = expr("double(week_costs - prior_week_costs) / double(prior_week_costs)")
    return (
        orders.dropna(subset=["buy_time", "city_id"])
        .groupBy("city_id", truncate_to_date("buy_time").alias("buy_date"))
        .agg(money_or_zero(F.sum("costs")).alias("day_costs"))
        .withColumn("day", unix_date("buy_date"))
        .withColumns(weekly_totals)
        .withColumn("growth", when(col("prior_week_costs") > 0, growth))
        .drop("day")
    )


def _aggregate_by_customer_city(orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer and order city, reducing hot customer keys to one row per city."""
    return orders.groupBy("customer_id", "city_id").agg(
        count("*").alias("order_rows"), F.sum("costs").alias("costs")
    )


def compute_home_to_sale_flows(star: Star) -> DataFrame:
    """Compute orders, buyers, costs and share of home city orders per home city and order city."""
    customer_city_totals = _aggregate_by_customer_city(star.orders).join(
        star.buyers(), "customer_id", "left"
    )
    # Each window partition has one row per order city.
    home_city_total = F.sum("order_rows").over(Window.partitionBy("customer_city_name"))
    return (
        join_lookups(
            customer_city_totals,
            {"city_id": star.order_cities(), "home_id": star.home_cities()},
        )
        .groupBy("customer_city_name", "order_city_name")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            countDistinct("customer_id").alias("buyers"),
            total_costs(),
        )
        .withColumn("share", col("order_rows") / home_city_total)
    )


def compute_city_pagerank(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute PageRank over home-to-order-city edges weighted by order count, without self-loops."""
    home_cities = (
        customers.groupBy("id").agg(F.min("city_id")).toDF("customer_id", "source")
    )
    edges = (
        _aggregate_by_customer_city(orders)
        .join(home_cities, "customer_id")
        .where("source <> city_id")
        .groupBy("source", col("city_id").alias("target"))
        .agg(F.sum("order_rows").alias("weight"))
    )
    return page_rank(edges, PAGERANK_ITERATIONS).withColumnRenamed("node", "city_id")
