"""The orders star schema and the mart built from it.

Orders are left-joined by id to their city of sale, product, customer and that customer's home city.
Orders with a null or unmatched key are kept with null attributes. Duplicate dimension keys fan out
an order into multiple rows.
"""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, pmod, xxhash64

from tillwind.functions.numbers import MONEY_TOTAL_TYPE
from tillwind.functions.times import truncate_to_date, start_of_day, start_of_month
from tillwind.operators.sizing import (
    fits_broadcast,
    with_accurate_size_stats,
    get_shuffle_partitions,
    estimate_task_count,
    may_exceed_task_capacity,
)
from tillwind.operators.skew import join_lookup, join_lookups
from tillwind.sources.catalog import read_table
from tillwind.sources.database import Database, validate_table_name
from tillwind.sources.workspace import tabled

STAR_TABLES = ("f_orders", "d_cities", "d_products", "d_customers")

# Rows with equal values in these columns are duplicates of the same order line.
ORDER_LINE_COLUMNS = (
    "buy_time",
    "city_id",
    "product_id",
    "customer_id",
    "amount",
    "costs",
)

DIMENSION_ATTRIBUTES = (
    "order_city_name",
    "product_name",
    "customer_name",
    "customer_city_name",
    "bank_account",
)
MART_KEYS = ("buy_date", *DIMENSION_ATTRIBUTES)

# Use several (day, salt) buckets per task to reduce skew from uneven daily volumes.
_DAY_BUCKETS_PER_TASK = 4

# Number of hash buckets used to count orders by day and foreign keys when detecting hot keys.
_COUNTING_BUCKETS = 1024


@dataclass(frozen=True)
class Star:
    """The orders fact table and its three dimension tables."""

    orders: DataFrame
    cities: DataFrame
    products: DataFrame
    customers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Read the four tables from a data folder."""
        return cls(*(read_table(spark, data_dir, name) for name in STAR_TABLES))

    @classmethod
    def from_database(
        cls, database: Database, start_date: date, end_date: date, prefix: str = ""
    ) -> "Star":
        """Read the dimensions and the orders in an inclusive date range.

        Each table is fetched once, using parallel range-partitioned reads.
        """
        timestamp_sql = "CAST('{} 00:00:00' AS TIMESTAMP)".format
        date_filter = f'"buy_time" >= {timestamp_sql(start_date)} AND "buy_time" < {timestamp_sql(end_date + timedelta(1))}'
        fact_query, *dim_queries = (
            f"SELECT * FROM {validate_table_name(prefix + n)}" for n in STAR_TABLES
        )
        orders = database.read(f"{fact_query} WHERE {date_filter}", split_by="buy_time")
        return cls(
            *map(
                tabled, [orders, *(database.read(query, "id") for query in dim_queries)]
            )
        )

    def to_database(self, database: Database, prefix: str = "") -> None:
        """Append all four tables to a database, where they are indexed for ``from_database``."""
        tables = (self.orders, self.cities, self.products, self.customers)
        for name, df in zip(STAR_TABLES, tables, strict=True):
            index_col = "buy_time" if df is self.orders else "id"
            database.create_if_absent(prefix + name, df, indexed=index_col)
            database.load(df, prefix + name)

    def where(self, condition: Column | str) -> "Star":
        """Return a copy with the orders filtered by ``condition`` and the dimensions unchanged."""
        return replace(self, orders=self.orders.where(condition))

    def order_cities(self) -> DataFrame:
        """Return the lookup for the city of sale, keyed by ``city_id``."""
        return self.cities.selectExpr("id AS city_id", "city_name AS order_city_name")

    def home_cities(self) -> DataFrame:
        """Return the lookup for the customer's home city, keyed by ``home_id``."""
        return self.cities.selectExpr(
            "id AS home_id", "city_name AS customer_city_name"
        )

    def order_products(self) -> DataFrame:
        """Return the product lookup, keyed by ``product_id``."""
        return self.products.selectExpr("id AS product_id", "product_name")

    def buyers(self) -> DataFrame:
        """Return the customer lookup, keyed by ``customer_id``, with the city id as ``home_id``."""
        return self.customers.selectExpr(
            "id AS customer_id", "customer_name", "bank_account", "city_id AS home_id"
        )


def order_totals() -> tuple[Column, Column]:
    """Return the sums of ``amount`` and ``costs``; each is null if all its inputs are null."""
    return F.sum("amount").alias("total_amount"), total_costs()


def total_costs(costs: Column | str = "costs") -> Column:
    """Return the exact decimal sum of ``costs``, aliased as ``total_costs``."""
    return F.sum(costs).cast(MONEY_TOTAL_TYPE).alias("total_costs")


def enrich(star: Star, tasks: int = 0) -> DataFrame:
    """Enrich every order with its city, product, customer and customer home city attributes.

    Joins that shuffle the orders run in at least ``tasks`` tasks.
    """
    keys = ("buy_time", "city_id", "product_id", "customer_id")
    orders = star.orders.select(*keys, "amount", "costs")
    lookups = {
        "city_id": star.order_cities(),
        "product_id": star.order_products(),
        "customer_id": star.buyers(),
    }
    home_cities = star.home_cities()
    if fits_broadcast(home_cities):
        enriched = join_lookups(orders, lookups, tasks=tasks).join(
            home_cities, "home_id", "left"
        )
    else:
        # Join home cities to customers first to avoid an extra shuffle of the orders.
        lookups["customer_id"] = join_lookup(star.buyers(), home_cities, ["home_id"])
        enriched = join_lookups(orders, lookups, tasks=tasks)
    return enriched.select(*keys, *DIMENSION_ATTRIBUTES, "amount", "costs")


def build_daily_mart(star: Star, days: int = 1) -> DataFrame:
    """Aggregate orders by day and dimension attributes, merging ids with identical attributes.

    The grouping key is nearly unique per order, so large inputs are counted first to choose the
    parallelism of the joins and the aggregation.

    When ``days`` is greater than 1, the aggregation's single shuffle also clusters each day into a
    few partitions, so the result can be written partitioned by day without another shuffle.
    """
    orders, tasks = _prepare_for_repartition(star.orders.where("buy_time IS NOT NULL"))
    enriched = enrich(replace(star, orders=orders), tasks).withColumn(
        "buy_date", truncate_to_date("buy_time")
    )
    if days <= 1:
        partitioned = enriched.repartition(tasks, *MART_KEYS) if tasks else enriched
        return partitioned.groupBy(*MART_KEYS).agg(*order_totals())
    tasks = max(tasks, get_shuffle_partitions(enriched))
    salt = pmod(
        xxhash64(*DIMENSION_ATTRIBUTES), lit(-(-_DAY_BUCKETS_PER_TASK * tasks // days))
    )
    salted = enriched.withColumn("share", salt).repartition(tasks, "buy_date", "share")
    return salted.groupBy(*MART_KEYS, "share").agg(*order_totals()).drop("share")


def _prepare_for_repartition(orders: DataFrame) -> tuple[DataFrame, int]:
    """Return orders with hot keys pre-aggregated, and ``estimate_task_count`` for the input size.

    Orders with the same day and foreign keys are shuffled to the same task. Groups large enough to
    exceed a task's capacity are summed first, which preserves the daily totals.
    """
    if not may_exceed_task_capacity(orders):
        return orders, 0
    spark = orders.sparkSession
    day = start_of_day("buy_time")
    keys = ("city_id", "product_id", "customer_id")
    bucket = pmod(xxhash64(day, *keys), lit(_COUNTING_BUCKETS))
    bucket_counts = dict(orders.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    avg_count = total_rows // _COUNTING_BUCKETS
    if hot_buckets := [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if estimate_task_count(spark, count - avg_count)
    ]:
        order_lines = orders.select(*ORDER_LINE_COLUMNS)
        is_hot = bucket.isin(hot_buckets)
        agg_exprs = (F.sum(name).alias(name) for name in ("amount", "costs"))
        aggregated = (
            order_lines.where(is_hot)
            .groupBy(day.alias("buy_time"), *keys)
            .agg(*agg_exprs)
        )
        orders = order_lines.where(~is_hot).unionByName(aggregated)
    return orders, estimate_task_count(spark, total_rows)


def get_join_fanout(matches: DataFrame, key: str) -> DataFrame:
    """Return the duplicate ``key`` values in ``matches`` with their row counts as ``<key>_times``.

    The result is typically small. Reports that need no dimension attributes multiply by this count
    instead of joining the whole dimension.
    """
    return with_accurate_size_stats(
        matches.groupBy(key).count().where("count > 1").toDF(key, f"{key}_times")
    )


def get_customer_fanout(star: Star) -> DataFrame:
    """Return the customer join fan-out, including fan-out from duplicate home city keys."""
    return get_join_fanout(
        join_lookup(star.buyers(), star.home_cities(), ["home_id"]), "customer_id"
    )


def build_monthly_rollup(star: Star) -> DataFrame:
    """Roll up mart totals from month, city and product (depth 3) to the grand total (depth 0)."""
    orders = star.orders.where("buy_time IS NOT NULL").select(*ORDER_LINE_COLUMNS)
    fanout = coalesce("customer_id_times", lit(1))
    monthly_totals = (
        join_lookup(orders, get_customer_fanout(star), ["customer_id"])
        .groupBy(start_of_month("buy_time").alias("buy_month"), "city_id", "product_id")
        .agg(*(F.sum(col(name) * fanout).alias(name) for name in ("amount", "costs")))
    )
    lookups = {"city_id": star.order_cities(), "product_id": star.order_products()}
    enriched = join_lookups(monthly_totals, lookups, skewed_like=orders)
    levels = ("buy_month", "order_city_name", "product_name")
    # Spark's rollup returns no grand total for empty input, so add an all-null placeholder row.
    placeholder = star.orders.sparkSession.range(1).select()
    depth = len(levels) - sum(grouping(level) for level in levels)
    return (
        enriched.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*levels)
        .agg(depth.cast("int").alias("depth"), *order_totals())
        .where("depth = 0 OR buy_month IS NOT NULL")
        .select("depth", *levels, "total_amount", "total_costs")
    )
