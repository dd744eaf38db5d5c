"""Customer analytics: RFM scoring, cohort retention, segmentation and identity resolution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    concat,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    nullif,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from tillwind.functions.numbers import MONEY_TOTAL_TYPE, money_or_zero
from tillwind.functions.text import normalize_join_key
from tillwind.functions.times import truncate_to_date, start_of_month
from tillwind.operators.graph import connected_components
from tillwind.operators.ordering import with_running_totals
from tillwind.operators.skew import join_lookup
from tillwind.sources.workspace import checkpointed

SCORE_LEVELS = 5

_SEGMENT_SEED = 1


def _filter_valid_customer_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a customer ID and a valid timestamp; 1970-01-01 is a sentinel for unknown."""
    return orders.where(
        "customer_id IS NOT NULL AND date(buy_time) <> DATE '1970-01-01'"
    )


def build_customer_profiles(orders: DataFrame) -> DataFrame:
    """Compute each customer's ``last_buy_date``, number of ``buy_days`` and ``total_costs``."""
    return (
        _filter_valid_customer_orders(orders)
        .groupBy("customer_id", truncate_to_date("buy_time").alias("buy_date"))
        .agg(F.sum("costs").alias("costs"))
        .groupBy("customer_id")
        .agg(
            F.max("buy_date").alias("last_buy_date"),
            count("*").alias("buy_days"),
            money_or_zero(F.sum("costs")).alias("total_costs"),
        )
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 by exact quintile of recency, frequency and spend.

    Ties get the same score, so only distinct values are ranked. This yields the minimum value for
    each score (at most 15 thresholds), against which every customer is then compared.
    """
    profiles = checkpointed(build_customer_profiles(orders))
    measures = {
        "recency_score": unix_date("last_buy_date").cast(MONEY_TOTAL_TYPE),
        "frequency_score": col("buy_days").cast(MONEY_TOTAL_TYPE),
        "spend_score": col("total_costs"),
    }
    unpivoted = profiles.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    ranked = with_running_totals(
        unpivoted.groupBy("measure", "value").count(),
        ["measure", "value"],
        {"seen": col("count")},
    )
    # Every measure counts each customer once, so the modulo resets the running count per measure.
    customer_count_sql = f"(all_seen div {len(measures)})"
    quintile = expr(
        f"(seen - count) % {customer_count_sql} * {SCORE_LEVELS} div {customer_count_sql} + 1 AS level"
    )
    thresholds = (
        ranked.groupBy("measure", quintile).agg(F.min("value").alias("least")).collect()
    )

    def build_score_column(name: str) -> Column:
        candidate_scores = (
            when(measures[name] >= row.least, row.level)
            for row in thresholds
            if row.measure == name
        )
        return array_max(array(lit(1), *candidate_scores))

    return profiles.withColumns({name: build_score_column(name) for name in measures})


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    # Partitions of both windows have at most one row per calendar month.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = (
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    return (
        _filter_valid_customer_orders(orders)
        .select("customer_id", start_of_month("buy_time").alias("month"))
        .distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", expr(months_since).alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def segment_customers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster customers with k-means on standardized recency, log frequency and log spend."""
    profiles = checkpointed(build_customer_profiles(orders))
    features = [
        -unix_date("last_buy_date"),
        log("buy_days"),
        log1p(greatest(col("total_costs").cast("double"), lit(0))),
    ]
    latest_date, *feature_stats = profiles.agg(
        F.max("last_buy_date"), *(struct(avg(f), stddev_pop(f)) for f in features)
    ).first()
    idle_days = datediff(lit(latest_date), "last_buy_date").alias("idle_days")
    columns = ["customer_id", "buy_days", "total_costs", idle_days]
    if latest_date is None:
        return profiles.select(*columns, lit(0).alias("segment"))

    scaled_features = (
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    )
    training_data = profiles.select(
        *columns, array_to_vector(array(*scaled_features)).alias("features")
    )
    kmeans = KMeans(
        k=num_segments,
        seed=_SEGMENT_SEED,
        tol=0.01,
        maxIter=50,
        predictionCol="segment",
    )
    return kmeans.fit(training_data).transform(training_data).drop("features")


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group customer IDs that are transitively linked by bank account or by name and home city.

    IDs that share a match key are linked to their minimum ID rather than pairwise, so even an
    account shared by a third of all customers produces only one edge per ID.
    """
    account_key = concat(lit("account:"), nullif("bank_account", lit("")))
    name_key = concat(
        "city_id", lit(":"), nullif(normalize_join_key("customer_name"), lit(""))
    )
    match_keys = customers.select(
        col("id").alias("source"), explode(array(account_key, name_key)).alias("trait")
    ).dropna()
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("source").alias("target"), F.max("source").alias("greatest"))
        .where("target < greatest")
    )
    components = connected_components(
        join_lookup(match_keys, shared_keys, ["trait"], "inner")
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return (
        customers.selectExpr("id AS node")
        .dropna()
        .distinct()
        .join(join_lookup(components, groups, ["component"], "inner"), "node", "left")
        .selectExpr(
            "node AS customer_id",
            "coalesce(group_id, node) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
