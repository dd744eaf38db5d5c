"""Product analytics: top sellers per city, ABC classification and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from tillwind.functions.times import start_of_month
from tillwind.operators.ordering import with_running_totals
from tillwind.operators.pairs import find_frequent_pairs
from tillwind.plans.mart.star import total_costs

CHECKOUT_KEYS = ("customer_id", "buy_time", "city_id")


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Keep purchases (not returns) with a non-null timestamp, customer ID and product ID."""
    return orders.where("amount > 0").dropna(
        subset=["buy_time", "customer_id", "product_id"]
    )


def get_top_products_per_city(
    orders: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products per city and month, ranked by ``total_costs``.

    Spark applies the rank limit before the window's shuffle, so no single task receives all of a
    city's products.
    """
    city_month_window = Window.partitionBy("buy_month", "city_id")
    rank = row_number().over(
        city_month_window.orderBy(desc("total_costs"), "product_id")
    )
    product_names = products.groupBy(col("id").alias("product_id")).agg(
        F.min("product_name").alias("product_name")
    )
    return (
        orders.dropna(subset=["buy_time", "city_id", "product_id", "costs"])
        .groupBy(start_of_month("buy_time").alias("buy_month"), "city_id", "product_id")
        .agg(total_costs())
        .withColumn("sales_rank", rank)
        .where(col("sales_rank") <= top_n)
        .join(product_names, "product_id", "left")
        .select(
            "buy_month",
            "city_id",
            "sales_rank",
            "product_id",
            "product_name",
            "total_costs",
        )
    )


def classify_products_abc(orders: DataFrame) -> DataFrame:
    """Classify products by cumulative revenue: A for the first 80%, B the next 15%, C the rest."""
    revenues = (
        orders.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(total_costs())
        .where("total_costs > 0")
    )
    ranked = with_running_totals(
        revenues,
        [desc("total_costs"), "product_id"],
        {"sales_rank": lit(1), "revenue": col("total_costs")},
    )
    return ranked.selectExpr(
        "product_id",
        "total_costs",
        "sales_rank",
        "double(revenue) / double(all_revenue) AS running_share",
        """CASE WHEN (revenue - total_costs) * 100 < all_revenue * 80 THEN 'A'
                WHEN (revenue - total_costs) * 100 < all_revenue * 95 THEN 'B'
                ELSE 'C' END AS revenue_class""",
    )


def find_co_purchased_pairs(orders: DataFrame, min_checkouts: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_checkouts`` checkouts, with their lift."""
    pairs = find_frequent_pairs(
        filter_purchases(orders), CHECKOUT_KEYS, "product_id", min_checkouts
    )
    return pairs.selectExpr(
        "low AS product_a", "high AS product_b", "baskets AS checkouts", "lift"
    )
