"""Entry points that run the sales reports and models against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwind.functions.times import truncate_to_date
from tillwind.plans.mart.star import Star
from tillwind.plans.sales import (
    cities,
    conditions,
    customers,
    demand,
    estimates,
    products,
    recommendations,
)
from tillwind.sources.catalog import read_table
from tillwind.sources.workspace import create_work_folder


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "f_orders")


def _read_orders_and_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("f_orders", *table_names)]


def orders_in_usd_and_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily city sales to USD and EUR at the rates effective on the sale date."""
    return conditions.convert_sales_to_usd_and_eur(
        *_read_orders_and_tables(spark, data_dir, "currency_data")
    )


def sales_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the forecast weather condition for the city and sale date."""
    return conditions.aggregate_sales_by_weather(
        *_read_orders_and_tables(spark, data_dir, "d_cities", "weather_data")
    )


def sales_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product sales by temperature band, using the city's last reading before the sale."""
    return conditions.aggregate_sales_by_temperature(
        *_read_orders_and_tables(spark, data_dir, "d_cities", "weather_data")
    )


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per city and month."""
    return products.get_top_products_per_city(
        *_read_orders_and_tables(spark, data_dir, "d_products")
    )


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of total revenue."""
    return products.classify_products_abc(_read_orders(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-purchased product pairs and their lift."""
    return products.find_co_purchased_pairs(_read_orders(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, train_cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Recommend ten products per customer, excluding those they have already bought."""
    training_orders = _read_orders(spark, data_dir).where(
        truncate_to_date("buy_time") < train_cutoff
    )
    return recommendations.recommend_products(
        products.filter_purchases(training_orders)
    )


def city_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's rolling 7-day sales with the previous 7 days."""
    return cities.compute_weekly_trend(_read_orders(spark, data_dir))


def home_to_sale_city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer home city and order city."""
    return cities.compute_home_to_sale_flows(Star.read(spark, data_dir))


def city_attraction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cities by PageRank over order flows from customers' home cities to other cities."""
    return cities.compute_city_pagerank(
        *_read_orders_and_tables(spark, data_dir, "d_customers")
    )


def city_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    train_start: date = date(2024, 7, 1),
    train_end: date = date(2024, 12, 17),
) -> DataFrame:
    """Forecast each city's daily order lines for the two weeks after the training period."""
    return demand.forecast_demand(_read_orders(spark, data_dir), train_start, train_end)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(_read_orders(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    return customers.compute_cohort_retention(_read_orders(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return customers.segment_customers(_read_orders(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are linked by bank account or by name and home city."""
    return customers.resolve_identities(read_table(spark, data_dir, "d_customers"))


def approx_buyers_per_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per city and month."""
    return estimates.estimate_buyers_per_city_month(_read_orders(spark, data_dir))


def approx_trailing_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per day and use them to estimate daily and trailing 31-day distinct buyers."""
    sketch_table = estimates.buyer_sketch_table(
        spark, f"{create_work_folder(spark)}/daily_buyers"
    )
    estimates.append_buyer_sketches(_read_orders(spark, data_dir), sketch_table)
    return estimates.estimate_trailing_buyers(sketch_table.read())


def approx_order_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order line costs per city."""
    return estimates.estimate_cost_quantiles(_read_orders(spark, data_dir))


def approx_dominant_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, products and cities each account for at least 1% of order lines."""
    return estimates.find_heavy_hitters(_read_orders(spark, data_dir))
