"""Sales enriched with the exchange rates and weather at the time of sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, least, max_by

from tillwind.functions.numbers import is_finite
from tillwind.functions.text import normalize_join_key
from tillwind.functions.times import truncate_to_date
from tillwind.operators.asof import asof_join_within_24h
from tillwind.operators.latest import latest_per_key
from tillwind.operators.skew import join_lookup
from tillwind.plans.mart.star import order_totals, total_costs
from tillwind.plans.rates.series import forward_fill_rates, latest_rate_date

BAND_WIDTH_C = 5


def convert_sales_to_usd_and_eur(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert daily city sales from RUB to USD and EUR at the latest rates as of the sale date."""
    rates = rates.where("currency IN ('RUB', 'EUR')")
    effective_rates = (
        forward_fill_rates(rates)
        .groupBy("rate_date")
        .agg(
            expr(
                "max(IF(currency = 'RUB', rate_date - age_days, NULL)) AS rub_rate_date"
            ),
            expr("max(IF(currency = 'RUB', rate_usd, NULL)) AS rub"),
            expr("max(IF(currency = 'EUR', rate_usd, NULL)) AS eur"),
        )
    )
    return (
        orders.where("buy_time IS NOT NULL")
        .groupBy(truncate_to_date("buy_time").alias("buy_date"), "city_id")
        .agg(total_costs())
        .withColumn("rate_date", least("buy_date", latest_rate_date(rates)))
        .join(effective_rates, "rate_date", "left")
        .selectExpr(
            "buy_date",
            "city_id",
            "total_costs",
            "rub_rate_date",
            "total_costs / rub AS costs_usd",
            "total_costs / rub * eur AS costs_eur",
        )
    )


def _get_city_join_keys(cities: DataFrame) -> DataFrame:
    """Map each city ID to one normalized name to join on, since the weather table has no city IDs."""
    city_names = cities.groupBy(col("id").alias("city_id")).agg(
        F.min("city_name").alias("name")
    )
    return city_names.select("city_id", normalize_join_key("name").alias("city"))


def aggregate_sales_by_weather(
    orders: DataFrame, cities: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate sales by the latest forecast condition for the city and sale date (null if none)."""
    daily_city_sales = (
        orders.dropna(subset=["buy_time", "city_id"])
        .groupBy("city_id", truncate_to_date("buy_time").alias("forecast_date"))
        .agg(count("*").alias("order_rows"), *order_totals())
    )
    join_keys = ["city", "forecast_date"]
    forecasts = weather.withColumn("city", normalize_join_key("city"))
    latest_forecasts = latest_per_key(
        forecasts.select(*join_keys, "local_time", "id", "condition"),
        join_keys,
        ["local_time", "id"],
    )
    return (
        daily_city_sales.join(_get_city_join_keys(cities), "city_id", "left")
        .join(latest_forecasts, join_keys, "left")
        .groupBy(normalize_join_key("condition").alias("condition"))
        .agg(
            count("*").alias("city_days"),
            F.sum("order_rows").alias("order_rows"),
            F.sum("total_amount").alias("total_amount"),
            total_costs("total_costs"),
        )
    )


def aggregate_sales_by_temperature(
    orders: DataFrame, cities: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate product sales by temperature band, using the city's last reading within 24 hours."""
    readings = (
        weather.where(is_finite("current_temp_c"))
        .groupBy(
            normalize_join_key("city").alias("city"),
            col("local_time").alias("buy_time"),
        )
        .agg(max_by("current_temp_c", "id").alias("temp_c"))
    )
    sales = orders.select("city_id", "buy_time", "product_id", "amount")
    sales_with_city = join_lookup(sales, _get_city_join_keys(cities), ["city_id"]).drop(
        "city_id"
    )
    temperature_band = floor(col("temp_c") / BAND_WIDTH_C) * BAND_WIDTH_C
    return (
        asof_join_within_24h(sales_with_city, readings, "city", "buy_time", "temp_c")
        .groupBy("product_id", temperature_band.alias("band_c"))
        .agg(count("*").alias("order_rows"), F.sum("amount").alias("total_amount"))
    )
