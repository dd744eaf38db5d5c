"""Test every query that can be expressed in SQL against its reference SQL in DuckDB."""

import pytest

from tests.support import assert_matches_sql
from tillwind.plans.exchange import queries as exchange
from tillwind.plans.exchange import sql as exchange_sql
from tillwind.plans.mart import queries as mart
from tillwind.plans.mart import sql as mart_sql
from tillwind.plans.rates import queries as rates
from tillwind.plans.rates import sql as rates_sql
from tillwind.plans.sales import queries as sales
from tillwind.plans.sales import sql as sales_sql
from tillwind.plans.weather import queries as weather
from tillwind.plans.weather import sql as weather_sql

SQL_BY_QUERY = {
    mart.orders_enriched: mart_sql.ENRICHED_ORDERS,
    mart.orders_mart_rollup: mart_sql.MART_ROLLUP,
    mart.orders_mart_reconciliation: mart_sql.MART_RECONCILIATION,
    mart.orders_missed_by_daily_run: mart_sql.LATE_ORDER_COUNTS,
    mart.orders_redelivered: mart_sql.DUPLICATE_ORDER_SUMMARY,
    mart.orders_orphan_keys: mart_sql.ORPHAN_KEYS,
    mart.dimension_key_conflicts: mart_sql.DUPLICATE_KEYS,
    rates.rates_latest_vs_average: rates_sql.LATEST_VS_AVERAGE,
    rates.rates_calendar_fill: rates_sql.FORWARD_FILLED_RATES,
    rates.rates_missing_ranges: rates_sql.MISSING_RANGES,
    rates.rates_revisions: rates_sql.REVISIONS,
    rates.rates_trailing_stats: rates_sql.TRAILING_STATS,
    rates.rates_monthly_bars: rates_sql.MONTHLY_OHLC,
    rates.rates_cross: rates_sql.CROSS_RATES,
    rates.rates_smoothed: rates_sql.EWMA_RATES,
    rates.rates_next_day_forecast: rates_sql.NEXT_DAY_FORECAST,
    weather.weather_daily_summary: weather_sql.DAILY_SUMMARY,
    weather.weather_feed_gaps: weather_sql.FEED_GAPS,
    weather.forecast_accuracy: weather_sql.FORECAST_ACCURACY,
    weather.forecast_correction_model: weather_sql.CORRECTION_MODEL,
    weather.forecast_version_history: weather_sql.VERSION_HISTORY,
    weather.windy_spells: weather_sql.WINDY_PERIODS,
    sales.orders_in_usd_and_eur: sales_sql.SALES_IN_USD_AND_EUR,
    sales.sales_by_weather: sales_sql.SALES_BY_WEATHER,
    sales.sales_by_temperature: sales_sql.SALES_BY_TEMPERATURE,
    sales.top_products_per_city: sales_sql.TOP_PRODUCTS,
    sales.product_revenue_classes: sales_sql.PRODUCT_ABC_CLASSES,
    sales.products_bought_together: sales_sql.CO_PURCHASED_PAIRS,
    sales.city_sales_trend: sales_sql.WEEKLY_TREND,
    sales.home_to_sale_city_flows: sales_sql.HOME_TO_SALE_FLOWS,
    sales.city_attraction_rank: sales_sql.CITY_PAGERANK,
    sales.customer_value_scores: sales_sql.RFM_SCORES,
    sales.customer_cohort_retention: sales_sql.COHORT_RETENTION,
    sales.customer_identity_groups: sales_sql.IDENTITY_GROUPS,
    exchange.weather_json_import: exchange_sql.WEATHER_FROM_JSON_FILES,
    exchange.weather_csv_export: exchange_sql.WEATHER_CSV_ROUND_TRIP,
    exchange.weather_json_export: exchange_sql.WEATHER_JSON_ROUND_TRIP,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, any_data_dir, query):
    assert_matches_sql(query(spark, any_data_dir), SQL_BY_QUERY[query], any_data_dir)
