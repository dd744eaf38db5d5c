"""DuckDB reference queries for the final contents of the streaming output tables.

The streaming mart and gate match their batch equivalents, so their SQL lives with the batch plans.
"""

from tillwind.plans.feeds.sql import FORECAST_ROWS, QUOTE_ROWS, WEATHER_COLUMNS
from tillwind.plans.mart.sql import TOTALS

STREAMED_RATES = (
    f"SELECT response_id, currency, currency_date, rate_usd FROM ({QUOTE_ROWS})"
)

STREAMED_FORECASTS = (
    f"SELECT response_id, day_index, {WEATHER_COLUMNS} FROM ({FORECAST_ROWS})"
)

RUN_STATUS = """
SELECT run_id, count(DISTINCT request_date) FILTER (status // 100 = 2) AS currency_dates,
       count(DISTINCT request_city) FILTER (status // 100 = 2) AS weather_cities,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       currency_dates >= 31 AND weather_cities >= 1 AS complete
FROM (FROM currency_responses UNION ALL BY NAME FROM weather_responses) GROUP BY run_id
"""

CURRENT_WEATHER = """
SELECT city, country, max(local_time) AS local_time,
       last(current_temp_c ORDER BY local_time, id) AS current_temp_c, count(*) AS rows_seen
FROM weather_data GROUP BY city, country
"""

DISTINCT_ORDER_LINES = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM f_orders"

HOURLY_CITY_SALES = f"""
SELECT date_trunc('hour', buy_time) AS buy_hour, city_id, count(*) AS order_rows, {TOTALS}
FROM f_orders WHERE buy_time IS NOT NULL GROUP BY ALL
"""
