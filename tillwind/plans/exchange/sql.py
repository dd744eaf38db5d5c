"""DuckDB reference queries for the exchange jobs that can be expressed in SQL."""

from tillwind.plans.feeds.sql import (
    ADDED_CITIES,
    json_document,
    json_number,
    json_string,
)

WEATHER_FROM_JSON_FILES = f"""
SELECT file_id, item_index, {json_string("'$.city'")} AS city,
       {json_string("'$.country'")} AS country,
       try_strptime({json_string("'$.localtime'")}, '%Y-%m-%d %H:%M') AS local_time,
       {json_number("'$.current_temp_c'")} AS current_temp_c,
       try_strptime({json_string("'$.forecast_date'")}, '%Y-%m-%d')::DATE AS forecast_date,
       {json_number("'$.forecast_temp_c'")} AS forecast_temp_c,
       {json_number("'$.wind_speed_kph'")} AS wind_speed_kph,
       {json_string("'$.condition'")} AS condition
FROM (
    SELECT file_id, (generate_subscripts(items, 1) - 1)::INT AS item_index, unnest(items) AS doc
    FROM (
        SELECT file_id, json_extract({json_document("file_text", "ARRAY")}, '$[*]') AS items
        FROM exchange_files WHERE dataset = 'weather' AND file_format = 'json'
    )
) WHERE json_type(doc) = 'OBJECT'
"""

WEATHER_CSV_ROUND_TRIP = "SELECT * FROM weather_data"

WEATHER_JSON_ROUND_TRIP = """
SELECT * REPLACE (
    IF(isfinite(current_temp_c), current_temp_c, NULL) AS current_temp_c,
    IF(isfinite(forecast_temp_c), forecast_temp_c, NULL) AS forecast_temp_c,
    IF(isfinite(wind_speed_kph), wind_speed_kph, NULL) AS wind_speed_kph
) FROM weather_data
"""

CITIES_YAML_ROUND_TRIP = ADDED_CITIES

POSITIVE_RATES_IN_DATABASE = """
SELECT * FROM currency_data WHERE isfinite(rate_usd) AND length(currency) <= 50 AND rate_usd > 0
"""
