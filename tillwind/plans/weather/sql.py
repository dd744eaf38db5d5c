"""Reference DuckDB SQL for the weather queries."""

from tillwind.plans.feeds.sql import FORECAST_ROWS, WEATHER_COLUMNS

DAILY_SUMMARY = """
SELECT city, country, local_time::DATE AS reading_date, count(*) AS readings,
       min(current_temp_c) AS min_temp_c, max(current_temp_c) AS max_temp_c,
       round(avg(current_temp_c), 9) AS mean_temp_c
FROM (
    FROM weather_data WHERE isfinite(current_temp_c)
    QUALIFY id = max(id) OVER (PARTITION BY city, country, local_time)
) GROUP BY ALL
"""

FEED_GAPS = """
SELECT *, epoch(gap_end - gap_start) / 3600 AS gap_hours FROM (
    SELECT city, country,
           lag(local_time) OVER (PARTITION BY city, country ORDER BY local_time) AS gap_start,
           local_time AS gap_end
    FROM weather_data
) WHERE gap_end > gap_start + INTERVAL 24 HOURS
"""

_OBSERVED_HIGHS = """
SELECT city, country, local_time::DATE AS forecast_date, max(current_temp_c) AS observed
FROM weather_data WHERE isfinite(current_temp_c) GROUP BY 1, 2, 3
"""

FORECAST_ACCURACY = f"""
SELECT city, country, (forecast_date - local_time::DATE)::INT AS lead_days, count(*) AS forecasts,
       round(avg(forecast_temp_c - observed), 9) AS bias_c,
       round(avg(abs(forecast_temp_c - observed)), 9) AS mae_c,
       round(sqrt(avg(pow(forecast_temp_c - observed, 2))), 9) AS rmse_c
FROM (
    FROM weather_data WHERE isfinite(forecast_temp_c)
    QUALIFY id = max(id) OVER (PARTITION BY city, country, local_time, forecast_date)
) JOIN ({_OBSERVED_HIGHS}) USING (city, country, forecast_date) GROUP BY ALL
"""

CORRECTION_MODEL = f"""
WITH pairs AS (
    SELECT country, forecast_temp_c AS x, observed AS y FROM (
        FROM weather_data WHERE isfinite(forecast_temp_c) AND forecast_date = local_time::DATE + 1
        QUALIFY row_number() OVER (
            PARTITION BY city, country, forecast_date ORDER BY local_time DESC, id DESC
        ) = 1
    ) JOIN ({_OBSERVED_HIGHS}) USING (city, country, forecast_date)
), fits AS (
    SELECT country, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM pairs GROUP BY country HAVING count(DISTINCT x) >= 3
)
SELECT country, count(*) AS samples, round(max(b), 9) AS slope, round(max(a), 9) AS intercept,
       round(sqrt(avg(pow(x - y, 2))), 9) AS rmse_before,
       round(sqrt(avg(pow(a + b * x - y, 2))), 9) AS rmse_after
FROM pairs LEFT JOIN fits USING (country) GROUP BY country
"""

VERSION_HISTORY = """
WITH issued AS (
    FROM weather_data
    QUALIFY id = max(id) OVER (PARTITION BY city, country, forecast_date, local_time)
), changed AS (
    FROM issued
    QUALIFY (forecast_temp_c, wind_speed_kph, condition) IS DISTINCT FROM
        lag((forecast_temp_c, wind_speed_kph, condition))
        OVER (PARTITION BY city, country, forecast_date ORDER BY local_time)
)
SELECT city, country, forecast_date, (row_number() OVER in_order)::INT AS version,
       local_time AS valid_from, lead(local_time) OVER in_order AS valid_to,
       forecast_temp_c, wind_speed_kph, condition
FROM changed WINDOW in_order AS (PARTITION BY city, country, forecast_date ORDER BY local_time)
"""

WINDY_PERIODS = """
WITH winds AS (
    SELECT city, country, forecast_date, last(wind_speed_kph ORDER BY local_time, id) AS wind
    FROM weather_data WHERE isfinite(wind_speed_kph) GROUP BY ALL
), windy AS (
    SELECT *, forecast_date - (
        row_number() OVER (PARTITION BY city, country ORDER BY forecast_date)
    )::INT AS spell
    FROM winds WHERE wind >= 30
)
SELECT city, country, min(forecast_date) AS first_date, max(forecast_date) AS last_date,
       count(*)::INT AS spell_days, max(wind) AS peak_wind_kph
FROM windy GROUP BY city, country, spell HAVING count(*) >= 2
"""

LATEST_FORECASTS = f"""
SELECT {WEATHER_COLUMNS}, origin FROM (
    SELECT {WEATHER_COLUMNS}, 'stored' AS origin, id, 0 AS day_index FROM weather_data
    UNION ALL SELECT {WEATHER_COLUMNS}, 'feed', response_id, day_index FROM ({FORECAST_ROWS})
)
QUALIFY row_number() OVER (
    PARTITION BY city, country, forecast_date
    ORDER BY local_time DESC, origin, id DESC, day_index DESC
) = 1
"""
