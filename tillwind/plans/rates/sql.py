"""DuckDB reference SQL defining the expected results of the rate queries."""

from tillwind.plans.feeds.sql import (
    CHAINED_FORECASTS,
    FETCHED_RATES,
    FETCHED_RUN_LOG,
    QUOTE_ROWS,
    SUCCESSFUL_RUN_RATES,
    json_document,
    json_number,
)

LATEST_QUOTES = """
SELECT DISTINCT currency_date, currency, rate_usd FROM currency_data
ORDER BY currency_date DESC, currency, rate_usd DESC LIMIT 2
"""


def _build_gate_sql(
    cutoffs_sql: str,
    rates_relation: str = "currency_data",
    available_from: str = "currency_date::DATE",
) -> str:
    """Build SQL that evaluates the gate at each ``as_of`` cutoff over the rates available by then."""
    return f"""
    WITH visible AS (
        SELECT *, dense_rank() OVER (
            PARTITION BY as_of ORDER BY currency_date DESC, currency, rate_usd DESC
        ) AS place
        FROM ({cutoffs_sql}) LEFT JOIN {rates_relation} ON {available_from} <= as_of
    ), per_currency AS (
        SELECT as_of, currency, count(DISTINCT place) FILTER (place <= 2) AS places,
               max(rate_usd) FILTER (place <= 2) AS latest, avg(rate_usd) AS mean
        FROM visible GROUP BY ALL
    )
    SELECT as_of, max(latest) FILTER (currency = 'RUB' AND places = 1) AS last_rub,
           max(latest) FILTER (currency = 'EUR' AND places = 1) AS last_eur,
           max(mean) FILTER (currency = 'RUB') AS avg_rub,
           max(mean) FILTER (currency = 'EUR') AS avg_eur,
           CASE WHEN bool_or(currency IN ('RUB', 'EUR') AND places = 2) THEN NULL
                WHEN last_rub - avg_rub > 1e-9 * abs(avg_rub)
                 AND last_eur - avg_eur > 1e-9 * abs(avg_eur) THEN 1 ELSE 0 END AS flag
    FROM per_currency GROUP BY as_of
    """


GATE_HISTORY = _build_gate_sql(
    "SELECT DISTINCT currency_date::DATE AS as_of FROM currency_data"
)

_UNBOUNDED_CUTOFF = "SELECT DATE 'infinity' AS as_of"
_VALID_RATES = (
    "(FROM currency_data WHERE isfinite(rate_usd) AND length(currency) <= 50)"
)

GATE = f"SELECT * EXCLUDE (as_of) FROM ({_build_gate_sql(_UNBOUNDED_CUTOFF)})"

GATE_OVER_VALID_RATES = f"SELECT * EXCLUDE (as_of) FROM ({_build_gate_sql(_UNBOUNDED_CUTOFF, _VALID_RATES)})"

LATEST_VS_AVERAGE = """
SELECT currency, max(currency_date) AS latest_date,
       last(rate_usd ORDER BY currency_date, id) AS latest_rate, count(*) AS row_count,
       avg(rate_usd) AS mean_rate, latest_rate > mean_rate * (1 + 1e-9) AS above
FROM currency_data WHERE isfinite(rate_usd) AND rate_usd > 0 GROUP BY currency
"""

DAILY_RATES = """
SELECT currency, currency_date::DATE AS rate_date, arg_max(rate_usd, id) AS rate_usd
FROM currency_data WHERE isfinite(rate_usd) AND rate_usd > 0 GROUP BY ALL
"""

FORWARD_FILLED_RATES = f"""
WITH quoted AS ({DAILY_RATES}), calendar AS (
    SELECT currency, unnest(generate_series(
        min(rate_date), (SELECT max(rate_date) FROM quoted), INTERVAL 1 DAY
    ))::DATE AS rate_date
    FROM quoted GROUP BY currency
)
SELECT c.currency, c.rate_date, q.rate_usd, (c.rate_date - q.rate_date)::INT AS age_days
FROM calendar c ASOF JOIN quoted q ON q.currency = c.currency AND c.rate_date >= q.rate_date
"""

MISSING_RANGES = f"""
SELECT currency, min(rate_date) AS first_missing, max(rate_date) AS last_missing,
       count(*)::INT AS missing_days
FROM ({FORWARD_FILLED_RATES}) WHERE age_days > 0 GROUP BY currency, rate_date - age_days
"""

REVISIONS = """
SELECT currency, currency_date::DATE AS rate_date, count(DISTINCT rate_usd) AS rates,
       first(rate_usd ORDER BY id) AS first_rate, last(rate_usd ORDER BY id) AS last_rate,
       last_rate / first_rate AS revision_ratio
FROM currency_data WHERE isfinite(rate_usd) AND rate_usd > 0 GROUP BY 1, 2 HAVING rates > 1
"""

TRAILING_STATS = f"""
SELECT *, rate_usd / lag(rate_usd) OVER (PARTITION BY currency ORDER BY rate_date) AS change_ratio,
       (count(*) OVER recent)::INT AS days_31, avg(rate_usd) OVER recent AS mean_31,
       stddev_samp(rate_usd) OVER recent AS stddev_31
FROM ({DAILY_RATES})
WINDOW recent AS (PARTITION BY currency ORDER BY rate_date RANGE INTERVAL 30 DAYS PRECEDING)
"""

MONTHLY_OHLC = f"""
SELECT currency, date_trunc('month', rate_date)::DATE AS rate_month,
       arg_min(rate_usd, rate_date) AS open_rate, max(rate_usd) AS high_rate,
       min(rate_usd) AS low_rate, arg_max(rate_usd, rate_date) AS close_rate,
       avg(rate_usd) AS mean_rate, count(*)::INT AS quoted_days
FROM ({DAILY_RATES}) GROUP BY ALL
"""

CROSS_RATES = f"""
SELECT a.rate_date, a.currency AS base_currency, b.currency AS quote_currency,
       b.rate_usd / a.rate_usd AS cross_rate
FROM ({DAILY_RATES}) a JOIN ({DAILY_RATES}) b ON a.rate_date = b.rate_date AND a.currency < b.currency
"""

EWMA_RATES = f"""
SELECT *, list_reduce(
    list(rate_usd) OVER (PARTITION BY currency ORDER BY rate_date),
    lambda so_far, rate: rate / 16 + so_far * 15 / 16
) AS smoothed
FROM ({DAILY_RATES})
"""

NEXT_DAY_FORECAST = f"""
SELECT b.currency, count(a.rate_usd) AS samples, arg_max(b.rate_usd, b.rate_date) AS latest_rate,
       max(b.rate_date) + 1 AS forecast_date,
       CASE WHEN count(DISTINCT a.rate_usd) < 10 THEN latest_rate
            ELSE exp(regr_intercept(ln(b.rate_usd), ln(a.rate_usd))
                     + regr_slope(ln(b.rate_usd), ln(a.rate_usd)) * ln(latest_rate))
       END AS forecast_rate
FROM ({DAILY_RATES}) b
LEFT JOIN ({DAILY_RATES}) a ON a.currency = b.currency AND a.rate_date + 1 = b.rate_date
GROUP BY b.currency
"""

TABLE_AFTER_CONSTANT_LOAD = """
FROM currency2
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM currency2) + step, currency, amount::DOUBLE,
       TIMESTAMP '2025-01-01 01:00:00'
FROM (VALUES (1, 'EUR', 2.222), (2, 'RUB', 3.333)) constants(step, currency, amount)
"""

COMPACT_RATES = """
SELECT min(id) AS first_id, currency_date, currency, rate_usd, count(*) AS copies,
       max(id) AS last_id
FROM currency_data GROUP BY ALL
"""

UPSERTED_RATES = f"""
WITH kept AS (
    SELECT currency_date::DATE::TIMESTAMP AS currency_date, currency,
           arg_max(rate_usd, id) AS old_rate
    FROM currency_data GROUP BY 1, 2
), quoted AS (
    SELECT currency_date, currency, last(rate_usd ORDER BY fetched_at, response_id) AS new_rate
    FROM ({QUOTE_ROWS}) GROUP BY ALL
)
SELECT currency_date, currency, coalesce(new_rate, old_rate) AS rate_usd,
       CASE WHEN old_rate IS NULL THEN 'inserted' WHEN new_rate <> old_rate THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM kept FULL JOIN quoted USING (currency_date, currency)
"""

REFETCHED_RATES = f"""
WITH kept AS (
    SELECT currency_date::DATE::TIMESTAMP AS currency_date, currency,
           arg_max(rate_usd, id) AS old_rate
    FROM currency_data GROUP BY 1, 2
), answers AS (
    SELECT request_date AS rate_date, {json_document("body")} AS doc FROM currency_archive_responses
    QUALIFY row_number() OVER (PARTITION BY request_date ORDER BY response_id DESC) = 1
), last_values AS (
    SELECT rate_date, currency, arg_max(member.value, member.id) AS doc
    FROM ({FORWARD_FILLED_RATES}) JOIN answers USING (rate_date),
         json_each(json_extract(doc, '$.quotes."USD' || currency || '"')) member
    WHERE age_days > 0 AND member.key = 'start_rate' GROUP BY 1, 2
), filled AS (
    SELECT rate_date::TIMESTAMP AS currency_date, currency, {json_number("'$'")} AS new_rate
    FROM last_values WHERE isfinite(new_rate) AND new_rate > 0
)
SELECT currency_date, currency, coalesce(new_rate, old_rate) AS rate_usd,
       CASE WHEN new_rate IS NULL THEN 'unchanged' WHEN old_rate IS NULL THEN 'inserted'
            ELSE 'updated' END AS merge_result
FROM kept FULL JOIN filled USING (currency_date, currency)
"""

_RUN_DAYS = "SELECT DATE '2025-01-01' + unnest(range(14))::INT AS as_of"

_STORED_AND_FETCHED_RATES = f"""(
    SELECT DATE '-infinity' AS loaded_on, currency_date, currency, rate_usd FROM currency_data
    UNION ALL {FETCHED_RATES}
)"""

FETCHED_RUNS_WITH_GATE = f"""
FROM ({FETCHED_RUN_LOG})
LEFT JOIN ({_build_gate_sql(_RUN_DAYS, _STORED_AND_FETCHED_RATES, "loaded_on")}) USING (as_of)
"""

TABLES_AFTER_NIGHTLY_LOAD = f"""
SELECT table_name, subject, data_date, sum(kept + added)::BIGINT AS row_count,
       sum(added)::BIGINT AS added_rows, sum(kept + added)::BIGINT AS distinct_ids,
       min(amount) AS min_value, max(amount) AS max_value
FROM (
    SELECT 'currency_data', currency, currency_date::DATE, rate_usd, 1, 0 FROM currency_data
    UNION ALL SELECT 'currency_data', currency, currency_date::DATE, rate_usd, 0, 2
    FROM ({SUCCESSFUL_RUN_RATES})
    UNION ALL SELECT 'weather_data', city, forecast_date, forecast_temp_c, 1, 0 FROM weather_data
    WHERE isfinite(current_temp_c) AND isfinite(wind_speed_kph)
      AND greatest(length(country), length(condition)) <= 50
    UNION ALL SELECT 'weather_data', city, forecast_date, forecast_temp_c, 0, 2
    FROM ({CHAINED_FORECASTS})
    UNION ALL SELECT 'currency2', currency, currate_date::DATE, value, 1, 0 FROM currency2
    UNION ALL
    SELECT 'currency2', unnest(['EUR', 'RUB']), DATE '2025-01-01', unnest([2.222, 3.333]), 0, 1
) loaded(table_name, subject, data_date, amount, kept, added)
WHERE isfinite(amount) AND length(subject) <= 50 GROUP BY ALL
"""
