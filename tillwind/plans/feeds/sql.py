"""DuckDB SQL reference implementations of the feed queries."""


def json_document(text: str, root_type: str = "OBJECT") -> str:
    """Build SQL that returns ``text`` if it is valid JSON of type ``root_type``, else null."""
    return (
        f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = '{root_type}' THEN {text} END"
    )


def json_string(path: str) -> str:
    """Build SQL that extracts the JSON string at ``path`` from ``doc``."""
    return f"CASE WHEN json_type(doc, {path}) = 'VARCHAR' THEN json_extract_string(doc, {path}) END"


def json_number(path: str) -> str:
    """Build SQL that extracts the JSON number at ``path`` from ``doc``."""
    return f"""CASE WHEN json_type(doc, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               THEN json_extract_string(doc, {path})::DOUBLE END"""


VALIDATED_QUOTES = f"""
SELECT *, CASE
    WHEN doc IS NULL THEN 'bad_json'
    WHEN coalesce(json_type(doc, '$.quotes'), 'NULL') = 'NULL' THEN 'skipped'
    WHEN rub IS NULL OR eur IS NULL THEN 'bad_quote'
    ELSE 'loaded' END AS outcome
FROM (
    SELECT *, {json_number("'$.quotes.USDRUB.start_rate'")} AS rub,
              {json_number("'$.quotes.USDEUR.start_rate'")} AS eur
    FROM (SELECT *, {json_document("body")} AS doc FROM currency_responses)
)
"""

QUOTE_ROWS = f"""
SELECT response_id, run_id, fetched_at, request_date::TIMESTAMP AS currency_date,
       unnest(['RUB', 'EUR']) AS currency, unnest([rub, eur]) AS rate_usd
FROM ({VALIDATED_QUOTES}) WHERE outcome = 'loaded'
"""

_FORECAST_ENTRIES = rf"""
SELECT *,
    CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d ([01]?\d|2[0-3]):\d\d(:[0-5]\d)?')
         THEN date_trunc('minute', try_strptime(time_text, ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']))
    END AS local_time,
    CASE WHEN regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST(date_text AS DATE)
    END AS forecast_date
FROM (
    SELECT *, {json_string("'$.location.name'")} AS city,
              {json_string("'$.location.country'")} AS country,
              {json_string("'$.location.localtime'")} AS time_text,
              {json_number("'$.current.temp_c'")} AS current_temp_c,
              {json_string("entry || '.date'")} AS date_text,
              {json_number("entry || '.day.maxtemp_c'")} AS forecast_temp_c,
              {json_number("entry || '.day.maxwind_kph'")} AS wind_speed_kph,
              {json_string("entry || '.day.condition.text'")} AS condition
    FROM (
        SELECT *, '$.forecast.forecastday[' || day_index || ']' AS entry
        FROM (SELECT *, {json_document("body")} AS doc, unnest([0, 1]) AS day_index
              FROM weather_responses)
    )
)
"""

VALIDATED_FORECASTS = f"""
SELECT response_id, run_id, CASE
    WHEN bool_or(doc IS NULL) THEN 'bad_json'
    WHEN coalesce(min(json_array_length(doc, '$.forecast.forecastday')), 0) < 2
        THEN 'short_forecast'
    WHEN least(count(city), count(country), count(local_time), count(current_temp_c),
               count(forecast_date), count(forecast_temp_c), count(wind_speed_kph),
               count(condition)) < 2 THEN 'bad_value'
    WHEN max(greatest(length(city), length(country), length(condition))) > 50 THEN 'too_long'
    ELSE 'loaded' END AS outcome
FROM ({_FORECAST_ENTRIES}) GROUP BY response_id, run_id
"""

WEATHER_COLUMNS = """city, country, local_time, current_temp_c, forecast_date, forecast_temp_c,
    wind_speed_kph, condition"""

FORECAST_ROWS = f"""
SELECT response_id, run_id, request_city, day_index, {WEATHER_COLUMNS} FROM ({_FORECAST_ENTRIES})
WHERE response_id IN (SELECT response_id FROM ({VALIDATED_FORECASTS}) WHERE outcome = 'loaded')
"""

_ALL_VALIDATED_RESPONSES = f"""
SELECT 'currency' AS feed, run_id, response_id, outcome FROM ({VALIDATED_QUOTES})
UNION ALL SELECT 'weather', run_id, response_id, outcome FROM ({VALIDATED_FORECASTS})
"""

FAILED_RUNS = f"""
SELECT run_id, feed, count(*) AS bad_responses, min(response_id) AS response_id,
       arg_min(outcome, response_id) AS reason
FROM ({_ALL_VALIDATED_RESPONSES}) WHERE outcome NOT IN ('loaded', 'skipped') GROUP BY run_id, feed
"""

SUCCESSFUL_RUN_RATES = f"""
FROM ({QUOTE_ROWS}) WHERE run_id NOT IN (SELECT run_id FROM ({FAILED_RUNS}) WHERE feed = 'currency')
"""

_SUCCESSFUL_RUN_FORECASTS = f"""
FROM ({FORECAST_ROWS})
WHERE run_id NOT IN (SELECT run_id FROM ({FAILED_RUNS}) WHERE feed = 'weather')
"""

APPENDED_RATES = f"""
SELECT (SELECT coalesce(max(id), 0) FROM currency_data)
       + row_number() OVER (ORDER BY run_id, currency_date, currency, response_id) AS id,
       currency_date, currency, rate_usd
FROM ({SUCCESSFUL_RUN_RATES})
"""

APPENDED_FORECASTS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM weather_data)
       + row_number() OVER (ORDER BY run_id, city, response_id, day_index) AS id, {WEATHER_COLUMNS}
FROM ({_SUCCESSFUL_RUN_FORECASTS})
"""

LOAD_LOG = f"""
WITH judged AS ({_ALL_VALIDATED_RESPONSES}), counted AS (
    SELECT run_id, feed, count(outcome) AS responses,
           count(*) FILTER (outcome NOT IN ('loaded', 'skipped')) AS bad_responses,
           count(*) FILTER (outcome = 'loaded') AS good
    FROM (SELECT DISTINCT run_id, unnest(['currency', 'weather']) AS feed FROM judged)
    LEFT JOIN judged USING (run_id, feed) GROUP BY run_id, feed
)
SELECT * EXCLUDE (good),
       CASE WHEN bad_responses > 0 THEN 'failed' WHEN good = 0 THEN 'empty' ELSE 'loaded' END
           AS outcome,
       CASE WHEN bad_responses > 0 THEN 0 ELSE 2 * good END AS rows_loaded
FROM counted
"""

CHAINED_FORECASTS = f"""
FROM ({_SUCCESSFUL_RUN_FORECASTS}) WHERE run_id IN (SELECT run_id FROM ({SUCCESSFUL_RUN_RATES}))
"""

TABLES_AFTER_TWO_CHAINED_LOADS = f"""
WITH rates AS ({SUCCESSFUL_RUN_RATES})
SELECT table_name, data_date, sum(kept + added)::BIGINT AS row_count,
       sum(added)::BIGINT AS added_rows, sum(kept + added)::BIGINT AS distinct_ids
FROM (
    SELECT 'currency_data' AS table_name, currency_date::DATE AS data_date, 1 AS kept, 0 AS added
    FROM currency_data
    UNION ALL SELECT 'currency_data', currency_date::DATE, 0, 2 FROM rates
    UNION ALL SELECT 'weather_data', forecast_date, 1, 0 FROM weather_data
    UNION ALL SELECT 'weather_data', forecast_date, 0, 2 FROM ({CHAINED_FORECASTS})
) GROUP BY ALL
"""

QUOTE_OUTCOMES = f"""
SELECT response_id, outcome, CASE WHEN outcome = 'loaded' THEN rub END AS rub_rate,
       CASE WHEN outcome = 'loaded' THEN eur END AS eur_rate
FROM ({VALIDATED_QUOTES})
"""

FORECAST_OUTCOMES = f"""
SELECT response_id, outcome, CASE WHEN outcome = 'loaded' THEN 2 ELSE 0 END AS rows_loaded
FROM ({VALIDATED_FORECASTS})
"""

QUOTE_REQUEST_PLAN = """
WITH planned AS (
    SELECT run_id, as_of - unnest(range(31))::INT AS request_date, as_of
    FROM (SELECT run_id, min(fetched_at)::DATE AS as_of FROM currency_responses GROUP BY run_id)
)
SELECT run_id, request_date, as_of,
       'currencies=USD,RUB,EUR&start_date=' || request_date || '&end_date=' || request_date
           AS query_string,
       count(response_id) AS responses
FROM planned LEFT JOIN currency_responses USING (run_id, request_date) GROUP BY ALL
"""

ADDED_CITIES = """
SELECT list_id, city_name FROM city_list_edits WHERE edit_kind = 'add' AND city_name IS NOT NULL
"""

FORECAST_REQUEST_PLAN = f"""
SELECT DISTINCT list_id, city_name, unnest([0, 1]) AS day_index,
       'q=' || url_encode(city_name).replace('%20', '+').replace('%2A', '*').replace('~', '%7E')
            || '&days=2' AS query_string
FROM ({ADDED_CITIES})
"""

FETCHED_QUOTES = """
WITH planned AS (
    SELECT as_of, as_of - unnest(range(31))::INT AS request_date
    FROM (SELECT DATE '2025-01-01' + unnest(range(14))::INT AS as_of)
)
SELECT p.as_of, p.request_date, r.response_id IS NOT NULL AS answered, r.status, r.body
FROM planned p
LEFT JOIN currency_responses r ON r.request_date = p.request_date AND r.fetched_at::DATE <= p.as_of
QUALIFY row_number() OVER (PARTITION BY p.as_of, p.request_date ORDER BY r.response_id DESC) = 1
"""

_LATEST_FORECAST_RESPONSES = f"""
SELECT city_name AS request_city, response_id IS NOT NULL AS answered, status, body, response_id
FROM (SELECT DISTINCT city_name FROM ({ADDED_CITIES}))
LEFT JOIN weather_responses r ON r.request_city = city_name
QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY response_id DESC) = 1
"""

FETCHED_FORECASTS = (
    f"SELECT * EXCLUDE (response_id) FROM ({_LATEST_FORECAST_RESPONSES})"
)

WEATHER_REPORT = f"""
SELECT request_city, day_index, {WEATHER_COLUMNS} FROM ({FORECAST_ROWS})
WHERE response_id IN (SELECT response_id FROM ({_LATEST_FORECAST_RESPONSES}))
"""

REPLAYED_RUN_OUTCOMES = f"""
WITH answers AS (
    SELECT 'currency' AS feed, max(response_id) AS response_id
    FROM (SELECT DATE '2025-01-14' - unnest(range(31))::INT AS wanted)
    LEFT JOIN currency_responses ON request_date = wanted AND fetched_at::DATE <= '2025-01-14'
    GROUP BY wanted
    UNION ALL SELECT 'weather', response_id FROM ({_LATEST_FORECAST_RESPONSES})
)
SELECT feed, coalesce(judged.outcome, 'unanswered') AS outcome, count(*) AS requests,
       2 * count(*) FILTER (judged.outcome = 'loaded') AS rows_loaded
FROM answers LEFT JOIN ({_ALL_VALIDATED_RESPONSES}) judged USING (feed, response_id) GROUP BY 1, 2
"""

EDITED_CITY_LISTS = """
SELECT list_id, city_name, state[1] AS copies, state[2] AS refused_removals FROM (
    SELECT list_id, city_name, list_reduce(
        list([CASE edit_kind WHEN 'add' THEN 1 ELSE -1 END::BIGINT, 0] ORDER BY edited_at, edit_id),
        lambda so_far, step: [greatest(so_far[1] + step[1], 0),
                              so_far[2] + (so_far[1] + step[1] < 0)::INT],
        [0::BIGINT, 0]
    ) AS state
    FROM city_list_edits WHERE edit_kind IN ('add', 'remove') AND city_name IS NOT NULL
    GROUP BY list_id, city_name
)
"""

_DAILY_RUN_RESPONSES = """
SELECT as_of, max(response_id) AS response_id FROM (
    SELECT as_of, as_of - unnest(range(31))::INT AS wanted
    FROM (SELECT DATE '2025-01-01' + unnest(range(14))::INT AS as_of)
) LEFT JOIN currency_responses ON request_date = wanted AND fetched_at::DATE <= as_of
GROUP BY as_of, wanted
"""

FETCHED_RUN_LOG = f"""
WITH requests(feed, as_of, list_id, response_id, made) AS (
    SELECT 'currency', as_of, NULL::BIGINT, response_id, true FROM ({_DAILY_RUN_RESPONSES})
    UNION ALL SELECT 'weather', NULL, list_id, max(response_id), true FROM ({EDITED_CITY_LISTS})
    LEFT JOIN weather_responses ON request_city = city_name
    WHERE copies > 0 GROUP BY list_id, city_name
    UNION ALL SELECT DISTINCT 'weather', NULL, list_id, NULL, false FROM city_list_edits
), counted AS (
    SELECT feed, as_of, list_id, count(*) FILTER (made) AS responses,
           responses - count(*) FILTER (outcome IN ('loaded', 'skipped')) AS bad_responses,
           count(*) FILTER (outcome = 'loaded') AS good
    FROM requests LEFT JOIN ({_ALL_VALIDATED_RESPONSES}) USING (feed, response_id) GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (good),
       CASE WHEN bad_responses > 0 THEN 'failed' WHEN good = 0 THEN 'empty' ELSE 'loaded' END
           AS outcome,
       CASE WHEN bad_responses > 0 THEN 0 ELSE 2 * good END AS rows_loaded
FROM counted
"""

FETCHED_RATES = f"""
SELECT as_of AS loaded_on, currency_date, currency, rate_usd
FROM ({_DAILY_RUN_RESPONSES}) JOIN ({QUOTE_ROWS}) USING (response_id)
WHERE as_of IN (SELECT as_of FROM ({FETCHED_RUN_LOG}) WHERE outcome = 'loaded')
"""

_ALL_RESPONSES = f"""
SELECT *, {json_document("body")} AS doc FROM (
    SELECT 'currency' AS feed, * EXCLUDE (request_date) FROM currency_responses
    UNION ALL SELECT 'weather', * EXCLUDE (request_city) FROM weather_responses
)
"""

HOURLY_HEALTH = f"""
SELECT feed, date_trunc('hour', fetched_at) AS fetch_hour, count(*) AS responses,
       count(DISTINCT run_id) AS runs, count(*) FILTER (status IS NULL) AS timeouts,
       count(*) FILTER (status >= 400) AS http_errors, count(*) FILTER (doc IS NULL) AS unreadable
FROM ({_ALL_RESPONSES}) GROUP BY ALL
"""

JSON_FIELD_PROFILE = rf"""
SELECT feed, regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g').replace('"', '') AS json_path,
       CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(node.type) END AS json_type,
       count(DISTINCT response_id) AS responses, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen
FROM ({_ALL_RESPONSES}), json_tree(doc) node WHERE node.fullkey <> '$' GROUP BY ALL
"""

# (table name, numeric columns, text columns) for each stored table.
_STORED_TABLES = (
    ("currency_data", "rate_usd", "currency"),
    (
        "weather_data",
        "current_temp_c, forecast_temp_c, wind_speed_kph",
        "city, country, condition",
    ),
    ("currency2", "value", "currency"),
)

STORED_TABLES_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) AS null_rows,
           count(*) FILTER (list_bool_or([isnan(x) FOR x IN [{numeric_cols}]])) AS nan_rows,
           count(*) FILTER (list_bool_or([length(x) > 50 FOR x IN [{text_cols}]])) AS long_text_rows,
           count(*) - count(DISTINCT id) AS repeated_ids,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM {table}))
               AS reloaded_rows
    FROM {table}
    """ for table, numeric_cols, text_cols in _STORED_TABLES)

STORED_ROW_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, id, CASE
        WHEN list_bool_or([x IS NULL FOR x IN [{numeric_cols}]] || [x IS NULL FOR x IN [{text_cols}]])
            THEN 'null_value'
        WHEN list_bool_or([NOT isfinite(x) FOR x IN [{numeric_cols}]]) THEN 'not_finite'
        WHEN list_bool_or([length(x) > 50 FOR x IN [{text_cols}]]) THEN 'too_long'
        WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'repeated_id' END AS violation
    FROM {table} QUALIFY violation IS NOT NULL
    """ for table, numeric_cols, text_cols in _STORED_TABLES)
