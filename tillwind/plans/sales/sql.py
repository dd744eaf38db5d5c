"""Reference DuckDB SQL for the sales queries that have exact results."""

from tillwind.plans.mart.sql import TOTALS
from tillwind.plans.rates.sql import DAILY_RATES

SALES_IN_USD_AND_EUR = f"""
SELECT buy_date, city_id, total_costs, rub.rate_date AS rub_rate_date,
       total_costs::DOUBLE / rub.rate_usd AS costs_usd, costs_usd * eur.rate_usd AS costs_eur
FROM (SELECT buy_time::DATE AS buy_date, city_id, {TOTALS}
      FROM f_orders WHERE buy_time IS NOT NULL GROUP BY ALL)
ASOF LEFT JOIN (FROM ({DAILY_RATES}) WHERE currency = 'RUB') rub ON buy_date >= rub.rate_date
ASOF LEFT JOIN (FROM ({DAILY_RATES}) WHERE currency = 'EUR') eur ON buy_date >= eur.rate_date
"""

_ORDERS_WITH_CITY_KEY = """
SELECT o.*, (SELECT lower(trim(min(city_name), ' ')) FROM d_cities c WHERE c.id = o.city_id) AS town
FROM f_orders o
"""

SALES_BY_WEATHER = f"""
SELECT lower(trim(sky, ' ')) AS condition, count(DISTINCT (city_id, buy_time::DATE)) AS city_days,
       count(*) AS order_rows, {TOTALS}
FROM ({_ORDERS_WITH_CITY_KEY}) o
LEFT JOIN (
    SELECT lower(trim(city, ' ')) AS town, forecast_date,
           last(condition ORDER BY local_time, id) AS sky
    FROM weather_data GROUP BY ALL
) w ON w.town = o.town AND w.forecast_date = o.buy_time::DATE
WHERE buy_time IS NOT NULL AND city_id IS NOT NULL GROUP BY ALL
"""

SALES_BY_TEMPERATURE = f"""
SELECT product_id,
       CASE WHEN local_time >= buy_time - INTERVAL 24 HOURS THEN floor(temp_c / 5)::BIGINT * 5 END
           AS band_c,
       count(*) AS order_rows, sum(amount)::BIGINT AS total_amount
FROM ({_ORDERS_WITH_CITY_KEY}) o
ASOF LEFT JOIN (
    SELECT lower(trim(city, ' ')) AS town, local_time, arg_max(current_temp_c, id) AS temp_c
    FROM weather_data WHERE isfinite(current_temp_c) GROUP BY ALL
) w ON w.town = o.town AND o.buy_time >= w.local_time
GROUP BY ALL
"""

TOP_PRODUCTS = """
SELECT buy_month, city_id, (row_number() OVER best_first)::INT AS sales_rank, product_id,
       (SELECT min(product_name) FROM d_products WHERE id = product_id) AS product_name, total_costs
FROM (
    SELECT date_trunc('month', buy_time)::DATE AS buy_month, city_id, product_id,
           sum(costs)::DECIMAL(28,2) AS total_costs
    FROM f_orders WHERE COLUMNS(['buy_time', 'city_id', 'product_id', 'costs']) IS NOT NULL
    GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY buy_month, city_id ORDER BY total_costs DESC, product_id)
QUALIFY sales_rank <= 5
"""

PRODUCT_ABC_CLASSES = """
SELECT product_id, total_costs, sales_rank, so_far::DOUBLE / overall::DOUBLE AS running_share,
       CASE WHEN (so_far - total_costs) * 5 < overall * 4 THEN 'A'
            WHEN (so_far - total_costs) * 20 < overall * 19 THEN 'B' ELSE 'C' END AS revenue_class
FROM (
    SELECT *, row_number() OVER best_first AS sales_rank,
           sum(total_costs) OVER best_first AS so_far, sum(total_costs) OVER () AS overall
    FROM (SELECT product_id, sum(costs)::DECIMAL(28,2) AS total_costs FROM f_orders GROUP BY ALL)
    WHERE product_id IS NOT NULL AND total_costs > 0
    WINDOW best_first AS (ORDER BY total_costs DESC, product_id)
)
"""

PURCHASES = """
FROM f_orders WHERE amount > 0 AND COLUMNS(['buy_time', 'customer_id', 'product_id']) IS NOT NULL
"""

CO_PURCHASED_PAIRS = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own FROM (
        SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, buy_time, city_id) AS checkout,
               product_id
        {PURCHASES}
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS checkouts,
       count(*) * (SELECT max(checkout) FROM items) / (max(a.own) * max(b.own)) AS lift
FROM items a JOIN items b ON a.checkout = b.checkout AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

WEEKLY_TREND = """
WITH daily AS (
    SELECT city_id, buy_time::DATE AS buy_date, coalesce(sum(costs), 0)::DECIMAL(28,2) AS day_costs
    FROM f_orders GROUP BY ALL
)
SELECT *, CASE WHEN prior_week_costs > 0
               THEN (week_costs - prior_week_costs)::DOUBLE / prior_week_costs::DOUBLE END AS growth
FROM (
    SELECT d.city_id, d.buy_date, d.day_costs,
           sum(IF(d.buy_date - e.buy_date < 7, e.day_costs, 0))::DECIMAL(28,2) AS week_costs,
           sum(IF(d.buy_date - e.buy_date < 7, 0, e.day_costs))::DECIMAL(28,2) AS prior_week_costs
    FROM daily d JOIN daily e ON d.city_id = e.city_id AND d.buy_date - e.buy_date BETWEEN 0 AND 13
    GROUP BY ALL
)
"""

HOME_TO_SALE_FLOWS = """
SELECT *, order_rows / sum(order_rows) OVER (PARTITION BY customer_city_name) AS share FROM (
    SELECT home.city_name AS customer_city_name, shop.city_name AS order_city_name,
           count(*) AS order_rows, count(DISTINCT customer_id) AS buyers,
           sum(costs)::DECIMAL(28,2) AS total_costs
    FROM f_orders fact
    LEFT JOIN d_cities shop ON shop.id = fact.city_id
    LEFT JOIN d_customers buyer ON buyer.id = fact.customer_id
    LEFT JOIN d_cities home ON home.id = buyer.city_id
    GROUP BY ALL
)
"""

CITY_PAGERANK = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT home, city_id, count(*) / sum(count(*)) OVER (PARTITION BY home) AS share
    FROM f_orders JOIN (SELECT id, min(city_id) AS home FROM d_customers GROUP BY id)
        ON id = customer_id
    WHERE home <> city_id GROUP BY home, city_id
), towns AS MATERIALIZED (
    SELECT city_id, count(*) OVER () AS n, city_id NOT IN (SELECT home FROM links) AS dead_end
    FROM (SELECT city_id FROM links UNION SELECT home FROM links)
), scores AS (
    SELECT 0 AS step, city_id, 1 / n AS score FROM towns
    UNION ALL
    SELECT step + 1, city_id, 0.15 / n + 0.85 * (
        coalesce(inflow, 0) + sum(IF(dead_end, score, 0)) OVER () / n
    )
    FROM scores JOIN towns USING (city_id) LEFT JOIN (
        SELECT links.city_id, sum(score * share) AS inflow
        FROM scores JOIN links ON home = scores.city_id GROUP BY ALL
    ) USING (city_id)
    WHERE step < 20
)
SELECT city_id, score FROM scores WHERE step = 20
"""

_CUSTOMER_ORDERS = (
    "FROM f_orders WHERE customer_id IS NOT NULL AND buy_time::DATE <> '1970-01-01'"
)

CUSTOMER_PROFILES = f"""
SELECT customer_id, max(buy_time)::DATE AS last_buy_date,
       count(DISTINCT buy_time::DATE) AS buy_days,
       coalesce(sum(costs), 0)::DECIMAL(28,2) AS total_costs
{_CUSTOMER_ORDERS} GROUP BY customer_id
"""

RFM_SCORES = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_buy_date) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY buy_days) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_costs) - 1) // count(*) OVER ())::INT AS spend_score
FROM ({CUSTOMER_PROFILES})
"""

COHORT_RETENTION = f"""
WITH visits AS (
    SELECT customer_id, buy_time,
           date_trunc('month', min(buy_time) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    {_CUSTOMER_ORDERS}
)
SELECT *, active_customers / cohort_size AS retention
FROM (SELECT cohort_month, datediff('month', cohort_month, buy_time)::INT AS months_since,
             count(DISTINCT customer_id) AS active_customers FROM visits GROUP BY ALL)
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL)
USING (cohort_month)
"""

IDENTITY_GROUPS = """
WITH RECURSIVE people AS (
    SELECT *, lower(trim(customer_name, ' ')) AS folded FROM d_customers WHERE id IS NOT NULL
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY bank_account) AS hub FROM people WHERE bank_account <> ''
    UNION SELECT id, min(id) OVER (PARTITION BY folded, city_id)
    FROM people WHERE folded <> '' AND city_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT id AS here, hub AS there FROM spokes UNION SELECT hub, id FROM spokes
), reached AS (
    SELECT id AS origin, id AS customer_id FROM people
    UNION SELECT origin, there FROM reached JOIN links ON here = customer_id WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
"""
