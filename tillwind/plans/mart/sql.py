"""DuckDB SQL reference implementations of the mart queries."""

ENRICHED_ORDERS = """
SELECT fact.buy_time, fact.city_id, fact.product_id, fact.customer_id,
       shop.city_name AS order_city_name, item.product_name, buyer.customer_name,
       home.city_name AS customer_city_name, buyer.bank_account, fact.amount, fact.costs
FROM f_orders fact
LEFT JOIN d_cities shop ON shop.id = fact.city_id
LEFT JOIN d_products item ON item.id = fact.product_id
LEFT JOIN d_customers buyer ON buyer.id = fact.customer_id
LEFT JOIN d_cities home ON home.id = buyer.city_id
"""

TOTALS = "sum(amount)::BIGINT AS total_amount, sum(costs)::DECIMAL(28,2) AS total_costs"

FULL_MART = f"""
SELECT buy_time::DATE AS buy_date, order_city_name, product_name, customer_name,
       customer_city_name, bank_account, {TOTALS}
FROM ({ENRICHED_ORDERS}) WHERE buy_time IS NOT NULL GROUP BY ALL
"""

MART_DAY = f"FROM ({FULL_MART}) WHERE buy_date = '2024-10-02'"

MART_BACKFILL = (
    f"FROM ({FULL_MART}) WHERE buy_date BETWEEN '2024-10-02' AND '2024-12-31'"
)

MART_AFTER_LATE_ORDERS = f"""
SELECT *, buy_date IN (
    SELECT buy_time::DATE FROM f_orders
    WHERE loaded_at >= TIMESTAMP '2025-01-01 05:00:00' AND buy_time IS NOT NULL
) AS refreshed
FROM ({FULL_MART})
"""

MART_ROLLUP = f"""
SELECT (3 - grouping(buy_month) - grouping(order_city_name) - grouping(product_name))::INT AS depth,
       buy_month, order_city_name, product_name, {TOTALS}
FROM (SELECT *, date_trunc('month', buy_time)::DATE AS buy_month FROM ({ENRICHED_ORDERS}))
WHERE buy_time IS NOT NULL
GROUP BY ROLLUP (buy_month, order_city_name, product_name)
"""

MART_RECONCILIATION = f"""
WITH facts AS (
    SELECT buy_time::DATE AS buy_date, count(*) AS fact_rows, sum(amount)::BIGINT AS fact_amount,
           sum(costs)::DECIMAL(28,2) AS fact_costs
    FROM f_orders GROUP BY ALL
), matched AS (
    SELECT buy_time::DATE AS buy_date, count(*) AS matched_rows, sum(amount)::BIGINT AS mart_amount,
           sum(costs)::DECIMAL(28,2) AS mart_costs
    FROM ({ENRICHED_ORDERS}) GROUP BY ALL
)
SELECT *, matched_rows = fact_rows AS balanced FROM facts JOIN matched USING (buy_date)
"""

LATE_ORDER_COUNTS = """
SELECT buy_time::DATE AS buy_date, count(*) AS order_rows, count(*) FILTER (missed) AS missed_rows,
       coalesce(sum(costs) FILTER (missed), 0)::DECIMAL(28,2) AS missed_costs,
       max(loaded_at) AS last_loaded_at
FROM (SELECT *, loaded_at >= buy_time::DATE + INTERVAL 29 HOURS AS missed FROM f_orders)
WHERE buy_time IS NOT NULL GROUP BY ALL
"""

DUPLICATE_ORDER_SUMMARY = """
SELECT buy_time::DATE AS buy_date, count(*) AS order_rows, count(*) FILTER (extra) AS extra_rows,
       coalesce(sum(amount) FILTER (extra), 0)::BIGINT AS extra_amount,
       coalesce(sum(costs) FILTER (extra), 0)::DECIMAL(28,2) AS extra_costs
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY buy_time, city_id, product_id, customer_id, amount, costs
    ) > 1 AS extra
    FROM f_orders WHERE buy_time IS NOT NULL
) GROUP BY ALL
"""

ORPHAN_KEYS = """
SELECT link, missing_id, count(*) AS row_count FROM (
    SELECT 'order_city' AS link, o.city_id AS missing_id
    FROM f_orders o ANTI JOIN d_cities d ON d.id = o.city_id
    UNION ALL SELECT 'order_product', o.product_id
    FROM f_orders o ANTI JOIN d_products d ON d.id = o.product_id
    UNION ALL SELECT 'order_customer', o.customer_id
    FROM f_orders o ANTI JOIN d_customers d ON d.id = o.customer_id
    UNION ALL SELECT 'customer_city', c.city_id
    FROM d_customers c ANTI JOIN d_cities d ON d.id = c.city_id
) GROUP BY ALL
"""

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dimension, id, count(*) AS copies, count(DISTINCT d) AS variants,
           (SELECT count(*) FROM f_orders o WHERE o.{key} = d.id) AS order_rows
    FROM {table} d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    """
    for table, key in (
        ("d_cities", "city_id"),
        ("d_products", "product_id"),
        ("d_customers", "customer_id"),
    )
)
