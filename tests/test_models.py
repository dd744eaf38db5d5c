"""Test approximate results against exact values, and trained models against holdout data."""

import os
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.support import to_multiset, connect_duckdb, create_df, land
from tillwind.plans.sales import customers, demand, estimates, queries, recommendations
from tillwind.plans.sales.sql import CUSTOMER_PROFILES, PURCHASES
from tillwind.sources.catalog import read_table

BUYER_ORDERS = "FROM f_orders WHERE buy_time IS NOT NULL AND customer_id IS NOT NULL"


def exact(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def approx_buyer_count(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_buyers_per_city_month(spark, any_data_dir):
    exact_counts = exact(
        any_data_dir,
        f"""SELECT date_trunc('month', buy_time)::DATE, city_id, count(*),
                   count(DISTINCT customer_id) {BUYER_ORDERS} GROUP BY ALL""",
    )
    actual = queries.approx_buyers_per_city_month(spark, any_data_dir).collect()
    assert {row[:3]: row.buyers for row in actual} == {
        row[:3]: approx_buyer_count(row[3]) for row in exact_counts
    }


def test_trailing_buyers(spark, any_data_dir):
    exact_counts = exact(
        any_data_dir,
        f"""WITH sales AS (SELECT buy_time::DATE AS bought, customer_id {BUYER_ORDERS})
        SELECT today, count(*) FILTER (bought = today),
               count(DISTINCT customer_id) FILTER (bought = today), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT bought AS today FROM sales)
        JOIN sales ON bought BETWEEN today - 30 AND today GROUP BY today""",
    )
    actual = queries.approx_trailing_buyers(spark, any_data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        row[:2]: approx_buyer_count(row[2:]) for row in exact_counts
    }


def test_daily_sketches_have_bounded_size_and_merge_late_orders(spark, tmp_path):
    table = estimates.buyer_sketch_table(spark, str(tmp_path))
    for start_id in (0, 200_000):
        buyers_df = spark.range(start_id, start_id + 300_000).withColumnRenamed(
            "id", "customer_id"
        )
        orders_df = buyers_df.selectExpr(
            "*", "TIMESTAMP_NTZ '2024-10-02 10:00:00' AS buy_time"
        )
        estimates.append_buyer_sketches(orders_df, table)
    assert all(len(row.buyers) < 17_000 for row in table.read().collect())
    assert estimates.estimate_trailing_buyers(table.read()).first()[
        1:
    ] == approx_buyer_count((600_000, 500_000, 500_000))


def test_cost_quantiles(spark, any_data_dir):
    sql = "SELECT city_id, list(costs) FROM f_orders WHERE costs IS NOT NULL GROUP BY city_id"
    costs = dict(exact(any_data_dir, sql))
    actual = queries.approx_order_cost_quantiles(spark, any_data_dir).collect()
    assert {row.city_id: row.order_rows for row in actual} == {
        c: len(v) for c, v in costs.items()
    }
    for city, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in costs[city]
            assert (
                sum(cost < value for cost in costs[city])
                <= (probability + 0.002) * count
            )
            assert (
                sum(cost <= value for cost in costs[city])
                >= (probability - 0.002) * count
            )


def test_heavy_hitters(spark, any_data_dir):
    ((total,),) = exact(any_data_dir, "SELECT count(*) FROM f_orders")
    sql = "SELECT name, value, count(*) FROM (UNPIVOT f_orders ON customer_id, product_id, city_id)"
    exact_counts = {
        row[:2]: row[2] for row in exact(any_data_dir, f"{sql} GROUP BY ALL")
    }
    actual = queries.approx_dominant_order_keys(spark, any_data_dir).collect()
    assert {row[:2] for row in actual} >= {
        key for key in exact_counts if exact_counts[key] >= 0.01 * total
    }
    for row in actual:
        assert exact_counts[row[:2]] >= 0.005 * total
        assert abs(row.order_rows - exact_counts[row[:2]]) <= 0.005 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "IF(id % 100 = 0, -1, IF(id % 202 = 1, -2, IF(id % 3 > 0, id, NULL))) AS k"
    )
    actual = estimates.find_heavy_hitters(
        spark.range(600_000).selectExpr(key_expr), ["k"]
    ).collect()
    assert actual == [("k", -1, pytest.approx(6000, abs=1500))]


def test_demand_forecast_outperforms_mean_baseline(spark, sample_dir):
    forecast_pdf = queries.city_demand_forecast(spark, sample_dir).toPandas()
    ((city_count, train_count, holdout_count),) = exact(
        sample_dir,
        """SELECT count(*), sum(past), sum(actual) FROM (
            SELECT count(*) FILTER (buy_time::DATE BETWEEN '2024-07-01' AND '2024-12-17') AS past,
                   count(*) FILTER (buy_time::DATE BETWEEN '2024-12-18' AND '2024-12-31') AS actual
            FROM f_orders WHERE city_id IS NOT NULL GROUP BY city_id
        ) WHERE past > 0""",
    )
    assert (len(forecast_pdf), forecast_pdf.actual_rows.sum()) == (
        14 * city_count,
        holdout_count,
    )
    assert forecast_pdf.baseline_rows.sum() == pytest.approx(14 * train_count / 170)
    sse = (
        forecast_pdf[["predicted_rows", "baseline_rows"]]
        .sub(forecast_pdf.actual_rows, axis=0)
        .pow(2)
        .sum()
    )
    assert sse.predicted_rows < sse.baseline_rows


@pytest.mark.parametrize("seed", range(3))
def test_demand_forecast_reduces_baseline_error_by_20_percent_with_100k_orders(
    spark, seed
):
    orders_df = read_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "f_orders"
    )
    train_filter = (
        "city_id IS NOT NULL AND buy_time >= '2024-07-01' AND buy_time < '2024-12-18'"
    )
    sampled_df = orders_df.sample(102_000 / orders_df.where(train_filter).count(), seed)
    assert 100_000 <= sampled_df.where(train_filter).count() < 104_000
    forecast_pdf = demand.forecast_demand(
        sampled_df, date(2024, 7, 1), date(2024, 12, 17)
    ).toPandas()
    sse = (
        forecast_pdf[["predicted_rows", "baseline_rows"]]
        .sub(forecast_pdf.actual_rows, axis=0)
        .pow(2)
        .sum()
    )
    assert sse.predicted_rows <= 0.8 * sse.baseline_rows


def test_demand_forecast_has_no_future_data_leakage(spark, any_data_dir):
    orders_df = read_table(spark, any_data_dir, "f_orders")
    with_future, without_future = (
        to_multiset(
            demand.forecast_demand(df, date(2024, 7, 1), date(2024, 12, 17)).drop(
                "actual_rows"
            )
        )
        for df in (orders_df, orders_df.where("buy_time < '2024-12-18'"))
    )
    assert with_future == without_future
    assert all(0 <= row[-1] < np.inf for row in without_future)


def test_daily_forecast_captures_trend_and_weekly_seasonality_despite_outliers():
    days = np.arange(154)
    expected = 5000 * 1.002**days * np.array([1, 1, 1, 1, 1.4, 2, 1.2])[days % 7]
    observed = expected[:140].copy()
    observed[130], observed[137] = 0, 40_000
    assert demand.forecast_daily_totals(observed, 14) == pytest.approx(
        expected[140:], rel=0.01
    )


def test_customer_clusters_are_compact_and_converged(spark, any_data_dir):
    segments_df = queries.customer_segments(spark, any_data_dir)
    sql = "SELECT * EXCLUDE (last_buy_date), max(last_buy_date) OVER () - last_buy_date"
    profiles = exact(any_data_dir, f"{sql} FROM ({CUSTOMER_PROFILES})")
    assert to_multiset(segments_df.drop("segment")) == to_multiset(profiles)
    if not profiles:
        return
    segments_pdf = segments_df.toPandas()
    log_spend = np.log1p(segments_pdf.total_costs.astype(float).clip(lower=0))
    features = np.column_stack(
        [segments_pdf.idle_days, np.log(segments_pdf.buy_days), log_spend]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_ids, labels = np.unique(segments_pdf.segment, return_inverse=True)
    centroids = np.array(
        [features[labels == index].mean(axis=0) for index in range(len(segment_ids))]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= (features**2).sum() / 2


def test_identical_customers_share_one_segment(spark):
    now = datetime(2024, 10, 2)
    orders_df = create_df(
        spark, [(now, 1, 1, n, 1, Decimal(3), now) for n in range(3)], "f_orders"
    )
    assert [
        row.segment for row in customers.segment_customers(orders_df).collect()
    ] == [0, 0, 0]


def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, any_data_dir
):
    def get_purchases(predicate):
        sql = f"SELECT DISTINCT customer_id, product_id {PURCHASES} AND {predicate}"
        return exact(any_data_dir, sql)

    purchased = defaultdict(set)
    buyer_counts = defaultdict(int)
    recommended = defaultdict(list)
    for customer, product in get_purchases("buy_time < '2024-12-01'"):
        purchased[customer].add(product)
        buyer_counts[product] += 1
    rows = queries.product_recommendations(spark, any_data_dir).collect()
    for customer, rank, product in sorted(rows):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
        assert product in buyer_counts and product not in purchased[customer]
    for customer, products in purchased.items():
        candidate_count = len(buyer_counts) - len(products)
        assert (
            len(set(recommended[customer]))
            == len(recommended[customer])
            == min(10, candidate_count)
        )

    if len(purchased) >= 1000:
        holdout = set(get_purchases("buy_time >= '2024-12-01'"))
        best_sellers = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = {
            c: [p for p in best_sellers if p not in purchased[c]][:10]
            for c in purchased
        }
        hits = sum(product in recommended[customer] for customer, product in holdout)
        baseline_hits = sum(
            product in baseline.get(customer, ()) for customer, product in holdout
        )
        assert hits >= 1.5 * baseline_hits


def test_recommendations_learn_long_tail_preferences(spark):
    """All customers buy from 600 best sellers; only long-tail products separate the four groups."""
    rng = np.random.default_rng(1)
    purchases = [(0, product) for product in range(800)]
    for customer in range(1, 401):
        popular = rng.choice(600, 597, replace=False)
        long_tail = 1000 * (1 + customer % 4) + rng.choice(60, 25, replace=False)
        purchases += [(customer, int(product)) for product in (*popular, *long_tail)]
    recommended = recommendations.recommend_products(
        create_df(spark, purchases, "customer_id long, product_id long")
    )
    recommended = recommended.collect()
    assert len(recommended) == 4010 and not {
        (row[0], row[2]) for row in recommended
    } & set(purchases)
    matches_group = [
        product // 1000 == 1 + customer_id % 4
        for customer_id, _, product in recommended
        if product >= 1000
    ]
    assert np.mean(matches_group) > 0.9


def test_transitively_linked_registrations_resolve_to_one_identity(
    spark, tmp_path, many_partitions
):
    ids = np.random.default_rng(1).permutation(2000).tolist()
    # Synthetic customers, each sharing an account with one neighbour and a name with the other.
    rows = [
        (key, f"name {n // 2}", f"ZZ-{(n + 1) // 2}", 1) for n, key in enumerate(ids)
    ]
    for part in range(8):
        land(tmp_path, "d_customers", rows[part::8])
    groups_df = queries.customer_identity_groups(spark, str(tmp_path))
    assert to_multiset(groups_df) == to_multiset([(key, 0, 2000) for key in ids])
