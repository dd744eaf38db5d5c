"""Tests that the mart's task count scales with order volume without changing task size or totals."""

import re
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, to_multiset, land, get_physical_plan
from tillwind.operators import sizing
from tillwind.plans.mart import star
from tillwind.plans.mart.sql import FULL_MART
from tillwind.plans.mart.star import STAR_TABLES, Star, build_daily_mart

ROWS_PER_TASK = 100
START = datetime(2024, 10, 2)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


def generate_distinct_orders(count: int) -> list[tuple]:
    """Generate orders across two days, each with a unique (product, customer) pair."""
    return [
        (START + timedelta(days=n % 2), 1, n % 61, n // 61, 1, Decimal("1.50"), START)
        for n in range(count)
    ]


def write_star_schema(data_dir: Path, orders: list[tuple]) -> str:
    land(data_dir, "f_orders", orders)
    land(data_dir, "d_cities", [(1, "Brinmouth")])
    land(data_dir, "d_products", [(n, f"Tea {n}") for n in range(61)])
    # Customer names and accounts are synthetic.
    land(data_dir, "d_customers", [(n, "Kim", f"ZZ-{n}", 1) for n in range(61)])
    return str(data_dir)


def max_partition_rows(df: DataFrame) -> int:
    return max(to_multiset(df.selectExpr("spark_partition_id()")).values())


def test_aggregation_clustered_by_day_keeps_partitions_small(spark, tmp_path):
    data_dir = write_star_schema(tmp_path, generate_distinct_orders(3000))
    mart_df = build_daily_mart(Star.read(spark, data_dir), days=2)
    assert max_partition_rows(mart_df) < 3 * ROWS_PER_TASK
    assert_matches_sql(mart_df, FULL_MART, data_dir)


def test_each_join_shuffles_orders_once_with_scaled_partition_count(
    spark, tmp_path, no_broadcast
):
    mart_df = build_daily_mart(
        Star.read(spark, write_star_schema(tmp_path, generate_distinct_orders(3000)))
    )
    join_shuffle_pattern = (
        r"hashpartitioning\((?:city|product|customer)_id#[^)]*, (\d+)\)"
    )
    assert re.findall(join_shuffle_pattern, get_physical_plan(mart_df)) == ["30"] * 6


def test_hot_key_orders_are_preaggregated_before_repartitioning(
    spark, tmp_path, monkeypatch
):
    join_inputs, original_enrich = [], star.enrich
    monkeypatch.setattr(
        star,
        "enrich",
        lambda tables, *args: join_inputs.append(tables.orders)
        or original_enrich(tables, *args),
    )
    hot_key_orders = [
        (START + timedelta(seconds=n), 1, None, 5, 2, None, START) for n in range(2000)
    ]
    data_dir = write_star_schema(
        tmp_path, generate_distinct_orders(500) + hot_key_orders
    )
    assert_matches_sql(
        build_daily_mart(Star.read(spark, data_dir)), FULL_MART, data_dir
    )
    assert [orders_df.count() for orders_df in join_inputs] == [501]


@pytest.mark.parametrize("days", [1, 30])
def test_repartitioning_preserves_totals_with_nulls_and_duplicates(
    spark, tmp_path, no_broadcast, days
):
    tables = generate_edge_case_tables()
    for table_name in STAR_TABLES:
        land(tmp_path, table_name, tables[table_name])
    land(tmp_path, "f_orders", tables["f_orders"][:10] * 2 * ROWS_PER_TASK)
    assert_matches_sql(
        build_daily_mart(Star.read(spark, str(tmp_path)), days),
        FULL_MART,
        str(tmp_path),
    )
