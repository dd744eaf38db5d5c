"""Tests for the mart jobs: overwrite scope, idempotency and query plans."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import to_multiset, create_df, get_physical_plan
from tillwind.functions.times import is_on_dates
from tillwind.operators import skew
from tillwind.plans.mart.star import Star, build_daily_mart

DAY = date(2024, 10, 2)
NEXT_DAY = date(2024, 10, 3)
ON_TIME = datetime(2024, 10, 3, 1)
LATE = datetime(2024, 10, 9)
DAY_ROWS = [
    (DAY, "Brinmouth", "Tea", "Kim", "Öster", "ZZ-1", 3, Decimal("30.50")),
    (DAY, "Öster", "Rice", "Lee", None, "ZZ-2", 4, None),
    (DAY, None, None, None, None, None, 11, Decimal("3.00")),
]
NEXT_DAY_ROWS = [
    (NEXT_DAY, "Brinmouth", "Tea", "Kim", "Öster", "ZZ-1", 7, Decimal("70.00"))
]


@pytest.fixture
def star(spark):
    orders = [
        (datetime(2024, 10, 2), 1, 10, 100, 1, Decimal("10.00"), ON_TIME),
        (
            datetime(2024, 10, 2, 23, 59, 59, 999_999),
            1,
            11,
            100,
            2,
            Decimal("20.50"),
            LATE,
        ),
        (datetime(2024, 10, 2, 9), 2, 12, 101, 4, None, ON_TIME),
        (datetime(2024, 10, 2, 10), 9, 99, 999, 5, Decimal("1.00"), ON_TIME),
        (datetime(2024, 10, 2, 11), None, None, None, 6, Decimal("2.00"), ON_TIME),
        (datetime(2024, 10, 3), 1, 10, 100, 7, Decimal("70.00"), ON_TIME),
        (None, 1, 10, 100, 8, Decimal("80.00"), LATE),
    ]
    # Customer names and accounts are synthetic.
    return Star(
        create_df(spark, orders, "f_orders"),
        create_df(
            spark, [(1, "Brinmouth"), (2, "Öster"), (None, "Nowhere")], "d_cities"
        ),
        create_df(spark, [(10, "Tea"), (11, "Tea"), (12, "Rice")], "d_products"),
        create_df(
            spark, [(100, "Kim", "ZZ-1", 2), (101, "Lee", "ZZ-2", 9)], "d_customers"
        ),
    )


def test_single_day_mart_pushes_down_range_filter_and_shuffles_once(spark, sample_dir):
    single_day_star = Star.read(spark, sample_dir).where(is_on_dates("buy_time", [DAY]))
    plan = get_physical_plan(build_daily_mart(single_day_star))
    assert "GreaterThanOrEqual(buy_time,2024-10-02T00:00)" in plan
    assert "loaded_at" not in plan
    assert plan.count("hashpartitioning") == 1


def test_detects_hot_keys_for_all_dimensions_in_one_pass(
    star, no_broadcast, monkeypatch
):
    scanned_dfs = []
    find_hot_keys = skew.hot_keys_of_each
    monkeypatch.setattr(
        skew,
        "hot_keys_of_each",
        lambda df, keys: scanned_dfs.append(df) or find_hot_keys(df, keys),
    )
    assert to_multiset(build_daily_mart(star)) == to_multiset(DAY_ROWS + NEXT_DAY_ROWS)
    assert sum("buy_time" in df.columns for df in scanned_dfs) == 1
