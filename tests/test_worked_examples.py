"""Test reports against hand-calculated results. All data is synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

from tests.support import land
from tillwind.plans.sales.queries import customer_value_scores, orders_in_usd_and_eur
from tillwind.plans.weather.queries import forecast_accuracy


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 10, day, hour)


def make_date(day: int) -> date:
    return make_timestamp(day).date()


def make_order(day: int, customer_id: int, costs: int) -> tuple:
    return (
        make_timestamp(day, 12),
        1,
        1,
        customer_id,
        1,
        Decimal(costs),
        make_timestamp(day, 13),
    )


def test_sales_are_converted_at_latest_valid_rate_as_of_order_date(spark, tmp_path):
    orders = [(1, 1, 50), (2, 1, 160), (4, 1, 100), (4, 2, 300)]
    land(tmp_path, "f_orders", [make_order(*order) for order in orders])
    rates = [
        (2, "RUB", 90.0),
        (2, "RUB", 80.0),
        (3, "EUR", 0.5),
        (4, "RUB", -1.0),
        (5, "RUB", 9.0),
    ]
    land(
        tmp_path,
        "currency_data",
        [(i, make_timestamp(day), *rate) for i, (day, *rate) in enumerate(rates)],
    )
    assert sorted(orders_in_usd_and_eur(spark, str(tmp_path)).collect()) == [
        (make_date(1), 1, 50, None, None, None),
        (make_date(2), 1, 160, make_date(2), 2.0, None),
        (make_date(4), 1, 400, make_date(2), 5.0, 2.5),
    ]


def test_forecast_errors_are_measured_against_observed_daily_high(spark, tmp_path):
    # (observation day, observation hour, temperature, forecast day, forecast high)
    readings = [
        (1, 9, 5, 2, 99),
        (1, 9, 5, 2, 21),
        (1, 15, 8, 2, 13),
        (2, 9, 20, 2, 22),
    ]
    readings += [(2, 15, 18, 3, 30), (2, 18, math.nan, 2, math.nan)]
    rows = [
        (
            i,
            "Ash",
            "Farland",
            make_timestamp(day, hour),
            float(temp),
            make_date(forecast_day),
            float(high),
            0.0,
            "Clear",
        )
        for i, (day, hour, temp, forecast_day, high) in enumerate(readings)
    ]
    land(tmp_path, "weather_data", rows)
    assert sorted(
        row[2:] for row in forecast_accuracy(spark, str(tmp_path)).collect()
    ) == [
        (0, 1, 2.0, 2.0, 2.0),
        (1, 2, -3.0, 4.0, 5.0),
    ]


def test_tied_customers_get_equal_rfm_scores(spark, tmp_path):
    orders = [(1, 1, 10), (2, 2, 10), (1, 3, 50), (2, 3, -45), (3, 4, 70), (3, 4, 70)]
    land(tmp_path, "f_orders", [make_order(*order) for order in orders])
    assert sorted(customer_value_scores(spark, str(tmp_path)).collect()) == [
        (1, make_date(1), 1, 10, 1, 1, 2),
        (2, make_date(2), 1, 10, 2, 1, 2),
        (3, make_date(2), 2, 5, 2, 4, 1),
        (4, make_date(3), 1, 140, 4, 1, 4),
    ]
