"""Top-down forecasting of daily order lines per city.

Most cities have too few sales to estimate their own weekly seasonality or trend. Both are therefore
fitted on the daily total across all cities, and the forecast is allocated by historical share.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnotnull, lit, posexplode

from tillwind.functions.times import truncate_to_date, date_range, is_on_dates
from tillwind.sources.workspace import checkpointed

# L2 penalty on the trend and weekday coefficients: with few orders the forecast stays near the mean.
_RIDGE_PENALTY = 10.0
# Downweight days, such as sales events, whose residual exceeds this multiple of the residual scale.
_OUTLIER_LIMIT = 2.0
_FIT_ITERATIONS = 30


def forecast_demand(
    orders: DataFrame, train_start: date, train_end: date, horizon: int = 14
) -> DataFrame:
    """Train on ``train_start`` through ``train_end`` and forecast the next ``horizon`` days.

    Returns ``predicted_rows`` along with ``baseline_rows``, the city's historical daily mean, and
    ``actual_rows``, which is for evaluation only and does not affect the forecast.
    """
    train_dates = date_range(train_start, train_end)
    all_dates = date_range(train_start, train_end + timedelta(days=horizon))
    daily_counts = checkpointed(
        orders.where(is_on_dates("buy_time", all_dates) & isnotnull("city_id"))
        .groupBy("city_id", truncate_to_date("buy_time").alias("forecast_date"))
        .count()
    )
    training_data = daily_counts.where(col("forecast_date") <= train_end)
    total_by_day = dict(training_data.groupBy("forecast_date").sum("count").collect())
    totals = np.array([total_by_day.get(day, 0) for day in train_dates], dtype=float)
    forecast_factors = forecast_daily_totals(totals, horizon) / max(totals.sum(), 1)

    return (
        training_data.groupBy("city_id")
        .agg(F.sum("count").alias("past_orders"))
        .select("*", posexplode(lit(forecast_factors.tolist())).alias("step", "factor"))
        .withColumn("forecast_date", date_add(lit(train_end), col("step") + 1))
        .join(
            daily_counts.where(col("forecast_date") > train_end),
            ["city_id", "forecast_date"],
            "left",
        )
        .selectExpr(
            "city_id",
            "forecast_date",
            "coalesce(count, 0) AS actual_rows",
            f"past_orders / {len(train_dates)} AS baseline_rows",
            "past_orders * factor AS predicted_rows",
        )
    )


def forecast_daily_totals(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast a daily series using robust Poisson regression on trend and day of week."""
    if not totals.any():
        return np.zeros(horizon)
    days = np.arange(len(totals) + horizon)
    design_matrix = np.column_stack(
        [np.ones(len(days)), days / len(totals) - 0.5, np.eye(7)[days % 7]]
    )
    x_train = design_matrix[: len(totals)]
    x_forecast = design_matrix[len(totals) :]
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (design_matrix.shape[1] - 1))

    coefficients = np.zeros(design_matrix.shape[1])
    coefficients[0] = np.log(totals.mean())
    for _ in range(_FIT_ITERATIONS):
        expected = np.exp(x_train @ coefficients)
        abs_residuals = np.abs(totals - expected) / np.sqrt(expected)
        threshold = _OUTLIER_LIMIT * max(np.median(abs_residuals), 1.0)
        huber_weights = threshold / np.maximum(abs_residuals, threshold)
        gradient = (
            x_train.T @ (huber_weights * (totals - expected)) - penalty @ coefficients
        )
        neg_hessian = (x_train.T * huber_weights * expected) @ x_train + penalty
        coefficients += np.clip(np.linalg.solve(neg_hessian, gradient), -1, 1)
    return np.exp(x_forecast @ coefficients)
