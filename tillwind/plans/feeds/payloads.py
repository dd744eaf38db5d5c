"""Validate raw quote and forecast responses and parse them into table rows.

Validation adds two columns to the responses: ``outcome``, and ``rows``, the array of rows parsed
from a valid response. Only the body is validated; the HTTP status is ignored.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    exists,
    explode_outer,
    is_variant_null,
    isnull,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillwind.functions.json_values import (
    OBJECT_START,
    json_number,
    json_string,
    parse_json_document,
    with_json_document,
)
from tillwind.functions.text import parse_as, parse_to_minute
from tillwind.functions.times import start_of_day
from tillwind.operators.constraints import is_too_long

# Rates are units of a tracked currency per unit of the base currency.
BASE_CURRENCY = "USD"
TRACKED_CURRENCIES = ("RUB", "EUR")
FORECAST_DAYS = 2

# Schemas of the response fields in use: one currency pair under "quotes", and a full forecast.
_QUOTE_SCHEMA = "struct<start_rate variant>"
_FORECAST_SCHEMA = """struct<
    location struct<name variant, country variant, localtime variant>,
    current struct<temp_c variant>,
    forecast struct<forecastday array<struct<
        date variant,
        day struct<maxtemp_c variant, maxwind_kph variant, condition struct<text variant>>
    >>>
>"""

LOADED = "loaded"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Feed:
    """Configuration for parsing a service's responses into rows of a target table."""

    name: str
    judge: Callable[[DataFrame], DataFrame]
    id_order: tuple[str, ...]

    @property
    def source(self) -> str:
        """Name of the landing table for raw responses."""
        return f"{self.name}_responses"

    @property
    def target(self) -> str:
        """Name of the table that parsed rows are appended to."""
        return f"{self.name}_data"


def validate_forecast_days(days: int) -> None:
    """Refuse a number of forecast days that is no positive integer."""
    if isinstance(days, bool) or not isinstance(days, int) or days < 1:
        raise ValueError(
            f"the number of forecast days must be a positive integer, not {days!r}"
        )


def is_bad_response() -> Column:
    """Return a predicate for invalid responses: neither loaded nor skipped for having no quotes."""
    return ~col("outcome").isin(LOADED, SKIPPED)


def extract_loaded_rows(validated: DataFrame) -> DataFrame:
    """Explode valid responses into rows, each with its source response and run IDs."""
    # An outer explode stops Spark from duplicating the parsing in a pushed-down filter.
    exploded = validated.withColumn("row", explode_outer("rows")).where(
        "row IS NOT NULL"
    )
    return exploded.select("response_id", "run_id", "fetched_at", "row.*")


def _with_outcome(
    parsed: DataFrame, passthrough_cols: Sequence[str], outcome: Column
) -> DataFrame:
    """Add ``outcome`` (``bad_json`` takes precedence) and null ``rows`` unless it is ``loaded``."""
    outcome = when(isnull("document"), "bad_json").otherwise(outcome)
    rows = when(col("outcome") == LOADED, col("rows"))
    return parsed.withColumn("outcome", outcome).select(
        *passthrough_cols, "outcome", rows.alias("rows")
    )


def _any_value_matches(
    field_names: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    """Check whether any of the named fields in any of a response's rows satisfies ``predicate``."""
    return exists(
        "rows",
        lambda row: reduce(
            operator.or_, (predicate(row[name]) for name in field_names)
        ),
    )


def judge_quotes(
    responses: DataFrame, currencies: Sequence[str] = TRACKED_CURRENCIES
) -> DataFrame:
    """Validate quote responses; each valid one yields a row per currency for the request date.

    The outcome is ``bad_json`` unless the body is a JSON object, ``skipped`` if it has no quotes,
    and ``bad_quote`` unless every requested currency pair has a numeric start rate.
    """
    pair_fields = ", ".join(
        f"`{BASE_CURRENCY}{code}` {_QUOTE_SCHEMA}" for code in currencies
    )

    def build_rate_row(code: str) -> Column:
        return struct(
            start_of_day("request_date").alias("currency_date"),
            lit(code).alias("currency"),
            json_number(col("pairs")[BASE_CURRENCY + code].start_rate).alias(
                "rate_usd"
            ),
        )

    quotes = parse_json_document("variant", "quotes")
    outcome = (
        when(~_any_value_matches(["rate_usd"], isnull), LOADED)
        .when(quotes.isNull() | is_variant_null(quotes), SKIPPED)
        .otherwise("bad_quote")
    )
    parsed = (
        with_json_document(responses, "body", OBJECT_START)
        .withColumn("pairs", parse_json_document(f"struct<{pair_fields}>", "quotes"))
        .withColumn("rows", array(*map(build_rate_row, currencies)))
    )
    return _with_outcome(parsed, responses.columns, outcome)


def judge_forecasts(responses: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Validate forecast responses; each valid one yields its first ``days`` entries as rows.

    Failure outcomes, in order of precedence, are ``bad_json``, ``short_forecast`` (too few
    entries), ``bad_value`` (a missing required value, wrong type or invalid date) and ``too_long``.
    """
    validate_forecast_days(days)
    daily_forecasts = col("answer.forecast.forecastday")
    observation_cols = {
        "city": json_string(col("answer.location.name")),
        "country": json_string(col("answer.location.country")),
        "local_time": parse_to_minute(json_string(col("answer.location.localtime"))),
        "current_temp_c": json_number(col("answer.current.temp_c")),
    }

    def build_forecast_row(forecast: Column, index: Column) -> Column:
        return struct(
            index.alias("day_index"),
            *observation_cols,
            parse_as(json_string(forecast.date), "date").alias("forecast_date"),
            json_number(forecast.day.maxtemp_c).alias("forecast_temp_c"),
            json_number(forecast.day.maxwind_kph).alias("wind_speed_kph"),
            json_string(forecast.day.condition.text).alias("condition"),
        )

    parsed = (
        with_json_document(responses, "body", OBJECT_START)
        .withColumn("answer", parse_json_document(_FORECAST_SCHEMA))
        .withColumns(observation_cols)
        .withColumn(
            "rows", transform(F.slice(daily_forecasts, 1, days), build_forecast_row)
        )
    )
    required_fields = parsed.schema["rows"].dataType.elementType.names
    outcome = (
        when(zeroifnull(array_size(daily_forecasts)) < days, "short_forecast")
        .when(_any_value_matches(required_fields, isnull), "bad_value")
        .when(
            _any_value_matches(["city", "country", "condition"], is_too_long),
            "too_long",
        )
        .otherwise(LOADED)
    )
    return _with_outcome(parsed, responses.columns, outcome)


def currency_feed(currencies: Sequence[str] = TRACKED_CURRENCIES) -> Feed:
    """Create the daily exchange rate feed for ``currencies``."""
    id_order = ("run_id", "currency_date", "currency", "response_id")
    return Feed("currency", partial(judge_quotes, currencies=currencies), id_order)


def weather_feed(days: int = FORECAST_DAYS) -> Feed:
    """Create the weather feed with a forecast horizon of ``days`` days."""
    validate_forecast_days(days)
    id_order = ("run_id", "city", "response_id", "day_index")
    return Feed("weather", partial(judge_forecasts, days=days), id_order)


CURRENCY = currency_feed()
WEATHER = weather_feed()
FEEDS = (CURRENCY, WEATHER)
