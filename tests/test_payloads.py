"""Test validation of individual API responses. All payloads, valid or malformed, are synthetic."""

from datetime import date, datetime

import pytest

from tests.odd_tables import (
    DST_TRANSITION_TIME,
    forecast_body,
    forecast_entry,
    quote_body,
)
from tests.support import create_df, get_physical_plan
from tillwind.plans.feeds.payloads import (
    FEEDS,
    judge_forecasts,
    judge_quotes,
    extract_loaded_rows,
    weather_feed,
)
from tillwind.sources.catalog import read_table

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[{}]",
    "<html>",
    '{"a": 1',
    '{"a": 1}}',
    '{"a": 1}]',
    '{"a": 1}, 2',
    '{"a": 1} {"a": 2}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
    '{"a": "raw\nbreak"}',
]

QUOTE_OUTCOMES = {
    **dict.fromkeys(INVALID_JSON_OBJECTS, "bad_json"),
    "{}": "skipped",
    '{"quotes": null}': "skipped",
    quote_body().replace("quotes", "Quotes"): "skipped",
    '{"quotes": {}}': "bad_quote",
    '{"quotes": []}': "bad_quote",
    '{"quotes": ""}': "bad_quote",
    quote_body("90.5"): "bad_quote",
    quote_body("NaN"): "bad_quote",
    quote_body(True): "bad_quote",
    quote_body([1]): "bad_quote",
    quote_body(eur=None): "bad_quote",
    quote_body().replace("USDRUB", "usdrub"): "bad_quote",
    quote_body(USDXAA="n/a"): "loaded",
    quote_body(10**45, -1e-300): "loaded",
    quote_body().replace("USDRUB", "\\u0055SDRUB"): "loaded",
    quote_body().replace("{", '{"quotes": null, ', 1): "loaded",
}


def forecast_body_with_second_entry(entry):
    return forecast_body(entries=[forecast_entry(), entry])


FORECAST_OUTCOMES = {
    **dict.fromkeys(INVALID_JSON_OBJECTS, "bad_json"),
    "{}": "short_forecast",
    forecast_body(entries={"0": 1, "1": 2}): "short_forecast",
    forecast_body(name=None, entries=[forecast_entry()]): "short_forecast",
    forecast_body_with_second_entry(None): "bad_value",
    forecast_body_with_second_entry(forecast_entry(day="2024-10-7")): "bad_value",
    forecast_body_with_second_entry(forecast_entry(day="2023-02-29")): "bad_value",
    forecast_body_with_second_entry(forecast_entry(wind="12")): "bad_value",
    forecast_body_with_second_entry(forecast_entry(text=0)): "bad_value",
    forecast_body(name="x" * 51, temp=None): "bad_value",
    forecast_body(time="2024-10-06"): "bad_value",
    forecast_body(time="2024-10-06T02:15"): "bad_value",
    forecast_body(time="2024-10-06 24:00"): "bad_value",
    forecast_body(time="2024-10-06 2:15:60"): "bad_value",
    forecast_body(time="2024-10-06 2:15\n"): "bad_value",
    forecast_body_with_second_entry(forecast_entry(text="x" * 51)): "too_long",
    forecast_body_with_second_entry(forecast_entry(text="🌧" * 50)): "loaded",
    forecast_body(name=""): "loaded",
    forecast_body(
        entries=[forecast_entry(), forecast_entry(), {"day": "n/a"}]
    ): "loaded",
}


def create_responses_df(spark, bodies):
    rows = [(date(2024, 10, 6), body) for body in bodies]
    return create_df(spark, rows, "request_date date, body string")


@pytest.mark.parametrize(
    ("judge", "outcomes"),
    [(judge_quotes, QUOTE_OUTCOMES), (judge_forecasts, FORECAST_OUTCOMES)],
)
def test_validation_outcomes(spark, judge, outcomes):
    results = judge(create_responses_df(spark, outcomes)).collect()
    assert {row.body: row.outcome for row in results} == outcomes
    assert all((row.rows is not None) == (row.outcome == "loaded") for row in results)


def test_quotes_are_stored_uninverted_for_requested_currencies(spark):
    validated_df = judge_quotes(
        create_responses_df(spark, [quote_body(93.5, None, USDGBP=1)]), ["GBP", "RUB"]
    )
    midnight = datetime(2024, 10, 6)
    assert validated_df.first().rows == [
        (midnight, "GBP", 1.0),
        (midnight, "RUB", 93.5),
    ]


def test_forecast_rows_match_requested_days_and_truncate_seconds(spark):
    responses_df = create_responses_df(
        spark, [forecast_body(time="2024-10-06 2:15:59")]
    )
    reading = ("Brinmouth", "Farland", DST_TRANSITION_TIME, 17.5)
    expected = [
        (0, *reading, date(2024, 10, 6), 20.5, 12.0, "Clear"),
        (1, *reading, date(2024, 10, 7), 21.5, 25.0, "Rain"),
    ]
    rows_by_horizon = [
        judge_forecasts(responses_df, days).first().rows for days in (1, 2, 3)
    ]
    assert rows_by_horizon == [expected[:1], expected, None]


@pytest.mark.parametrize("days", [0, -1, "2", 2.0, True, None])
def test_days_must_be_a_positive_integer(days):
    with pytest.raises(ValueError, match="positive integer"):
        weather_feed(days)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_body_is_parsed_once_without_python_udfs(spark, sample_dir, feed):
    plan = get_physical_plan(
        extract_loaded_rows(feed.judge(read_table(spark, sample_dir, feed.source)))
    )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan and "Arrow" not in plan
