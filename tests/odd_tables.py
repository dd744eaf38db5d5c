"""Small tables of edge-case test data. All names, accounts and payloads are synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

NAMES = [
    "Brinmouth",
    "brinmouth",
    " Brinmouth ",
    "Öster",
    "ÖSTER",
    "NA",
    "No",
    "Null",
    "",
    "a&b=c",
]
CONDITIONS = [
    "Clear",
    "clear ",
    "",
    "Rain, then sun",
    'A "dry" fog',
    "Dust \\ sand",
    "Hail\nlater",
]
NUMBERS = [-0.1, 0.0, 4.75, 5.0, 12.5, 29.75, 30.0, 41.0, 55.5, math.nan, math.inf]

# Falls in a DST gap: the test session's time zone jumps from 02:00 to 02:30 on this day.
DST_TRANSITION_TIME = datetime(2024, 10, 6, 2, 15)


def quote_body(rub=90.5, eur=0.875, **other_pairs) -> str:
    """Build a JSON response body for the currency quote API."""
    pairs = {"USDRUB": rub, "USDEUR": eur, **other_pairs}
    return json.dumps(
        {"quotes": {pair: {"start_rate": rate} for pair, rate in pairs.items()}}
    )


def forecast_entry(day="2024-10-06", temp=20.5, wind=12, text="Clear") -> dict:
    """Build one daily entry of a forecast API response."""
    values = {"maxtemp_c": temp, "maxwind_kph": wind, "condition": {"text": text}}
    return {"date": day, "day": values}


def forecast_body(
    name="Brinmouth", time="2024-10-06 2:15", temp=17.5, entries=None
) -> str:
    """Build a JSON response body for the forecast API."""
    if entries is None:
        entries = [forecast_entry(), forecast_entry("2024-10-07", 21.5, 25.0, "Rain")]
    location = {"name": name, "country": "Farland", "localtime": time}
    return json.dumps(
        {
            "location": location,
            "current": {"temp_c": temp},
            "forecast": {"forecastday": entries},
        }
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every catalog table, in arbitrary order."""
    rng = Random(seed)
    tables = {
        **_generate_star_schema(rng),
        "currency_responses": _with_ids(_generate_quote_responses(rng)),
        "weather_responses": _with_ids(_generate_forecast_responses(rng)),
        "currency_data": _with_ids(_generate_rates(rng)),
        "weather_data": _with_ids(_generate_weather(rng)),
        "currency2": _with_ids(
            [(code, 2.222, DST_TRANSITION_TIME) for code in ("EUR", "EUR", "R" * 51)]
        ),
        "city_list_edits": _with_ids(_generate_edits(rng)),
        "exchange_files": _with_ids(_generate_exchange_files()),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return {
        **tables,
        "currency_archive_responses": _with_ids(_generate_archived_quotes(rng)),
    }


def _with_ids(rows: list[tuple]) -> list[tuple]:
    return [(2**40 + 3 * index, *row) for index, row in enumerate(rows)]


def _random_timestamp(rng: Random) -> datetime:
    day = datetime(2024, 9, 29) + timedelta(
        days=rng.choice([*range(10), 12, 40, 93, 94])
    )
    time_offsets = [
        timedelta(),
        timedelta(hours=2, minutes=15),
        timedelta(hours=5),
        timedelta(1, 0, -1),
    ]
    return day + rng.choice(time_offsets)


def _generate_star_schema(rng: Random) -> dict[str, list[tuple]]:
    def sample_skewed_key(num_keys: int) -> int | None:
        return 1 if rng.random() < 1 / 3 else rng.choice([None, *range(num_keys + 2)])

    names, orders = [None, *NAMES], []
    for _ in range(500):
        buy_time = _random_timestamp(rng)
        loaded_at = buy_time + timedelta(hours=rng.choice([-1, 0, 24, 29, 2200]))
        buy_time = rng.choices([buy_time, None, datetime(1970, 1, 1)], [20, 1, 1])[0]
        city_id = sample_skewed_key(10)
        customer_id = sample_skewed_key(25)
        for _ in range(rng.randint(1, 3)):
            cents = rng.choice([None, 0, 0, -250, 1099, rng.randint(1, 10**9)])
            costs = None if cents is None else Decimal(cents) / 100
            amount = rng.choice([None, 0, -1, 1, 2, 2**40])
            orders.append(
                (
                    buy_time,
                    city_id,
                    sample_skewed_key(12),
                    customer_id,
                    amount,
                    costs,
                    loaded_at,
                )
            )
    orders += [(DST_TRANSITION_TIME, 1, 1, 1, 1, Decimal(5), DST_TRANSITION_TIME)] * 400
    orders += [
        (DST_TRANSITION_TIME, 1, product_id, 1, 1, None, DST_TRANSITION_TIME)
        for product_id in range(200)
    ]

    accounts = [None, "", *(f"ZZ-{number}" for number in range(40))]
    customers = [
        (number, rng.choice(names), rng.choice(accounts), sample_skewed_key(10))
        for number in [None, None, 1, 3, 3, *range(25)]
    ]
    return {
        "f_orders": orders,
        "d_cities": [
            *enumerate(NAMES),
            (None, "Nowhere"),
            (2, None),
            (3, "Öster"),
            (10, None),
        ],
        "d_products": [
            (5, "x" * 40_000),
            *((n, rng.choice(names)) for n in [4, *range(12)]),
        ],
        "d_customers": customers + customers[-2:],
    }


def _generate_responses(
    rng: Random, run_ids: range, make_request, make_valid_body, invalid_bodies: list
) -> list[tuple]:
    malformed_bodies = [
        None,
        "",
        "<html>down</html>",
        "[]",
        "null",
        "7",
        '{"a": 1',
        '{"a": 1} x',
    ]
    rows = []
    for run_id in run_ids:
        run_start = datetime(2025, 1, 1, 23, 30) + timedelta(days=run_id)
        bodies = [make_valid_body() for _ in range(120 if run_id == 2 else 6)]
        if run_id % 3 == 0:
            bodies += rng.sample(malformed_bodies, 4) + rng.sample(invalid_bodies, 4)
        for body in bodies:
            fetched_at = run_start + timedelta(minutes=rng.choice([0, 0, 20, 45]))
            status = rng.choice([200] * 9 + [299, 300, 400, 503, None])
            rows.append(
                (run_id, fetched_at, make_request(run_start, len(rows)), status, body)
            )
    rng.shuffle(rows)
    return rows


def _generate_quote_responses(rng: Random) -> list[tuple]:
    def make_request(run_start: datetime, index: int) -> date:
        return run_start.date() - timedelta(days=index % 33)

    def make_valid_body() -> str:
        body = quote_body(
            rng.choice([90, 91.5, -1]), rng.choice([1, 0.875]), USDXAA="n/a"
        )
        return rng.choice([body] * 4 + [f"\n {body}\t", "{}", '{"quotes": null}'])

    invalid_bodies = [
        quote_body("90.5"),
        quote_body(eur=None),
        quote_body(True),
        '{"quotes": []}',
    ]
    skipped_only_run = (
        20,
        datetime(2025, 1, 2),
        date(2025, 1, 2),
        200,
        '{"Quotes": {"a": [[1], {}]}}',
    )
    return [
        *_generate_responses(
            rng, range(8), make_request, make_valid_body, invalid_bodies
        ),
        skipped_only_run,
    ]


def _generate_archived_quotes(rng: Random) -> list[tuple]:
    def make_body() -> str | None:
        rub, eur, *other_rates = rng.choices(
            [91.5, 1, 0.25, 0, -1, None, "2", True], k=4
        )
        body = quote_body(rub, eur, **dict(zip(["USDXAA", "USDRUB "], other_rates)))
        duplicate_key_body = (
            '{"quotes": {"USDXAA": {"start_rate": 1, "start_rate": 2}, "USDeur": 3}}'
        )
        return rng.choice([body] * 6 + [duplicate_key_body, None, "{}", body[:-1]])

    days = (date(2024, 9, 25) + timedelta(days=rng.randrange(70)) for _ in range(120))
    return [(1, datetime(2025, 1, 15), day, 200, make_body()) for day in days]


def _generate_forecast_responses(rng: Random) -> list[tuple]:
    def make_valid_body() -> str:
        entries = [
            forecast_entry(
                f"2024-10-0{rng.randint(5, 7)}", rng.randint(0, 9), 3.5, text
            )
            for text in rng.sample([*CONDITIONS, "🌧" * 50], 2)
        ]
        local_time = rng.choice(
            ["2024-10-06 2:15", "2024-10-06 02:15:59", "2024-10-05 5:00"]
        )
        return forecast_body(
            rng.choice(NAMES), local_time, entries=[*entries, "ignored"]
        )

    invalid_bodies = [
        forecast_body(name=404),
        forecast_body(name="x" * 51),
        forecast_body(time="2024-02-30 10:00"),
        forecast_body(temp="n/a"),
        forecast_body(entries=[forecast_entry()]),
        '{"error": {"code": 1}}',
    ]
    return _generate_responses(
        rng,
        range(2, 11, 2),
        lambda *_: rng.choice(NAMES[1:]),
        make_valid_body,
        invalid_bodies,
    )


def _generate_rates(rng: Random) -> list[tuple]:
    codes = ["RUB", "RUB", "EUR", "EUR", "eur", "RUB ", "XAA", "🌧" * 50, "Y" * 51]
    rows = []
    for _ in range(150):
        code = rng.choice(codes)
        rate = rng.choice(
            [1.0, 90.0, 91.5, 92.25] if code in ("RUB", "EUR") else NUMBERS
        )
        rows += [(_random_timestamp(rng), code, rate)] * rng.randint(1, 3)
    for offset in range(45):
        day = datetime(2024, 10, 20) + timedelta(days=offset)
        rows += [(day, code, 40 + 60 * rng.random()) for code in ("RUB", "EUR")]
        rows.append((day, "XPG", 0.1))
    rng.shuffle(rows)
    return rows


def _generate_weather(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        city = NAMES[0] if rng.random() < 1 / 3 else rng.choice(NAMES)
        country = rng.choice(["Farland"] * 9 + [f"Isle of {city}"])
        local_time = _random_timestamp(rng)
        forecast_date = rng.choice(
            [
                local_time.date(),
                local_time.date() + timedelta(days=1),
                DST_TRANSITION_TIME.date(),
            ]
        )
        random_forecast = (
            rng.choice(NUMBERS),
            rng.choice(NUMBERS),
            rng.choice(CONDITIONS),
        )
        forecast = rng.choice([random_forecast, (math.nan, 30.0, "Clear")])
        row = (city, country, local_time, rng.choice(NUMBERS), forecast_date, *forecast)
        rows += [row] * rng.randint(1, 2)
    return rows


def _generate_edits(rng: Random) -> list[tuple]:
    names = [None, "y", "a: b #c", 'it\'s "~*"', "\x85 🌧", *NAMES, *[NAMES[0]] * 8]
    operations = ["add", "add", "remove", "remove", "rename"]
    return [
        (
            rng.choice([1, 1, 1, 2]),
            _random_timestamp(rng),
            rng.choice(operations),
            rng.choice(names),
        )
        for _ in range(600)
    ]


def _generate_exchange_files() -> list[tuple]:
    record = {
        "city": "",
        "localtime": "2024-10-06 02:15",
        "current_temp_c": 3,
        "other": [1],
    }
    invalid_record = {
        "city": 1,
        "localtime": "2024-13-01 00:00",
        "wind_speed_kph": "4",
        "condition": None,
    }
    csv_line = 'NA,"a,""b""\r\nc",2024-10-06 02:15,1e1,2024-10-07,n/a,, back\\ '
    header = "a,b,c,d,e,f,g,h"
    mixed_json = json.dumps([record, 5, None, invalid_record, {}])
    texts_by_source = {
        ("weather", "csv"): [
            header,
            f"\r\n{header}\r\n{csv_line}\r\n\r\n1,2\n{csv_line},9",
        ],
        ("weather", "json"): [mixed_json, json.dumps(record), "[{", "[]"],
        ("rates", "csv"): [
            "date,currency,rate_to_USD\n2024-10-06,001,90\n2024-02-30,EUR ,n/a\n1,2\n",
            'rate_to_USD,note,date\n1.5,"",2024-10-07\n,5" pipe,\n',
        ],
        ("cities", "yaml"): [
            "# x\n- 'No'\n- No\n- 2024-01-01\n- [a]\n- ''\n",
            "[a, 1",
            "a: [b]",
        ],
        ("cities", "json"): [
            '["No", false, 1207, "1207", null, ["a"], ""]',
            '["a"] x',
            "{}",
        ],
    }
    return [
        (f"{dataset}_{index}.{file_format}", dataset, file_format, text)
        for (dataset, file_format), texts in texts_by_source.items()
        for index, text in enumerate([None, "", *texts])
    ]
