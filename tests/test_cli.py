"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from tests.support import land
from tillwind import cli
from tillwind.sources.database import DatabaseTable, session_database


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_gate_reports_result_via_exit_code(tmp_path):
    command = ["gate", f"parquet.`{tmp_path}/currency_data.parquet`"]
    for day, expected_exit_code in ((1, cli.EXIT_GATE_CLOSED), (2, 0)):
        rates = [
            (day, datetime(2024, 10, day), code, float(day)) for code in ("RUB", "EUR")
        ]
        land(tmp_path, "currency_data", rates)
        assert cli.main(command) == expected_exit_code


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "refresh-days {data} {out} 2024-10-02 --through 2024-10-03",
            "buy_date=2024-10-03",
        ),
        (
            "refresh-late {data} {out} --loaded-before 2024-10-04T05:00",
            "buy_date=2024-10-02",
        ),
        ("catch-up {data} {out}", "weather_data"),
        ("stream stream_orders_dedup {data} {out}", "table"),
        ("smoke-load {out}", ""),
        ("query windy_spells {data} --output {out}", ""),
    ],
)
def test_commands_write_output_tables(spark, tmp_path, odd_dir, command, written):
    assert cli.main(command.format(data=odd_dir, out=tmp_path / "out").split()) == 0
    assert spark.read.parquet(str(tmp_path / "out" / written)).count() > 0


def test_smoke_load_and_gate_support_database_flag(spark, monkeypatch):
    with session_database(spark) as database:
        monkeypatch.setattr(cli, "configured_database", lambda _: database)
        assert cli.main(["smoke-load", "constants", "--database"]) == 0
        assert database.read("SELECT * FROM constants").count() == 2
        DatabaseTable(database, "rates", "currency_data").create_if_absent()
        assert cli.main(["gate", "rates", "--database"]) == cli.EXIT_GATE_CLOSED


def test_live_ingest_requires_endpoint_config(tmp_path):
    with pytest.raises(ValueError, match="spark.tillwind"):
        cli.main(["live-ingest", str(tmp_path)])
