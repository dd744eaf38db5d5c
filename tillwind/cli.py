"""Command-line interface for running jobs from a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillwind.plans.exchange import databases, imports
from tillwind.plans.exchange import queries as exchange_queries
from tillwind.plans.feeds import catchup, city_lists, ingest, live
from tillwind.plans.feeds import queries as feed_queries
from tillwind.plans.feeds.payloads import FEEDS
from tillwind.plans.mart import queries as mart_queries
from tillwind.plans.mart import refresh
from tillwind.plans.mart.star import Star
from tillwind.plans.rates import gate, upkeep
from tillwind.plans.rates import queries as rate_queries
from tillwind.plans.sales import queries as sales_queries
from tillwind.plans.weather import queries as weather_queries
from tillwind.session import build_session
from tillwind.sources.catalog import SCHEMAS, read_table
from tillwind.sources.database import DatabaseTable, configured_database
from tillwind.sources.files import read_folder
from tillwind.sources.tables import AppendTable
from tillwind.streaming import queries as stream_queries

# Exit codes 1 (unhandled exception) and 2 (invalid arguments) are already used by Python.
EXIT_GATE_CLOSED = 3

_QUERY_MODULES = (
    mart_queries,
    feed_queries,
    rate_queries,
    weather_queries,
    sales_queries,
    exchange_queries,
    stream_queries,
)


def get_queries_by_name(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Map names to the ``(spark, data_dir)`` entry points in ``modules`` (default: all)."""
    return {
        name: function
        for module in modules or _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _refresh_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the mart partitions for a single day or a date range."""
    star = Star.read(spark, args.data_dir)
    mart = refresh.mart_table(spark, args.mart)
    refresh.backfill(star, args.day, args.through or args.day, mart)


def _refresh_late(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the daily mart partitions with new orders since this command last ran."""
    star = Star.read(spark, args.data_dir)
    mart = refresh.mart_table(spark, args.mart)
    refresh.refresh_late(star, mart, args.loaded_before)


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the pending runs of both feeds into the tables in a warehouse folder."""
    loads = [
        (
            ingest.Delivery(feed, read_table(spark, args.data_dir, feed.source)),
            AppendTable(spark, f"{args.warehouse}/{feed.target}", SCHEMAS[feed.target]),
        )
        for feed in FEEDS
    ]
    log_df = catchup.load_pending_responses(
        loads, catchup.load_log_table(spark, f"{args.warehouse}/load_log")
    )
    log_df.groupBy("feed", "outcome").count().orderBy("feed", "outcome").show()


def _live_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Call the configured APIs and load their responses into the configured database."""
    if not (endpoints := live.get_configured_endpoints(spark)):
        raise ValueError("set spark.tillwind.<currency|weather|database>.url")
    *services, database = endpoints
    cities_df = _load_cities(spark, args)
    live.ingest_to_database(
        cities_df, *services, args.landing, database, args.as_of
    ).show()


def _load_cities(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load cities and apply ``--add`` and ``--remove``. Raise ValueError for an unreadable list."""
    cities_df = city_lists.city_list(spark)
    if args.cities:
        items_df = imports.city_lists(
            read_folder(spark, args.cities, args.cities_format)
        )
        if invalid_file := items_df.where("item_index IS NULL").first():
            raise ValueError(
                f"{invalid_file.file_name} is no city list: {invalid_file.rejection}"
            )
        cities_df = items_df.where("rejection IS NULL").select("city_name")
    cities_df = city_lists.add_cities(cities_df, city_lists.city_list(spark, args.add))
    return city_lists.remove_cities(cities_df, city_lists.city_list(spark, args.remove))


def _get_database_table(
    spark: SparkSession, name: str, template_table: str
) -> DatabaseTable:
    if not (database := configured_database(spark)):
        raise ValueError("set spark.tillwind.database.url")
    return DatabaseTable(database, name, template_table)


def _smoke_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the two constant rates to a table with the current timestamp."""
    if args.database:
        upkeep.load_constant_rates(_get_database_table(spark, args.table, "currency2"))
    else:
        upkeep.load_constant_rates(AppendTable(spark, args.table, SCHEMAS["currency2"]))


def _gate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Exit with code 0 if the currency gate is open, or 3 if it is closed."""
    if args.database:
        is_open = gate.opens_for(
            _get_database_table(spark, args.table_name, "currency_data").read()
        )
    else:
        is_open = gate.is_open(spark, args.table_name)
    print("open" if is_open else "shut")
    return 0 if is_open else EXIT_GATE_CLOSED


def _offload_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally copy new rows from the configured database's weather table to files."""
    databases.offload(_get_database_table(spark, args.table, "weather_data"), args.copy)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming query in a folder, process all available files, and exit."""
    get_queries_by_name(stream_queries)[args.name](spark, args.data_dir, args.folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query by name and show its first rows or write the result to a new Parquet table."""
    result_df = get_queries_by_name()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwind", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    days_parser = add_command("refresh-days", _refresh_days, "data_dir", "mart")
    days_parser.add_argument("day", type=date.fromisoformat)
    days_parser.add_argument(
        "--through", type=date.fromisoformat, help="the last day of a backfill"
    )
    late_parser = add_command("refresh-late", _refresh_late, "data_dir", "mart")
    late_parser.add_argument(
        "--loaded-before", type=datetime.fromisoformat, help="leave later orders"
    )
    add_command("catch-up", _catch_up, "data_dir", "warehouse")
    ingest_parser = add_command("live-ingest", _live_ingest, "landing")
    ingest_parser.add_argument("--cities", help="a folder of YAML or JSON city lists")
    ingest_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the last day to quote"
    )
    ingest_parser.add_argument(
        "--cities-format", choices=["yaml", "json"], help="whatever the extension"
    )
    ingest_parser.add_argument(
        "--add", action="append", default=[], help="a further city"
    )
    ingest_parser.add_argument(
        "--remove", action="append", default=[], help="one listing of a city less"
    )
    for job_parser in add_command("smoke-load", _smoke_load, "table"), add_command(
        "gate", _gate, "table_name"
    ):
        job_parser.add_argument(
            "--database", action="store_true", help="the table is in the database"
        )
    add_command("offload-weather", _offload_weather, "table", "copy")
    stream_parser = add_command("stream", _stream)
    stream_names = sorted(get_queries_by_name(stream_queries))
    stream_parser.add_argument(
        "name", choices=stream_names, metavar="name", help="%(choices)s"
    )
    stream_parser.add_argument("data_dir")
    stream_parser.add_argument("folder")
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(get_queries_by_name()),
        metavar="name",
        help="%(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwind").setLevel(logging.INFO)
    return args.job(build_session(), args) or 0
