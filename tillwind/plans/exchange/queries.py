"""Import and export jobs for a data folder. The export ``target`` defaults to a work folder."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwind.operators.sizing import repartition_if_small
from tillwind.plans.exchange import imports
from tillwind.plans.exchange.imports import Parser
from tillwind.sources import csv_files, json_files, yaml_files
from tillwind.sources.catalog import read_table
from tillwind.sources.database import session_database
from tillwind.sources.files import RECORD_COLUMNS, store_import
from tillwind.sources.workspace import checkpointed, create_work_folder

log = logging.getLogger(__name__)

# SQL predicate that selects each parser's input files.
_FILE_FILTER_BY_PARSER: dict[Parser, str] = {
    imports.weather_csv: "dataset = 'weather' AND file_format = 'csv'",
    imports.weather_json: "dataset = 'weather' AND file_format = 'json'",
    imports.rates_csv: "dataset = 'rates' AND file_format = 'csv'",
    imports.city_lists: "dataset = 'cities'",
}


def _parse_files(spark: SparkSession, data_dir: str, parser: Parser) -> DataFrame:
    return parser(
        repartition_if_small(
            read_table(spark, data_dir, "exchange_files").where(
                _FILE_FILTER_BY_PARSER[parser]
            )
        )
    )


def _import_files(spark: SparkSession, data_dir: str, parser: Parser) -> DataFrame:
    path = f"{create_work_folder(spark)}/{parser.__name__}"
    import_result = store_import(_parse_files(spark, data_dir, parser), path)
    log.info("rejected files and records are listed in %s/verdict=rejected", path)
    return import_result.rows


def weather_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the inbound weather CSV files into one typed table."""
    return _import_files(spark, data_dir, imports.weather_csv).drop("item_index")


def rates_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the inbound rate CSV files into one typed table."""
    return _import_files(spark, data_dir, imports.rates_csv).drop("item_index")


def weather_json_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the inbound weather JSON files into one typed table."""
    return _import_files(spark, data_dir, imports.weather_json)


def city_lists_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the inbound YAML and JSON city lists into one table."""
    return _import_files(spark, data_dir, imports.city_lists)


def exchange_file_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected file, record and list item with its reason, to report to the sender."""
    parsed_dfs = (
        _parse_files(spark, data_dir, parser).select(*RECORD_COLUMNS)
        for parser in _FILE_FILTER_BY_PARSER
    )
    return reduce(DataFrame.union, parsed_dfs).where("rejection IS NOT NULL")


def weather_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the weather table as CSV files and read the output back."""
    weather = read_table(spark, data_dir, "weather_data")
    target = target or create_work_folder(spark)
    csv_files.write_csv(repartition_if_small(weather), target)
    return csv_files.read_csv(spark, target, weather.schema)


def weather_json_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the weather table as JSON arrays and read the output back."""
    weather = read_table(spark, data_dir, "weather_data")
    target = target or create_work_folder(spark)
    json_files.write_json(repartition_if_small(weather), target)
    return json_files.read_json(spark, target, weather.schema)


def orders_sorted_export(
    spark: SparkSession,
    data_dir: str,
    sort_col: str = "costs",
    target: str | None = None,
) -> DataFrame:
    """Export all orders as CSV sorted by ``sort_col`` and read them back with row positions."""
    orders = read_table(spark, data_dir, "f_orders")
    target = target or create_work_folder(spark)
    csv_files.write_sorted_csv(orders, target, [sort_col])
    return csv_files.read_sorted_csv(spark, target, orders.schema)
