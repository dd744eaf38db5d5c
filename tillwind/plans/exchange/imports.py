"""Schemas and parsers for files received from external systems.

Each parser takes a DataFrame with one row per file, as returned by ``sources.files.read_folder``,
and returns accepted and rejected records for ``sources.files.store_import``.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, nvl, when

from tillwind.functions.json_values import json_string
from tillwind.functions.text import parse_as
from tillwind.sources import csv_files, json_files, yaml_files
from tillwind.sources.files import HIDDEN, RECORD_COLUMNS

Parser = Callable[[DataFrame], DataFrame]

# Field names and types of weather records, in file order.
WEATHER_FIELDS = {
    "city": "string",
    "country": "string",
    "localtime": "timestamp_ntz",
    "current_temp_c": "double",
    "forecast_date": "date",
    "forecast_temp_c": "double",
    "wind_speed_kph": "double",
    "condition": "string",
}

# Maps each rate file header to its target column name and type.
RATE_FIELDS = {
    "date": ("rate_date", "date"),
    "currency": ("currency", "string"),
    "rate_to_USD": ("rate_usd", "double"),
}


def _accepts_formats(*formats: str) -> Callable[[Parser], Parser]:
    """Restrict a parser to ``formats`` and emit a rejection record naming each other file."""

    def decorator(parser: Parser) -> Parser:
        @wraps(parser)
        def wrapper(files: DataFrame) -> DataFrame:
            is_supported = nvl(col("file_format").isin(*formats), lit(False))
            reason = when(col("file_format") == HIDDEN, "hidden_name").otherwise(
                "wrong_format"
            )
            rejected_files = files.where(~is_supported).select(
                "file_id", "file_name", reason.alias("rejection")
            )
            return parser(files.where(is_supported)).unionByName(
                rejected_files, allowMissingColumns=True
            )

        return wrapper

    return decorator


@_accepts_formats("csv")
def weather_csv(files: DataFrame) -> DataFrame:
    """Parse weather records from CSV files, mapping the eight fields by position."""
    records = csv_files.parse_columns_by_position(
        csv_files.split_records(files), WEATHER_FIELDS
    )
    return records.withColumnRenamed("localtime", "local_time")


@_accepts_formats("csv")
def rates_csv(files: DataFrame) -> DataFrame:
    """Parse rate records from CSV files that have a header but no declared types.

    Types are inferred, except that currency codes remain strings. If a malformed value makes a
    column's inferred type differ from the target schema, the column is converted value by value.
    """
    records = csv_files.split_records(files)
    inferred_types = csv_files.infer_types(records, ["date", "rate_to_USD"])
    source_types = {
        header: inferred_types.get(header, "string") for header in RATE_FIELDS
    }
    columns = []
    for header, (target_name, target_type) in RATE_FIELDS.items():
        value = col(header)
        value = (
            value
            if source_types[header] == target_type
            else parse_as(value.cast("string"), target_type)
        )
        columns.append(value.alias(target_name))
    return csv_files.parse_columns_by_header(records, source_types).select(
        *RECORD_COLUMNS, "suspect", *columns
    )


@_accepts_formats("json")
def weather_json(files: DataFrame) -> DataFrame:
    """Parse weather records from JSON files that each contain one array of objects."""
    records = json_files.split_objects(files, WEATHER_FIELDS)
    return records.withColumnRenamed("localtime", "local_time")


@_accepts_formats("yaml", "json")
def city_lists(files: DataFrame) -> DataFrame:
    """Parse city names from YAML and JSON files with one list each, rejecting non-string items."""
    yaml_items = yaml_files.split_items(files.where("file_format = 'yaml'")).drop(
        "members"
    )
    json_items = json_files.split_items(files.where("file_format = 'json'"))
    return (
        yaml_items.union(json_items.select(*RECORD_COLUMNS, json_string(col("item"))))
        .withColumn(
            "rejection", coalesce("rejection", when(isnull("text"), "not_a_string"))
        )
        .withColumnRenamed("text", "city_name")
    )
