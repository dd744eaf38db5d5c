"""The warehouse's input tables and their declared schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwind.sources.folders import Folder

# Maximum length, in code points, of string columns in the stored rate and weather tables.
MAX_TEXT_LENGTH = 50

SCHEMAS = {
    "f_orders": (
        "buy_time timestamp_ntz, city_id bigint, product_id bigint, customer_id bigint,"
        " amount bigint, costs decimal(18,2), loaded_at timestamp_ntz"
    ),
    "d_cities": "id bigint, city_name string",
    "d_products": "id bigint, product_name string",
    "d_customers": "id bigint, customer_name string, bank_account string, city_id bigint",
    "currency_responses": (
        "response_id bigint, run_id bigint, fetched_at timestamp_ntz, request_date date,"
        " status int, body string"
    ),
    "currency_archive_responses": (
        "response_id bigint, run_id bigint, fetched_at timestamp_ntz, request_date date,"
        " status int, body string"
    ),
    "weather_responses": (
        "response_id bigint, run_id bigint, fetched_at timestamp_ntz, request_city string,"
        " status int, body string"
    ),
    "currency_data": "id bigint, currency_date timestamp_ntz, currency string, rate_usd double",
    "weather_data": (
        "id bigint, city string, country string, local_time timestamp_ntz, current_temp_c double,"
        " forecast_date date, forecast_temp_c double, wind_speed_kph double, condition string"
    ),
    "currency2": "id bigint, currency string, value double, currate_date timestamp_ntz",
    "city_list_edits": (
        "edit_id bigint, list_id bigint, edited_at timestamp_ntz, edit_kind string,"
        " city_name string"
    ),
    "exchange_files": (
        "file_id bigint, file_name string, dataset string, file_format string, file_text string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a streaming file source using its declared schema."""
    path = table_path(data_dir, name)
    if Folder(spark, path).is_file():
        # Streaming file sources require a directory or glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def bounded_text_types(df: DataFrame) -> str:
    """Return VARCHAR definitions for the string columns, sized to fit ``MAX_TEXT_LENGTH``.

    The limit is doubled because some databases count a code point as up to two characters.
    """
    string_columns = (name for name, data_type in df.dtypes if data_type == "string")
    return ", ".join(
        f"{name} varchar({2 * MAX_TEXT_LENGTH})" for name in string_columns
    )
