"""Read and write JSON files that each contain one top-level array."""

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    posexplode_outer,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tillwind.functions.json_values import (
    ARRAY_START,
    json_number,
    json_string,
    parse_json_document,
    with_json_document,
)
from tillwind.functions.numbers import is_finite
from tillwind.functions.text import parse_as
from tillwind.sources.files import RECORD_COLUMNS, TIME_FORMAT, export_lists

# Each array is read into memory in full, so roll over to a new file at this size.
BYTES_PER_FILE = 32 << 20


def write_json(
    rows: DataFrame, path: str, bytes_per_file: int = BYTES_PER_FILE
) -> None:
    """Export rows as one JSON array of objects per file, overwriting any previous export.

    NaN and infinity are written as null because JSON cannot represent them.
    """
    columns = (
        (
            when(is_finite(name), rows[name]).alias(name)
            if dtype in ("float", "double")
            else name
        )
        for name, dtype in rows.dtypes
    )
    options = {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT}
    objects_df = rows.select(to_json(struct(*columns), options).cast("binary"))
    arrays_df = objects_df.mapInArrow(
        partial(_build_json_arrays, bytes_per_file=bytes_per_file), "value string"
    )
    export_lists(arrays_df, path, "json", lines_per_file=1)


def _build_json_arrays(
    batches: Iterator[pa.RecordBatch], bytes_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's serialized objects into arrays of about ``bytes_per_file`` each."""

    def build_array_batch(objects: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            {"value": pa.array([b"[%b]" % b",\n".join(objects)], pa.string())}
        )

    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer += batch.column(0).to_pylist()
        buffered_bytes += batch.nbytes
        if buffered_bytes >= bytes_per_file:
            yield build_array_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_array_batch(buffer)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read trusted JSON files, such as an export, inferring the schema if none is given."""
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")


def split_items(files_df: DataFrame, item_schema: str = "variant") -> DataFrame:
    """Explode each file's array into one ``item`` per row, rejecting files that are not arrays."""
    items = posexplode_outer(parse_json_document(f"array<{item_schema}>")).alias(
        "item_index", "item"
    )
    return (
        with_json_document(files_df, "file_text", ARRAY_START)
        .withColumn("rejection", when(isnull("document"), "not_a_list"))
        .select("file_id", "file_name", "rejection", items)
        .where("item_index IS NOT NULL OR rejection IS NOT NULL")
        .select(*RECORD_COLUMNS, "item")
    )


def split_objects(files_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse each array element into the declared string, date, timestamp and numeric columns.

    Fields that are missing, have the wrong JSON type or hold an invalid value become null.
    """

    def parse_field(name: str) -> Column:
        value = col("item")[name]
        if types[name] in ("string", "date", "timestamp_ntz"):
            return parse_as(json_string(value), types[name]).alias(name)
        return json_number(value, types[name]).alias(name)

    df = split_items(
        files_df, f"struct<{', '.join(f'`{name}` variant' for name in types)}>"
    )
    rejection = coalesce("rejection", when(isnull("item"), "not_an_object"))
    return df.withColumn("rejection", rejection).select(
        *RECORD_COLUMNS, *map(parse_field, types)
    )
