"""CSV I/O: lossless exports, sorted exports and a validating parser for external files.

Fields are comma-separated. Quoted fields may contain commas, line breaks and doubled quotes.
Backslash is not an escape character.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bool_and,
    col,
    concat,
    explode,
    expr,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    spark_partition_id,
    split,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwind.functions.text import TYPE_PATTERNS, parse_as
from tillwind.operators.ordering import SLICE_COLUMN, number_sliced_rows
from tillwind.operators.sizing import get_shuffle_partitions
from tillwind.sources.files import RECORD_COLUMNS, TIME_FORMAT, export_writer

# Multiline CSV files are not splittable, so cap their size to bound the work per read task.
ROWS_PER_FILE = 2_000_000
# Spark pads partition numbers in file names to five digits, so more partitions would missort.
_MAX_SORTED_PARTITIONS = 100_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Possessive quantifiers keep matching linear in the length of a file.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_TRUNCATED_RECORD = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows as CSV files with a header, overwriting any existing export.

    Nulls are written as empty fields and empty strings as ``""`` to keep them distinguishable.
    """
    export_writer(rows, path).options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat=TIME_FORMAT,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_csv``, failing on any record that does not match the schema."""
    # Spark reads "" as null by default, so set nullValue to a sentinel that is not in the data.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def write_sorted_csv(rows: DataFrame, path: str, sort_columns: Sequence[str]) -> None:
    """Write rows globally sorted by ``sort_columns`` (ascending, nulls last) in file name order."""
    missing_columns = [name for name in sort_columns if name not in rows.columns]
    if missing_columns or not sort_columns:
        raise ValueError(
            f"cannot sort by {missing_columns}: the columns are {rows.columns}"
        )
    order_by = [rows[name].asc_nulls_last() for name in sort_columns]
    # Salt the sort key so that rows with a skewed value can be spread across several files.
    salted = rows.withColumn("_tie", xxhash64(*rows.columns, spark_partition_id()))
    partition_args = (
        [_MAX_SORTED_PARTITIONS]
        if get_shuffle_partitions(rows) > _MAX_SORTED_PARTITIONS
        else []
    )
    partitioned = salted.repartitionByRange(*partition_args, *order_by, "_tie").drop(
        "_tie"
    )
    write_csv(partitioned.sortWithinPartitions(*order_by), path)


def read_sorted_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a sorted export and add ``sort_position``, the one-based row number across all files."""
    rows = read_csv(spark, path, schema)
    numbered = number_sliced_rows(
        rows.withColumn(SLICE_COLUMN, col("_metadata.file_name"))
    )
    return numbered.select(col("position").alias("sort_position"), *rows.columns)


def split_records(files: DataFrame) -> DataFrame:
    """Split whole files into records with their ``fields`` and their file's ``header``.

    Lines end in LF or CRLF, and blank lines are skipped. A record is rejected if its field count
    differs from the header's, and flagged as ``suspect`` if it has an unterminated quoted field.
    """
    text = expr("trim(LEADING '\N{BYTE ORDER MARK}' FROM file_text)")
    quote_aware_split = when(text.contains('"'), regexp_extract_all(text, lit(_RECORD)))
    lines = array_remove(quote_aware_split.otherwise(split(text, r"\r?\n")), "")
    record = col("record")
    is_truncated = record.contains('"') & record.rlike(_TRUNCATED_RECORD)
    return (
        files.select("file_id", "file_name", lines.alias("lines"))
        .withColumn("header", _fields(get("lines", 0)))
        .selectExpr(
            "file_id",
            "file_name",
            "header",
            "posexplode(slice(lines, 2, size(lines))) AS (item_index, record)",
        )
        .withColumn("fields", _fields(record))
        .withColumn("rejection", when(size("fields") != size("header"), "field_count"))
        .select(*RECORD_COLUMNS, is_truncated.alias("suspect"), "header", "fields")
    )


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted_text = regexp_extract(field, f'"({_QUOTED_TEXT})', 1)
        trailing_text = substr(field, length(quoted_text) + 3)
        text = concat(regexp_replace(quoted_text, '""', '"'), trailing_text)
        return when(field.startswith('"'), text).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def _parse_field(index: Column | int, data_type: str) -> Column:
    return parse_as(nullif(get("fields", index), lit("")), data_type)


def parse_columns_by_position(
    records: DataFrame, types: Mapping[str, str]
) -> DataFrame:
    """Parse fields into the declared columns by position, ignoring the header.

    Empty or unparseable fields become null.
    """
    rejection = when(size("fields") != len(types), "field_count")
    columns = (
        _parse_field(index, types[name]).alias(name) for index, name in enumerate(types)
    )
    return records.withColumn("rejection", rejection).select(
        *RECORD_COLUMNS, "suspect", *columns
    )


def parse_columns_by_header(
    records: DataFrame, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse fields using each file's header, inferring the schema if ``types`` is omitted.

    Missing, empty or unparseable fields become null.
    """
    types = infer_types(records) if types is None else types
    columns = (
        _parse_field(_header_index(name), data_type).alias(name)
        for name, data_type in types.items()
    )
    return records.select(*RECORD_COLUMNS, "suspect", *columns)


def _header_index(name: str) -> Column:
    return (array_position("header", name) - 1).cast("int")


def infer_types(
    records: DataFrame, column_names: Sequence[str] | None = None
) -> dict[str, str]:
    """Infer the narrowest type for each column that fits all of its non-empty values.

    If ``column_names`` is given, only those columns are inspected.
    """
    if column_names is None:
        field_indices = sequence(lit(0), size("header") - 1)
    else:
        field_indices = array(*map(_header_index, column_names))
    cells = (
        records.where("rejection IS NULL")
        .withColumn("place", explode(field_indices))
        .where("place >= 0")
        .withColumn("text", get("fields", "place"))
    )
    text = col("text")
    type_checks = (
        bool_and(when(text != "", parse_as(text, data_type).isNotNull())).alias(
            data_type
        )
        for data_type in TYPE_PATTERNS
    )
    column_profiles = (
        cells.groupBy(get("header", "place").alias("name"))
        .agg(F.min("place").alias("first_place"), *type_checks)
        .orderBy("first_place", "name")
        .collect()
    )
    return {
        profile.name: next(
            (data_type for data_type in TYPE_PATTERNS if profile[data_type]), "string"
        )
        for profile in column_profiles
    }
