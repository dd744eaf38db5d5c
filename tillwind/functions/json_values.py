"""Strict JSON parsing using Spark's variant type.

``from_json`` coerces numbers in string fields, and an invalid value in an unused field can affect
sibling fields. These helpers instead parse a document against a schema with variant leaves, which
preserve each value's JSON type so that every required field can be validated independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

OBJECT_START = "{"
ARRAY_START = "["


def with_json_document(df: DataFrame, json_col: str, start_token: str) -> DataFrame:
    """Add a ``document`` column, null unless ``json_col`` is one valid JSON object or array.

    ``start_token`` selects the required root type: ``OBJECT_START`` or ``ARRAY_START``.
    """
    # JSON allows duplicate keys, with the last value taking precedence. Spark only supports this
    # through a session setting.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    # Spark's parser stops after the first value and ignores trailing content. Parse
    # "[text, sentinel]" and check that the sentinel is second to verify the text is a single value.
    sentinel = xxhash64(json_col)
    wrapped = concat(lit("["), json_col, lit(","), sentinel.cast("string"), lit("]"))
    has_expected_root = expr(rf"trim(LEADING ' \t\r\n' FROM `{json_col}`)").startswith(
        start_token
    )
    is_single_value = try_variant_get("document", "$[1]", "bigint") == sentinel
    parsed_df = df.withColumn(
        "document", when(has_expected_root, try_parse_json(wrapped))
    )
    return parsed_df.withColumn("document", when(is_single_value, col("document")))


def parse_json_document(schema: str, field: str | None = None) -> Column:
    """Parse ``document``, or one of its fields, using the given schema.

    Keys are case-sensitive. Missing or mismatched fields become null without affecting the others.
    """
    return try_variant_get("document", f"$[0].{field}" if field else "$[0]", schema)


def json_string(value: Column) -> Column:
    """Cast a variant to a string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column, data_type: str = "double") -> Column:
    """Cast a JSON number variant to ``data_type``; return null otherwise, even for ``"1.5"``."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(data_type)
    )
