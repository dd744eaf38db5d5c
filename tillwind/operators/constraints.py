"""Constraint checks for the stored tables, since Parquet does not enforce constraints.

Columns must be non-null, strings within the length limit, doubles finite, and ids unique.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    isnan,
    isnull,
    length,
    lit,
    when,
)

from tillwind.functions.numbers import is_finite
from tillwind.operators.sizing import with_accurate_size_stats
from tillwind.operators.skew import join_lookup
from tillwind.sources.catalog import MAX_TEXT_LENGTH


def _any_column_matches(
    df: DataFrame, predicate: Callable[[str], Column], type_prefix: str = ""
) -> Column:
    columns = (
        name for name, data_type in df.dtypes if data_type.startswith(type_prefix)
    )
    return reduce(operator.or_, map(predicate, columns), lit(False))


def is_too_long(text: Column | str) -> Column:
    """Return whether ``text`` exceeds the length limit of the stored tables."""
    return length(text) > MAX_TEXT_LENGTH


def with_violation(df: DataFrame) -> DataFrame:
    """Add ``violation``: the first constraint that the row violates, or null if it is valid."""
    duplicate_ids = (
        df.groupBy("id").agg(count("*").alias("_copies")).where("_copies > 1")
    )
    violation = (
        when(_any_column_matches(df, isnull), "null_value")
        .when(
            _any_column_matches(df, lambda name: ~is_finite(name), "double"),
            "not_finite",
        )
        .when(_any_column_matches(df, is_too_long, "string"), "too_long")
        .when(col("_copies").isNotNull(), "repeated_id")
    )
    joined_df = join_lookup(df, with_accurate_size_stats(duplicate_ids), ["id"])
    return joined_df.select(*df.columns, violation.alias("violation"))


def find_violations(df: DataFrame) -> DataFrame:
    """Return the ``id`` and ``violation`` of each row that violates a constraint."""
    return with_violation(df).where("violation IS NOT NULL").select("id", "violation")


def audit_constraints(df: DataFrame) -> DataFrame:
    """Return one row counting violations per constraint and duplicate rows (ignoring ``id``)."""
    content_cols = [name for name in df.columns if name != "id"]
    count_exprs = {
        "row_count": count("*"),
        "null_rows": count_if(_any_column_matches(df, isnull)),
        "nan_rows": count_if(_any_column_matches(df, isnan, "double")),
        "long_text_rows": count_if(_any_column_matches(df, is_too_long, "string")),
    }
    content_metrics = (
        df.groupBy(*content_cols)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .agg(
            count("*").alias("contents"),
            *(F.sum(name).alias(name) for name in count_exprs)
        )
    )
    id_metrics = df.agg(countDistinct("id").alias("ids"))
    metrics = content_metrics.unionByName(id_metrics, allowMissingColumns=True)
    totals = metrics.agg(
        *(coalesce(F.max(c), lit(0)).alias(c) for c in metrics.columns)
    )
    return totals.selectExpr(
        *count_exprs,
        "row_count - ids AS repeated_ids",
        "row_count - contents AS reloaded_rows"
    )
