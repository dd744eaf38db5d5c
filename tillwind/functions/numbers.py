"""Exact monetary totals, and floating-point comparisons that handle NaN and rounding error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

MONEY_TOTAL_TYPE = "decimal(28,2)"
RELATIVE_TOLERANCE = 1e-9


def money_or_zero(total: Column) -> Column:
    """Cast a monetary total to decimal, replacing null with 0."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL_TYPE)


def is_finite(col_name: str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return (col(col_name) > -math.inf) & (col(col_name) < math.inf)


def exceeds_with_tolerance(value_col: str, mean_col: str) -> Column:
    """Check whether ``value_col`` exceeds ``mean_col`` by more than the relative tolerance.

    Ten copies of 0.1 average to just under 0.1, so a plain ``>`` would flag a constant series as
    increasing. A NaN mean is never exceeded.
    """
    return col(value_col) > col(mean_col) + RELATIVE_TOLERANCE * F.abs(mean_col)
