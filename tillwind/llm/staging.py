"""Helpers for materializing intermediate tables and preserving passthrough columns in long jobs."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tillwind.sources.workspace import tabled

log = logging.getLogger(__name__)

# Limit executor off-heap memory usage when rows contain long texts.
_BUFFER_SETTINGS = {
    # Both the JVM and Python hold several copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Every thread of a vectored read keeps a native buffer the size of a whole column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}

_STEP_SETTINGS = {
    **_BUFFER_SETTINGS,
    # Delete shuffle files once the result exists, so a job only needs disk for its largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Steps that assign row ids or batch rows can be nondeterministic when a lost task is retried.
    # On a checksum mismatch, Spark reruns the whole stage instead of mixing both attempts.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_MAX_STEP_ATTEMPTS = 5
# Spark aborts with this message if it would have to rerun a stage with partly delivered results.
_INDETERMINATE_STAGE_ERROR = "stage with indeterminate output"


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def use_small_buffers(spark: SparkSession) -> None:
    """Set session-wide buffer defaults for scanning long texts, preserving existing settings."""
    _set_conf_defaults(spark, _BUFFER_SETTINGS)


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply config defaults for a step that writes or collects its result."""
    added_keys = _set_conf_defaults(spark, _STEP_SETTINGS)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and clean up its shuffle files."""
    return _run_step(df, tabled)


def collect_rows(df: DataFrame) -> list[Row]:
    """Collect a DataFrame of bounded size to the driver as a separate step."""
    return _run_step(df, lambda df: df.select("*").collect())


def _run_step[Result](df: DataFrame, action: Callable[[DataFrame], Result]) -> Result:
    """Run ``action`` on ``df``, retrying if executor loss causes an indeterminate stage error."""
    with step_settings(df.sparkSession):
        for _ in range(_MAX_STEP_ATTEMPTS - 1):
            try:
                return action(df)
            except (Py4JJavaError, PySparkException) as error:
                if _INDETERMINATE_STAGE_ERROR not in str(error):
                    raise
                log.warning(
                    "lost shuffle files came out differently; starting the step over"
                )
        return action(df)


def merge_struct_fields(
    struct_col: str, fields: Sequence[str], new_cols: Mapping[str, Column]
) -> list[Column]:
    """Return a struct's ``fields`` followed by ``new_cols``, which replace same-named fields.

    Passthrough columns are nested in one struct to avoid name collisions with a job's own columns.
    """
    retained_cols = (
        col(struct_col)[name].alias(name)
        for name in fields
        if name.lower() not in new_cols
    )
    return [*retained_cols, *(column.alias(name) for name, column in new_cols.items())]
