"""DataFrame size estimates for partitioning and broadcast decisions."""

from pyspark.sql import DataFrame, SparkSession

from tillwind.sources.workspace import tabled

# Approximate limit on the rows one task should sort or hold as aggregation groups.
ROWS_PER_TASK = 250_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, or 0 if they fit in one task.

    By default, Spark sizes tasks by compressed bytes and caps their number at the session's shuffle
    partition count, regardless of how much memory the rows use.
    """
    if row_count <= ROWS_PER_TASK:
        return 0
    return max(-(-row_count // ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def may_exceed_task_capacity(rows: DataFrame) -> bool:
    """Return whether the estimated byte size allows more than ``ROWS_PER_TASK`` distinct rows."""
    return estimate_size_bytes(rows) > ROWS_PER_TASK


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's auto-broadcast join threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(rows) <= threshold


def with_accurate_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize a likely overestimated join input, unless it can already be broadcast.

    Estimates ignore filters and aggregations, and adaptive execution corrects them only after both
    sides of a join are shuffled. A materialized table has a known size before the join is planned.
    """
    return rows if fits_broadcast(rows) else tabled(rows)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input too small to give every core a split, before expensive per-row work.

    Larger inputs are not shuffled.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if estimate_size_bytes(rows) >= num_cores * spark._jconf.filesOpenCostInBytes():
        return rows
    return rows.repartition(num_cores)
