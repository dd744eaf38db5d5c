"""Mart jobs and checks over a data folder. Without a ``target``, jobs write to a work folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.times import date_range
from tillwind.plans.mart import audits
from tillwind.plans.mart.star import Star, enrich, build_monthly_rollup
from tillwind.sources.catalog import read_table
from tillwind.sources.database import session_database, generate_table_prefix
from tillwind.sources.tables import PartitionedTable
from tillwind.sources.workspace import checkpointed, create_work_folder

FIRST_MART_DAY = date(2024, 10, 2)


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line enriched with its dimension attributes."""
    return enrich(Star.read(spark, data_dir))


def orders_mart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the mart by month, city and product, with subtotals and a grand total."""
    return build_monthly_rollup(Star.read(spark, data_dir))


def orders_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily mart and fact totals to detect sums inflated by duplicate dimension keys."""
    return audits.reconcile_daily_totals(Star.read(spark, data_dir))


def orders_missed_by_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the late-arriving orders missed by each daily mart run."""
    return audits.count_late_orders(read_table(spark, data_dir, "f_orders"))


def orders_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate order lines add to each day's mart totals."""
    return audits.summarize_duplicate_orders(read_table(spark, data_dir, "f_orders"))


def orders_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no dimension match, which produce null attributes in the mart."""
    return audits.find_orphan_keys(Star.read(spark, data_dir))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate dimension keys and the number of orders that reference each one."""
    return audits.find_duplicate_keys(Star.read(spark, data_dir))
