"""Feed jobs that treat the data folder as read-only and load into table copies in a work folder."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, countDistinct, count_if, lit

from tillwind.functions.times import truncate_to_date
from tillwind.operators import constraints
from tillwind.plans.feeds import catchup, chain, live
from tillwind.plans.feeds.payloads import (
    CURRENCY,
    FEEDS,
    FORECAST_DAYS,
    WEATHER,
    Feed,
    weather_feed,
)
from tillwind.session import run_concurrently
from tillwind.sources import yaml_files
from tillwind.sources.catalog import SCHEMAS, read_table
from tillwind.sources.database import session_database
from tillwind.sources.tables import COPIED_LOAD, AppendTable
from tillwind.sources.workspace import checkpointed, tabled, create_work_folder

FIRST_RUN_DAY = date(2025, 1, 1)
LAST_RUN_DAY = date(2025, 1, 14)


def _summarize_daily_growth(feed: Feed, table: AppendTable, day: str) -> DataFrame:
    """Count total rows, rows added since the table was copied, and distinct IDs per ``day``."""
    copied_rows = table.read_load(COPIED_LOAD).withColumn("added", lit(False))
    added_rows = table.read(without=COPIED_LOAD).withColumn("added", lit(True))
    return (
        copied_rows.union(added_rows)
        .groupBy(truncate_to_date(day).alias("data_date"))
        .agg(
            count("*").alias("row_count"),
            count_if("added").alias("added_rows"),
            countDistinct("id").alias("distinct_ids"),
        )
        .select(lit(feed.target).alias("table_name"), "*")
    )
