"""Run each stream over all available files in a data folder and return its output table.

Each stream stores its table and checkpoint in ``folder``, which defaults to a new work folder.
When called again with the same folder, it resumes and processes only new files.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from tillwind.plans.feeds.payloads import CURRENCY, WEATHER, Feed
from tillwind.plans.mart.star import ORDER_LINE_COLUMNS, Star
from tillwind.sources.catalog import stream_table
from tillwind.sources.workspace import create_work_folder
from tillwind.streaming import feeds, signals
