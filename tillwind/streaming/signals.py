"""Stateful streams that maintain the currency gate and the current weather for each location."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from tillwind.operators.latest import latest_per_key
from tillwind.plans.rates import gate
from tillwind.plans.weather.readings import LOCATION_KEYS
from tillwind.sources.tables import AppendTable, PartitionedTable
from tillwind.streaming.runner import FoldedTable, Runner, batch_name

LOCATION_BUCKETS = 8


def gate_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table that stores the gate result for each batch."""
    schema = (
        "last_rub double, last_eur double, avg_rub double, avg_eur double, flag int"
    )
    return AppendTable(spark, path, schema)


def _gate_state_table(flags_table: AppendTable) -> AppendTable:
    schema = "currency_date timestamp_ntz, currency string, rate_usd double, total double, copies bigint"
    return AppendTable(flags_table.spark, f"{flags_table.path}/_evidence", schema)


def start_gate_stream(
    rates: DataFrame, flags_table: AppendTable, runner: Runner
) -> StreamingQuery:
    """After each batch, evaluate the gate over all rates seen so far and append the result.

    Rate history is carried between batches as aggregated state, which never exceeds four rows.
    """
    state_table = _gate_state_table(flags_table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = gate.evidence(batch_df)
        if batch_id > 0:
            previous_state_df = state_table.read_load(batch_name(batch_id - 1))
            state_df = gate.merge_evidence(state_df.unionByName(previous_state_df))
        state_df = state_table.append(state_df, batch_name(batch_id))
        flags_table.append(gate.decide(state_df), batch_name(batch_id))

    return runner.start(rates.select(*gate.QUOTE), write_batch, flags_table)


def get_current_gate(flags_table: AppendTable) -> DataFrame:
    """Return the latest gate result, or a closed gate if no batch has run yet."""
    if latest_load := flags_table.last_load():
        return flags_table.read_load(latest_load)
    return gate.decide(_gate_state_table(flags_table).read())


def current_weather_table(spark: SparkSession, path: str) -> FoldedTable:
    """Return the table that stores the latest reading for each location."""
    schema = (
        "city string, country string, local_time timestamp_ntz, current_temp_c double,"
        " rows_seen bigint, bucket int"
    )
    get_latest_state = partial(latest_per_key, keys=LOCATION_KEYS, order=["rows_seen"])
    return FoldedTable(
        PartitionedTable(spark, path, schema, "bucket"), get_latest_state
    )


def start_current_weather_stream(
    weather: DataFrame, target: FoldedTable, runner: Runner
) -> StreamingQuery:
    """Upsert the latest reading per location; a late-arriving older reading never overwrites it.

    The stream keeps one state row per location, and each batch emits only the locations it updated.
    """
    latest_reading = F.max(struct("local_time", "id", "current_temp_c")).alias("newest")
    latest_df = (
        weather.groupBy(*LOCATION_KEYS)
        .agg(latest_reading, count("*").alias("rows_seen"))
        .select(
            *LOCATION_KEYS, "newest.local_time", "newest.current_temp_c", "rows_seen"
        )
        .withColumn("bucket", pmod(F.hash(*LOCATION_KEYS), lit(LOCATION_BUCKETS)))
    )
    return runner.start(latest_df, target.add, target.base, output_mode="update")
