"""Refetch quotes for the days on which a currency has no valid rate."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    isnull,
    lit,
    nvl,
    sequence,
    sort_array,
    transform,
    try_element_at,
    try_variant_get,
    url_encode,
    when,
)

from tillwind.functions.json_values import (
    OBJECT_START,
    json_number,
    parse_json_document,
    with_json_document,
)
from tillwind.functions.numbers import is_finite
from tillwind.functions.times import start_of_day
from tillwind.plans.feeds import fetch
from tillwind.plans.feeds.payloads import BASE_CURRENCY, CURRENCY
from tillwind.plans.rates.series import find_missing_ranges
from tillwind.plans.rates.upkeep import merge_quotes
from tillwind.sources.services import Service
from tillwind.sources.tables import AppendTable, PartitionedTable
from tillwind.sources.workspace import checkpointed, tabled

log = logging.getLogger(__name__)


def refetch_missing_rates(
    rates: DataFrame,
    service: Service,
    target: PartitionedTable,
    output_dir: str,
    run_id: int,
) -> DataFrame:
    """Refetch missing rates, upsert them into ``target`` and return the unresolved gaps.

    Each date with gaps is requested once, for its missing currencies. ``output_dir`` stores the
    raw responses and the unresolved gaps with their ``reason``. Rerunning a ``run_id`` is
    idempotent: its stored responses are merged again without changing any rate.
    """
    spark = rates.sparkSession
    load_id = f"run-{run_id}"
    requests = tabled(build_gap_requests(rates).withColumn("run_id", lit(run_id)))
    landing_table = fetch.response_table(spark, f"{output_dir}/answers", CURRENCY)
    responses = fetch.land(requests, service, landing_table, load_id)
    gaps = checkpointed(
        _validate_gap_responses(responses.join(requests.drop("run_id"), "request_date"))
    )
    merge_quotes(gaps.where("reason IS NULL"), target)

    schema = "currency_date timestamp_ntz, currency string, reason string"
    report_table = AppendTable(spark, f"{output_dir}/open_gaps", schema)
    log.info("the gaps that stay open are listed in %s", report_table.path)
    return report_table.append(gaps.where("reason IS NOT NULL"), load_id)


def build_gap_requests(rates: DataFrame) -> DataFrame:
    """Build one request per date with gaps, with its missing currencies and query string."""
    missing_dates = explode(sequence("first_missing", "last_missing")).alias(
        "request_date"
    )
    codes = array_join(transform("currencies", lambda code: url_encode(code)), ",")
    date_str = col("request_date").cast("string")
    query_template = f"currencies={BASE_CURRENCY},%s&start_date=%s&end_date=%s"
    return (
        find_missing_ranges(rates)
        .select("currency", missing_dates)
        .groupBy("request_date")
        .agg(sort_array(collect_list("currency")).alias("currencies"))
        .withColumn(
            "query_string", format_string(query_template, codes, date_str, date_str)
        )
    )


def _validate_gap_responses(responses: DataFrame) -> DataFrame:
    """Return one row per gap with its ``rate_usd`` and a ``reason`` if it is missing or invalid."""
    quote = try_element_at("pairs", concat(lit(BASE_CURRENCY), "currency"))
    rate = col("rate_usd")
    reason = (
        when(isnull("body"), "unanswered")
        .when(isnull("document"), "bad_json")
        .when(quote.isNull(), "not_quoted")
        .when(~nvl(is_finite("rate_usd") & (rate > 0), lit(False)), "bad_quote")
    )
    return (
        with_json_document(responses, "body", OBJECT_START)
        .withColumn("pairs", parse_json_document("map<string, variant>", "quotes"))
        .withColumn("currency", explode("currencies"))
        .withColumn(
            "rate_usd", json_number(try_variant_get(quote, "$.start_rate", "variant"))
        )
        .withColumns({"currency_date": start_of_day("request_date"), "reason": reason})
        .select(
            "currency_date",
            "currency",
            "rate_usd",
            "reason",
            "fetched_at",
            "response_id",
        )
    )
