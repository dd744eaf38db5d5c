"""Route each document to the shards it must probe in a Jaccard join.

Routing uses prefix filtering: similar documents share one of their rarest shingles, so a document
probes only shards that contain one of them and pass the size filter. A probe row has the target
shard as ``bucket``, the ``item``, its ``size``, and ``resides``, which marks the item's own shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    nvl,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillwind.llm.staging import materialize
from tillwind.operators.skew import join_lookup

# A sort key packs a shingle's frequency into 6 high bits, followed by this many bits of its hash.
_KEY_HASH_BITS = 57


def build_rare_prefixes(unique_docs: DataFrame, percent: int) -> DataFrame:
    """Return one row per document and ``key`` in its prefix of rarest shingles.

    Any similar document contains at least one of these shingles. Frequencies are counted over all
    ``unique_docs``. Keys order shingles by log frequency, then by hash; a key collision can only
    add a redundant probe.
    """
    postings = unique_docs.select("item", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().where("count > 1")
    frequency_bits = shiftleft(ceil(log2("count")), _KEY_HASH_BITS)
    sort_key = frequency_bits + shiftright("shingle", 63 - _KEY_HASH_BITS)
    sorted_keys_df = (
        join_lookup(postings, materialize(frequencies), ["shingle"], "inner")
        .groupBy("item")
        .agg(sort_array(collect_list(sort_key)).alias("keys"))
        .join(unique_docs.select("item", "shard", "size"), "item")
    )
    prefix_length = F.size("keys") - expr(f"(size * {percent} + 99) DIV 100") + 1
    prefix = F.slice("keys", 1, greatest(prefix_length, lit(0)).cast("int"))
    return sorted_keys_df.select("item", "shard", "size", explode(prefix).alias("key"))


def build_all_probes(prefixes: DataFrame, percent: int) -> DataFrame:
    """Build probes that compare each similar pair once, in the lower-numbered of its shards."""
    candidates = join_lookup(
        prefixes, _build_shard_directory(prefixes), ["key"], "inner"
    )
    return _build_probes(
        candidates.where("bucket <= shard").where(_passes_size_filter(percent))
    )


def get_non_hub_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return prefix rows outside their key's hub, adding its ``bucket`` and a ``shards`` count.

    A key's hub is the shard where it occurs most often, with ties going to the lowest shard. Counts
    are rounded up to powers of two so that the keys of one duplicate cluster map to few hubs.
    """
    neg_log_count = -ceil(log2(count("*")))
    hub = F.min(struct("scarcity", "bucket", "smallest", "largest"))
    hubs = (
        _build_shard_directory(prefixes, neg_log_count.alias("scarcity"))
        .groupBy("key")
        .agg(hub.alias("hub"), count("*").alias("shards"))
        .where("shards > 1")
        .select("key", "shards", "hub.bucket", "hub.smallest", "hub.largest")
    )
    return join_lookup(prefixes, materialize(hubs), ["key"], "inner").where(
        "bucket <> shard"
    )


def build_hub_probes(
    prefixes: DataFrame, non_hub_df: DataFrame, percent: int
) -> DataFrame:
    """Build each document's probes of its own shard and of the hub shards of its keys."""
    local_df = prefixes.selectExpr("item", "shard", "size", "shard AS bucket")
    return _build_probes(
        local_df.union(
            non_hub_df.where(_passes_size_filter(percent)).select(*local_df.columns)
        )
    )


def build_cross_component_probes(
    non_hub_df: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Build the probes that could still merge two ``components`` found by the hub probes.

    Similar documents not yet compared share a key and lie in different non-hub shards. If their
    components differ, at least one is outside that key's most frequent (leading) component. Only
    such documents need to probe: lower-numbered shards, and higher-numbered shards that contain
    members of the leading component.
    """
    remaining_df = materialize(
        non_hub_df.where("shards > 2")
        .join(components.withColumnRenamed("node", "item"), "item", "left")
        .select(
            "key", "item", "shard", "size", nvl("component", "item").alias("component")
        )
    )
    leading_components = (
        remaining_df.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "component")).alias("leader"),
            count("*").alias("rivals"),
        )
        .where("rivals > 1")
        .selectExpr("key", "leader.component AS leader")
    )
    multi_component_df = materialize(
        join_lookup(remaining_df, leading_components, ["key"], "inner")
    )
    in_leading_component = col("component") == col("leader")
    shard_directory = _build_shard_directory(
        multi_component_df,
        bool_or(in_leading_component).alias("holds_leading"),
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only"
        ),
    )
    return _build_probes(
        join_lookup(
            multi_component_df.where(~in_leading_component),
            shard_directory,
            ["key"],
            "inner",
        )
        .where("bucket < shard OR (bucket > shard AND holds_leading)")
        .where(~col("component").eqNullSafe(col("only")))
        .where(_passes_size_filter(percent))
    )


def _build_shard_directory(prefixes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the minimum and maximum document size per key and shard (as ``bucket``)."""
    return prefixes.groupBy("key", col("shard").alias("bucket")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest"), *extra_aggs
    )


def _passes_size_filter(percent: int) -> Column:
    size = col("size")
    return (percent * col("smallest") <= 100 * size) & (
        percent * size <= 100 * col("largest")
    )


def _build_probes(candidates: DataFrame) -> DataFrame:
    probes = candidates.selectExpr(
        "bucket", "item", "size", "bucket = shard AS resides"
    ).distinct()
    return probes.withColumn("visits", lit(True))
