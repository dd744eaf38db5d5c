"""Generate and count co-occurring item pairs for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillwind.operators.sizing import get_shuffle_partitions
from tillwind.operators.skew import join_lookup, join_lookups
from tillwind.sources.workspace import checkpointed, tabled

# Maximum number of rows per basket to collect into an array.
MAX_NARROW_BASKET_SIZE = 128


def generate_ordered_pairs(
    rows: DataFrame, group_col: str, item_col: str, num_blocks: Column
) -> DataFrame:
    """Return ``group_col``, ``low`` and ``high`` for item pairs in a group with ``low < high``.

    Each group is split into ``num_blocks`` blocks so its pairs are generated across multiple tasks.
    """
    low_df = rows.select(
        group_col,
        col(item_col).alias("low"),
        pmod(xxhash64(item_col), num_blocks).alias("_block"),
    )
    high_df = rows.select(
        group_col,
        col(item_col).alias("high"),
        explode(sequence(lit(0), num_blocks.cast("bigint") - 1)).alias("_block"),
    )
    # The output is far larger than the input, so partitions must not be coalesced by input size.
    low_df = low_df.repartition(get_shuffle_partitions(rows), group_col, "_block").hint(
        "shuffle_hash"
    )
    return (
        low_df.join(high_df, [group_col, "_block"]).where("low < high").drop("_block")
    )


def find_frequent_pairs(
    rows: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_baskets: int,
    max_narrow_size: int = MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Return the exact set of item pairs (``low``, ``high``) in at least ``min_baskets`` baskets.

    ``baskets`` is the co-occurrence count, and ``lift`` is its ratio to the count expected under
    independence. An item counts once per basket. Baskets of up to ``max_narrow_size`` rows are
    counted directly; for wider ones see ``_count_pairs_with_wide_baskets``.
    """
    basket_items = rows.select(*basket_cols, col(item_col).alias("item"))
    basket_sizes = basket_items.groupBy(*basket_cols).agg(count("*").alias("size"))
    total_baskets, max_basket_size = basket_sizes.agg(count("*"), F.max("size")).first()

    if (max_basket_size or 0) <= max_narrow_size:
        pair_counts = _count_pairs(
            _generate_narrow_basket_pairs(basket_items, basket_cols)
        )
    else:
        # Wrap the join key in a struct so that null fields also match.
        basket_key = struct(*basket_cols).alias("basket")
        wide_sizes = tabled(
            basket_sizes.where(col("size") > max_narrow_size).select(basket_key, "size")
        )
        items_with_size = join_lookup(
            basket_items.select("*", basket_key), wide_sizes, ["basket"]
        )
        wide_items = tabled(
            items_with_size.where("size IS NOT NULL")
            .select("basket", "size", "item")
            .distinct()
        )
        narrow_pairs = _generate_narrow_basket_pairs(
            items_with_size.where("size IS NULL"), basket_cols
        )
        pair_counts = _count_pairs_with_wide_baskets(
            narrow_pairs, wide_items, min_baskets, max_narrow_size
        )

    frequent_pairs = checkpointed(pair_counts.where(col("baskets") >= min_baskets))
    item_counts = frequent_pairs.where("low = high").select("low", "baskets")
    count_lookups = {
        side: item_counts.toDF(side, f"{side}_baskets") for side in ("low", "high")
    }
    expected_count = (
        col("low_baskets").cast("double") * col("high_baskets") / total_baskets
    )
    return join_lookups(frequent_pairs.where("low < high"), count_lookups).select(
        "low", "high", "baskets", (col("baskets") / expected_count).alias("lift")
    )


def _generate_narrow_basket_pairs(
    basket_items: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    """Generate pairs for baskets known to be narrow, including self-pairs for per-item counts."""
    baskets = basket_items.groupBy(*basket_cols).agg(
        sort_array(collect_set("item")).alias("items")
    )
    low_df = baskets.select("items", posexplode("items").alias("place", "low"))
    return low_df.selectExpr(
        "low", "explode(slice(items, place + 1, size(items))) AS high"
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("low", "high").agg(count("*").alias("baskets"))


def _count_pairs_with_wide_baskets(
    narrow_pairs: DataFrame, wide_items: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Count co-occurrences for every pair that can reach ``min_baskets``, using prefix filtering.

    Each item's ``min_baskets - 1`` largest wide baskets form its suffix and are excluded from
    candidate generation. A frequent pair's smallest shared basket is in neither item's suffix, so
    the pair is still found, while the largest baskets generate no pairs. Each candidate is then
    checked against both items' suffixes to complete its count.
    """
    size_desc_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked = wide_items.withColumn("rank", row_number().over(size_desc_window))
    suffix_df = tabled(ranked.where(col("rank") < min_baskets).select("basket", "item"))
    prefix_df = wide_items.join(suffix_df, ["basket", "item"], "left_anti")
    wide_pairs = generate_ordered_pairs(
        prefix_df, "basket", "item", ceil(col("size") / block_size)
    )
    self_pairs = wide_items.select("item", "item")
    candidates = tabled(
        _count_pairs(
            narrow_pairs.union(wide_pairs.select("low", "high")).union(self_pairs)
        )
    )

    def find_suffix_matches(item_col: str, other_col: str) -> DataFrame:
        probes = join_lookup(
            candidates.where("low < high"),
            suffix_df.toDF("basket", item_col),
            [item_col],
            "inner",
        )
        members = wide_items.select("basket", col("item").alias(other_col))
        return probes.join(members, ["basket", other_col], "left_semi").select(
            "low", "high", "basket"
        )

    suffix_matches = (
        find_suffix_matches("low", "high")
        .union(find_suffix_matches("high", "low"))
        .distinct()
    )
    return (
        candidates.union(suffix_matches.select("low", "high", lit(1)))
        .groupBy("low", "high")
        .agg(F.sum("baskets").alias("baskets"))
    )
