"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Shingles that occur in only one document are pruned, along with documents that cannot match.
   Equivalent documents, such as exact duplicates, are reduced to one representative.
2. The representatives are partitioned into shards of bounded size, co-locating similar ones.
3. Each document probes its own shard and any earlier shard that shares one of its rarest
   shingles. By the prefix filtering principle, no other shard can contain a match.
4. Each shard builds an inverted index and runs a T-occurrence search for each probe.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
)

from tillwind.llm import groups, routes, tiles
from tillwind.llm.divide_skip import InvertedIndex
from tillwind.llm.shingles import find_shared_shingles
from tillwind.llm.staging import materialize
from tillwind.operators.graph import connected_components

# Shingle budget per row slot. Longer documents use several slots, so their shards hold fewer rows.
_SHINGLES_PER_SLOT = 2048
_PROBE_SHARDS_PER_TILE = 2
_BULK_BITS = 6


def jaccard_join(
    docs: DataFrame, percent: int = 80, width: int = 5, shard_rows: int = 512
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every row of ``docs``.

    A text's shingle set contains its distinct ``width``-word n-grams, after splitting on ASCII
    whitespace and lowercasing A-Z; a shorter text yields one shingle of all its words. Two rows are
    linked if their intersection is at least ``percent`` percent of their union. ``n_links`` counts
    a row's direct matches and ``component_id`` is the minimum ``doc_id`` in its connected
    component. Shingles are compared by 63-bit hashes.

    A text that is null or has no words has an empty set and no links. Rows are compared regardless
    of id: duplicate rows link to each other, and ``component_id`` is null only if every id in the
    group is null. Within a group of distinct near-duplicates the work is quadratic, since every
    link is counted, but it is distributed over tiles of about ``shard_rows`` documents.
    """
    shingle_sets, representatives, prefixes = _build_prefix_index(
        docs, percent, width, shard_rows
    )
    link_summaries = _search_shards(
        materialize(routes.build_all_probes(prefixes, percent)),
        representatives,
        percent,
        shard_rows,
    )
    return groups.with_duplicate_groups(
        shingle_sets, representatives, link_summaries
    ).selectExpr("id AS doc_id", "size AS n_shingles", "component_id", "n_links")


def jaccard_groups(
    docs: DataFrame, percent: int = 80, width: int = 5, shard_rows: int = 512
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` exactly as ``jaccard_join`` does.

    Links are not counted, so documents already in the same component need not be compared. The
    first pass probes each document's own shard and the hub shards of its rare shingles, which
    connects most of a group. The second pass compares candidates that could still merge two
    components. A large, densely linked group therefore needs few probes per document. The work is
    still quadratic when many documents share rare shingles without being connected.
    """
    shingle_sets, representatives, prefixes = _build_prefix_index(
        docs, percent, width, shard_rows
    )
    non_hub_prefixes = materialize(routes.get_non_hub_prefixes(prefixes))
    hub_probes = materialize(
        routes.build_hub_probes(prefixes, non_hub_prefixes, percent)
    )
    link_summaries = _search_shards(hub_probes, representatives, percent, shard_rows)
    components = materialize(
        connected_components(
            groups.link_summaries_to_edges(materialize(link_summaries))
        )
    )

    cross_probes = routes.build_cross_component_probes(
        non_hub_prefixes, components, percent
    )
    cross_probes = materialize(
        cross_probes.join(hub_probes, ["bucket", "item"], "left_anti")
    )
    if not cross_probes.isEmpty():
        indexed_rows = hub_probes.where("resides").withColumn("visits", lit(False))
        link_summaries = _search_shards(
            cross_probes.unionByName(indexed_rows), representatives, percent, shard_rows
        )
        components = connected_components(
            groups.link_summaries_to_edges(materialize(link_summaries)).union(
                components
            )
        )
    return groups.with_component_ids(
        shingle_sets, representatives, components
    ).selectExpr("id AS doc_id", "size AS n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    grouping: Callable[[DataFrame, int, int], DataFrame] = jaccard_join,
) -> DataFrame:
    """Keep the full row with the minimum ``doc_id`` in each group found by ``grouping``.

    Rows with the same id and text are deduplicated. Rows with a null id cannot be identified, so
    they are excluded from the similarity join and deduplicated by exact text only.
    """
    doc_groups = grouping(docs.where("doc_id IS NOT NULL"), percent, width)
    duplicate_ids = materialize(
        doc_groups.groupBy("doc_id")
        .agg(F.max("component_id").alias("component_id"))
        .where("component_id < doc_id")
        .select("doc_id")
    )
    retained_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _build_prefix_index(
    docs: DataFrame, percent: int, width: int, shard_rows: int
) -> tuple[DataFrame, ...]:
    """Return each row's set size and fingerprint, the sharded representatives, and their prefixes."""
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must lie in (0, 100] and width must be positive")
    shingle_sets = materialize(find_shared_shingles(docs, width, percent))
    representatives = materialize(_shard_representatives(shingle_sets, shard_rows))
    return (
        shingle_sets.drop("shingles"),
        representatives,
        materialize(routes.build_rare_prefixes(representatives, percent)),
    )


def _shard_representatives(shingle_sets: DataFrame, shard_rows: int) -> DataFrame:
    """Return one row per fingerprint, with its ``item`` id and ``shard``.

    Rows are sorted by power-of-two size class, which bounds the number of shingles per shard,
    and then by their minimum shingle, which similar documents usually share.
    """
    size_class = ceil(log2(col("size") / _SHINGLES_PER_SLOT))
    representatives = (
        shingle_sets.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "size")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            any_value("shingles").alias("shingles"),
        )
        .withColumn("bulk", greatest(size_class, lit(0)))
    )
    sort_keys = ["bulk", col("shingles")[0], "fingerprint"]
    capacity = greatest(floor(shard_rows / F.pow(2, "bulk")), lit(1))
    first_item = col("item") - col("item") % capacity
    return (
        representatives.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("item", monotonically_increasing_id())
        .withColumn("shard", shiftleft(first_item, _BULK_BITS) + col("bulk"))
        .drop("bulk")
    )


def _search_shards(
    probes: DataFrame, representatives: DataFrame, percent: int, shard_rows: int
) -> DataFrame:
    """Search each probed shard for documents matching its probes and return link summaries."""
    load = greatest("size", lit(_SHINGLES_PER_SLOT)).alias("load")
    entries = probes.select("bucket", "item", "resides", "visits", load)
    shard_load = shard_rows * _SHINGLES_PER_SLOT
    tile_assignments = tiles.seats(
        entries, shard_load, _PROBE_SHARDS_PER_TILE * shard_load
    )
    tiled = tile_assignments.join(
        representatives.select("item", "shard", "size", "copies", "shingles"), "item"
    )
    return tiles.apply_per_tile(
        tiled, lambda tile: _search_tile(tile, percent), groups.LINK_SUMMARY_SCHEMA
    )


def _search_tile(tile: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Match a tile's probe rows against its indexed rows and summarize the links."""
    indexed_rows = tiles.get_flagged_rows(tile, "resides")
    sizes = tile["size"].to_numpy()
    items = tile["item"].to_numpy()
    in_own_shard = tile["shard"].to_numpy() == tile["bucket"].to_numpy()
    # Within its own shard, a document searches only earlier ones, so each pair is found once.
    stops = np.where(
        in_own_shard, np.searchsorted(items[indexed_rows], items), len(indexed_rows)
    )
    left = [np.empty(0, np.int64)]
    right = [np.empty(0, np.int64)]
    if len(indexed_rows):
        shingle_sets = tile["shingles"].take(indexed_rows)
        index = InvertedIndex(
            shingle_sets.values.to_numpy(), shingle_sets.offsets.to_numpy()
        )
        min_match_sizes = np.maximum(
            sizes[indexed_rows].min(), -(-percent * sizes // 100)
        )
        min_overlaps = -(-percent * (sizes + min_match_sizes) // (100 + percent))
        for probe_row in tiles.get_flagged_rows(tile, "visits"):
            query = tile["shingles"][probe_row].values.to_numpy()
            hits, overlaps = index.search(
                query, int(min_overlaps[probe_row]), int(stops[probe_row])
            )
            candidates = indexed_rows[hits]
            union_sizes = sizes[probe_row] + sizes[candidates] - overlaps
            right.append(candidates[100 * overlaps >= percent * union_sizes])
            left.append(np.full(len(right[-1]), probe_row))
    return groups.summarize_links(tile, np.concatenate(left), np.concatenate(right))
