"""Aggregate per-tile links into a duplicate group and a link count for each row.

Rows with the same ``fingerprint`` are equivalent and linked to each other, so only one
*representative* is compared. It has a unique ``item`` id, the minimum ``id`` of those rows and
their row count, ``copies``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import nvl

from tillwind.llm.staging import materialize
from tillwind.operators.graph import connected_components, compute_star_edges
from tillwind.operators.skew import join_lookup

LINK_SUMMARY_SCHEMA = "item bigint, links bigint, reaches bigint"


def summarize_links(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Aggregate the links between a tile's ``left`` and ``right`` rows into one row per linked item.

    ``links`` is the total ``copies`` of the item's neighbours, and ``reaches`` is the lowest item in
    its connected component within the tile. This preserves the connectivity of the original links.
    """
    items = tile["item"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    root_idx = np.arange(len(tile))
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    leaves, roots = compute_star_edges(left, right)
    root_idx[leaves] = roots
    linked = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "item": items[linked],
            "links": link_counts[linked],
            "reaches": items[root_idx[linked]],
        }
    )


def link_summaries_to_edges(link_summaries: DataFrame) -> DataFrame:
    """Convert link summaries to a ``source``, ``target`` edge list over items."""
    return link_summaries.selectExpr("item AS source", "reaches AS target")


def with_duplicate_groups(
    df: DataFrame, representatives: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Replace the ``fingerprint`` column of ``df`` with ``n_links`` and ``component_id``.

    ``component_id`` is the minimum ``id`` in the row's connected component. Rows with a null
    fingerprint have no links.
    """
    link_summaries = materialize(link_summaries)
    link_counts = (
        _get_linked_representatives(
            representatives,
            connected_components(link_summaries_to_edges(link_summaries)),
        )
        .join(
            link_summaries.groupBy("item").agg(F.sum("links").alias("links")),
            "item",
            "left",
        )
        .selectExpr(
            "fingerprint",
            "id",
            "component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    return _propagate_components(df, link_counts).fillna(0, "n_links")


def with_component_ids(
    df: DataFrame, representatives: DataFrame, components: DataFrame
) -> DataFrame:
    """Replace ``fingerprint`` with ``component_id``, given the items' connected ``components``."""
    return _propagate_components(
        df,
        _get_linked_representatives(representatives, components).select(
            "fingerprint", "id", "component"
        ),
    )


def _get_linked_representatives(
    representatives: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the representatives that have a duplicate or a link, with their ``component``."""
    return (
        representatives.select("item", "fingerprint", "id", "copies")
        .join(components.withColumnRenamed("node", "item"), "item", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .withColumn("component", nvl("component", "item"))
    )


def _propagate_components(df: DataFrame, representatives: DataFrame) -> DataFrame:
    """Label each component with its minimum id and join the representatives' results onto ``df``."""
    representatives = materialize(representatives)
    component_ids = representatives.groupBy("component").agg(
        F.min("id").alias("component_id")
    )
    groups = join_lookup(representatives, component_ids, ["component"]).drop(
        "id", "component"
    )
    joined = join_lookup(df, groups, ["fingerprint"]).drop("fingerprint")
    return joined.withColumn("component_id", nvl("component_id", "id"))
