"""Connected components and PageRank over edge tables with bigint ``source`` and ``target``."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from tillwind.operators.sizing import get_shuffle_partitions
from tillwind.operators.skew import join_lookup
from tillwind.sources.workspace import checkpointed, tabled

# A task contracts this many edges at a time: 16 MB of ids.
_EDGES_PER_CHUNK = 1_000_000
_LINKS_SCHEMA = "node bigint, component bigint"

_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the minimum reachable node id.

    Edges point to their lower endpoint. Each iteration replaces that endpoint with its own minimum
    neighbour, repartitions by the higher endpoint, and contracts each partition into stars. The
    edge count never grows, a high-degree node's edges are spread over all tasks, and path lengths
    halve with each iteration. The loop ends when the graph is a star forest.
    """
    non_loop_edges = edges.where("source <> target").select("source", "target")
    links = tabled(non_loop_edges.mapInArrow(_contract_to_stars, _LINKS_SCHEMA))
    while not _is_star_forest(links):
        min_neighbours = (
            links.groupBy("node").agg(F.min("component")).toDF("component", "lower")
        )
        shortcut_edges = join_lookup(links, min_neighbours, ["component"]).select(
            col("node").alias("source"), coalesce("lower", "component").alias("target")
        )
        repartitioned = shortcut_edges.repartition(
            get_shuffle_partitions(edges), "source"
        )
        links = tabled(
            repartitioned.sortWithinPartitions("source").mapInArrow(
                _contract_to_stars, _LINKS_SCHEMA
            )
        )
    members = explode(array("node", "component")).alias("node")
    return links.select(members, "component").distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether each node has at most one parent, and none is both a child and a parent."""
    endpoints = links.selectExpr(
        "stack(2, node, component, component, component) AS (node, component)"
    )
    has_conflict = F.min("component") < F.max("component")
    conflicts = (
        endpoints.groupBy("node").agg(has_conflict.alias("is_torn")).where("is_torn")
    )
    return not conflicts.count()


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract bounded edge chunks into stars rooted at minimum ids, preserving connectivity."""
    chunk, num_edges = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            chunk.append(np.stack([batch["source"], batch["target"]]))
            num_edges += len(batch)
        if chunk and (batch is None or num_edges >= _EDGES_PER_CHUNK):
            nodes, roots = compute_star_edges(*np.concatenate(chunk, axis=1))
            yield pa.record_batch({"node": nodes, "component": roots})
            chunk, num_edges = [], 0


def compute_star_edges(
    source: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-root node of an in-memory graph and its root, the minimum reachable id."""
    nodes, index = np.unique(np.concatenate([source, target]), return_inverse=True)
    source, target = index.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(source):
        np.minimum.at(root, np.maximum(source, target), np.minimum(source, target))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[source] != root[target]
        source = root[source[roots_differ]]
        target = root[target[roots_differ]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def page_rank(
    edges: DataFrame, num_iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` per ``node`` after ``num_iterations`` from uniform scores.

    ``edges`` has one row per source and target, with a positive ``weight``. A dangling node (no
    outgoing edges) distributes its score to all nodes. Each iteration is a join and an aggregation.
    """
    edges = checkpointed(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    nodes = checkpointed(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    num_nodes, min_id, max_id = nodes.agg(
        count("*"), F.min("node"), F.max("node")
    ).first()
    if not num_nodes:
        return nodes.selectExpr("node", "0D AS score")
    virtual_node = min_id - 1 if min_id > -(2**63) else max_id + 1
    transitions = _build_transitions(edges, nodes, num_nodes, virtual_node)

    scores = transitions.groupBy("target").agg(F.sum("even"))
    new_score = F.sum(
        damping * col("score") * col("share") + (1 - damping) * col("even")
    )
    for iteration in range(num_iterations):
        if iteration and iteration % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpointed(scores)
        contributions = transitions.join(
            scores.toDF("source", "score").hint("shuffle_hash"), "source"
        )
        scores = contributions.groupBy("target").agg(new_score)
    return scores.toDF("node", "score").where(col("node") != virtual_node)


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, virtual_node: int
) -> DataFrame:
    """Return each edge's transition probability (``share``) and teleport probability (``even``).

    ``virtual_node`` tracks the total score of all dangling nodes and redistributes it uniformly,
    which avoids a separate aggregation in every iteration.
    """
    virtual_id = lit(virtual_node)
    uniform = lit(1 / num_nodes)
    zero = lit(0.0)
    normalized_edges = join_lookup(
        edges, nodes.toDF("source", "outgoing"), ["source"]
    ).selectExpr("source", "target", "weight / outgoing AS share", "0D AS even")
    direct_edges = normalized_edges.union(
        nodes.select(virtual_id, "node", uniform, uniform)
    )
    dangling_nodes = nodes.where("outgoing IS NULL").select(col("node").alias("target"))
    # A zero-weight self-loop keeps the virtual node in the scores when there are no dangling nodes.
    self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        virtual_id, virtual_id, zero, zero
    )
    virtual_in_edges = (
        join_lookup(
            direct_edges, dangling_nodes, ["target"], "left_semi", skewed_like=edges
        )
        .select(*direct_edges.columns)
        .union(self_loop)
        .groupBy("source")
        .agg(virtual_id, F.sum("share"), F.sum("even"))
    )
    return checkpointed(direct_edges.union(virtual_in_edges))
