"""Find near-duplicate embeddings with multiprobe cross-polytope LSH (Andoni et al., 2015).

Each hash applies a pseudo-random rotation (three rounds of sign flips and fast Hadamard transforms)
and returns the nearest signed axis. A table's bucket key combines several hashes. Each vector is
indexed in its primary bucket and also probes the next most likely ones; every candidate pair is
verified by cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tillwind.llm import groups, tiles, vectors
from tillwind.llm import texts as arrays
from tillwind.llm.staging import materialize

# Shorter vectors are zero-padded because low-dimensional Hadamard rotations are too similar.
_MIN_DIMENSIONS = 32
_CELLS_PER_STEP = 1 << 16


def hadamard_transform(points: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0, whose size must be a power of two."""
    result = points / np.sqrt(len(points), dtype=points.dtype)
    half = 1
    while half < len(points):
        low, high = result.reshape(-1, 2, half * points[0].size).transpose(1, 0, 2)
        low[...], high[...] = low + high, low - high
        half *= 2
    return result


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``tables`` tables of ``hashes`` hashes each, probing ``probes`` buckets per table.

    More tables and probes increase recall; more hashes make buckets smaller.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def __post_init__(self):
        if min(self.tables, self.hashes) < 1 or not 1 <= self.probes <= _MIN_DIMENSIONS:
            raise ValueError(
                f"tables and hashes must be positive, and probes 1 to {_MIN_DIMENSIONS}"
            )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return bucket keys per unit vector and table, ranked by likelihood, primary bucket first."""
        padded_dim = max(_MIN_DIMENSIONS, 1 << (points.shape[1] - 1).bit_length())
        sign_flips = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (self.tables, self.hashes, 3, padded_dim, 1)
        )
        padded = np.zeros((padded_dim, len(points)), np.float32)
        padded[: points.shape[1]] = points.T
        return np.stack(
            [self._probe(padded, t, sign_flips[t]) for t in range(self.tables)], axis=1
        )

    def _probe(
        self, padded: np.ndarray, table: int, sign_flips: np.ndarray
    ) -> np.ndarray:
        """Find a table's probe keys by beam search; an axis costs its squared gap to the best axis."""
        num_vectors = padded.shape[1]
        rows = np.arange(num_vectors)[:, None]
        keys = arrays.splitmix64(np.full((num_vectors, 1), table + 1, np.uint64))
        costs = np.zeros((num_vectors, 1), np.float32)
        for rounds in sign_flips:
            rotated = padded
            for signs in rounds:
                rotated = hadamard_transform(rotated * signs)
            magnitudes = np.abs(rotated.T, order="C")
            top_axes = np.argsort(-magnitudes, axis=1)[:, : self.probes]
            vertices = (2 * top_axes + (rotated.T[rows, top_axes] < 0)).astype(
                np.uint64
            )
            squared_gaps = np.square(
                magnitudes[rows, top_axes[:, :1]] - magnitudes[rows, top_axes]
            )
            costs = (costs[:, :, None] + squared_gaps[:, None, :]).reshape(
                num_vectors, -1
            )
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            key_idx, vertex_idx = np.divmod(best, self.probes)
            keys = arrays.splitmix64(keys[rows, key_idx] + vertices[rows, vertex_idx])
            costs = costs[rows, best]
        return keys


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    lsh: CrossPolytopeLSH = CrossPolytopeLSH(),
    tile_rows: int = 512,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Two rows are linked if they are an LSH candidate pair, their double-precision cosine similarity
    is at least ``min_cosine``, and they match on the ``within`` column. The default LSH settings
    miss fewer than one in a thousand pairs at 0.98, and fewer at higher similarities.
    ``component_id`` is the minimum ``vec_id`` in the row's connected component, and ``kept`` is
    true when it equals the row's own id.

    A vector has no links if it is null or zero, contains a null or non-finite element, or has a
    null in ``within``. Vectors of different dimensions are never linked. Rows are compared
    regardless of id: duplicate rows link to each other, and ``component_id`` is null only if every
    id in the group is null. Large buckets are split into tiles of about ``tile_rows`` by
    ``tile_rows`` vectors.
    """
    if min_cosine > 1:
        raise ValueError("min_cosine must not exceed 1")
    scope = col(within) if within else lit(0)
    fingerprint = struct(
        scope.alias("scope"),
        size("embedding").alias("length"),
        xxhash64(lit(1), "embedding").alias("high"),
        xxhash64(lit(2), "embedding").alias("low"),
    )
    fingerprinted = embeddings.select(
        col("vec_id").cast("bigint").alias("id"),
        when(vectors.is_valid_vector() & scope.isNotNull(), fingerprint).alias(
            "fingerprint"
        ),
        "embedding",
    )
    representatives = materialize(_hash_distinct_embeddings(fingerprinted, lsh))
    entries = representatives.select(
        "item", posexplode("buckets").alias("place", "bucket")
    ).select(
        "*", (col("place") % lsh.probes == 0).alias("resides"), lit(1).alias("load")
    )
    tiled = tiles.seats(entries, tile_rows, tile_rows).join(
        representatives.select("item", "copies", "embedding", "buckets"), "item"
    )
    link_summaries = tiles.apply_per_tile(
        tiled,
        lambda tile: _verify_candidate_pairs(tile, lsh, min_cosine),
        groups.LINK_SUMMARY_SCHEMA,
    )
    return groups.with_duplicate_groups(
        fingerprinted.drop("embedding"), representatives, link_summaries
    ).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _hash_distinct_embeddings(df: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    """Return one row per fingerprint, with its ``item`` id and its ``buckets`` across all tables."""
    keys_per_vector = lsh.tables * lsh.probes

    @arrow_udf("array<bigint>")
    def compute_buckets(embedding: pa.Array, namespace_hash: pa.Array) -> pa.Array:
        keys = np.empty((len(embedding), keys_per_vector), np.uint64)
        for indices in _iter_blocks_by_dimension(embedding):
            points = vectors.l2_normalize(vectors.to_matrix(embedding.take(indices)))
            keys[indices] = lsh.buckets(points).reshape(-1, keys_per_vector)
        keys = keys.view(np.int64) ^ namespace_hash.to_numpy()[:, None]
        return arrays.list_array(
            keys.ravel(), keys_per_vector * np.arange(len(embedding) + 1)
        )

    namespace_hash = xxhash64("fingerprint.scope", "fingerprint.length")
    return (
        df.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            any_value("embedding").alias("embedding"),
        )
        .withColumn("buckets", compute_buckets("embedding", namespace_hash))
        .withColumn("item", monotonically_increasing_id())
    )


def _iter_blocks_by_dimension(embedding: pa.Array) -> Iterator[np.ndarray]:
    dims = embedding.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        block_size = max(_CELLS_PER_STEP // dim, 1)
        for start in range(0, len(indices), block_size):
            yield indices[start : start + block_size]


def _verify_candidate_pairs(
    tile: pa.RecordBatch, lsh: CrossPolytopeLSH, min_cosine: float
) -> pa.RecordBatch:
    """Match a tile's probe rows against its indexed rows and summarize the links.

    A pair may collide in many buckets but is counted only once, in the first table where it
    collides: in the lower item's primary bucket if the other item probes it, and otherwise in the
    higher item's.
    """
    indexed_rows = tiles.get_flagged_rows(tile, "resides")
    probe_rows = tiles.get_flagged_rows(tile, "visits")
    points = vectors.l2_normalize(vectors.to_matrix(tile["embedding"]))
    left, right = np.nonzero(points[indexed_rows] @ points[probe_rows].T >= min_cosine)
    left = indexed_rows[left]
    right = probe_rows[right]
    keys = tile["buckets"].flatten().to_numpy().reshape(len(tile), lsh.tables, -1)

    def probes_primary_bucket(
        source: np.ndarray, target: np.ndarray, table: int
    ) -> np.ndarray:
        return (keys[source, table] == keys[target, table, :1]).any(axis=1)

    table = tile["place"][0].as_py() // lsh.probes
    should_count = (left < right) | ~probes_primary_bucket(left, right, table)
    for prev_table in range(table):
        left = left[should_count]
        right = right[should_count]
        should_count = ~(
            probes_primary_bucket(left, right, prev_table)
            | probes_primary_bucket(right, left, prev_table)
        )
        if not should_count.any():
            break
    return groups.summarize_links(tile, left[should_count], right[should_count])
