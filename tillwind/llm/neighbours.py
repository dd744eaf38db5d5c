"""Approximate nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as binary codes using rotations learnt by iterative quantisation (Gong and
Lazebnik, 2011). Codes are split into substrings, each with its own hash table. A code within a
Hamming radius of the query is close to it in at least one substring, so probing the tables
retrieves all such codes. The candidates are then reranked by exact inner product.

The index is sharded, and each (shard, query block) pair is processed as a tile of bounded size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    lit,
    nvl,
    row_number,
    xxhash64,
)

from tillwind.llm import texts as arrays
from tillwind.llm import tiles, vectors
from tillwind.llm.staging import materialize
from tillwind.sources.workspace import create_small_dataframe

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double, distance bigint"
_QUANTISATION_STEPS = 15
_MIN_BLOCK_ROWS = 64
_SPARE_FACTOR = 4

# Given a tile, its shard rows and its query rows, yields each query's candidates in the shard.
CandidateGenerator = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], Iterator[np.ndarray]
]


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes normalised vectors as one sign bit per hyperplane through ``centre``."""

    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def learn(cls, points: np.ndarray, bits: int, seed: int) -> "BinaryCoder":
        """Learn a rotation of the principal axes that minimises sign quantisation error.

        Multiple rotations are used when ``bits`` exceeds the vector dimension.
        """
        points = vectors.l2_normalize(points)
        centred = points - points.mean(axis=0)
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -bits:]
        projected = centred @ axes
        num_axes = axes.shape[1]
        rng, planes = np.random.default_rng(seed), []
        for _ in range(-(-bits // num_axes)):
            rotation = np.linalg.qr(rng.standard_normal((num_axes, num_axes))).Q
            for _ in range(_QUANTISATION_STEPS):
                signs = np.where(projected @ rotation < 0, -1.0, 1.0)
                u, _, vt = np.linalg.svd(projected.T @ signs)
                rotation = u @ vt
            planes.append(axes @ rotation)
        return cls(points.mean(axis=0), np.hstack(planes)[:, :bits])

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        sign_bits = (vectors.l2_normalize(points) - self.centre) @ self.planes > 0
        return np.packbits(sign_bits, axis=1).view(np.uint64)


def hamming_distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``code`` to each of ``codes``."""
    differences = (words ^ word for words, word in zip(codes.T, code))
    return sum(np.bitwise_count(words).astype(np.int32) for words in differences)


class MultiIndex:
    """An index with one hash table per code substring of about ``log2(len(codes))`` bits."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        bits = 64 * codes.shape[1]
        num_tables = -(-bits // max(len(codes).bit_length() - 1, 4))
        self._substrings = np.array_split(np.arange(bits), num_tables)
        self._width = len(self._substrings[0])
        slots = self.slots(codes).ravel()
        self._rows = (np.argsort(slots, kind="stable") // num_tables).astype(np.int32)
        self._sizes = np.bincount(slots, minlength=num_tables << self._width).astype(
            np.int32
        )
        self._starts = arrays.lengths_to_offsets(self._sizes)
        self._flips = {}

    def slots(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's slot in each table: the table index followed by the substring bits."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        keys = [
            bits[:, substring] @ (1 << np.arange(len(substring)))
            for substring in self._substrings
        ]
        return np.column_stack(keys) + (np.arange(len(keys)) << self._width)

    def within(self, code: np.ndarray, slots: np.ndarray, radius: int) -> np.ndarray:
        """Return all row indices within Hamming ``radius`` of ``code``, given its ``slots``."""
        counts, masks = self._flips_within(radius)
        probed = slots.repeat(counts) ^ masks
        hits = self._rows.take(
            arrays.concat_ranges(self._starts.take(probed), self._sizes.take(probed))
        )
        seen = np.zeros(len(self._codes), dtype=bool)
        seen[hits] = True
        candidates = np.flatnonzero(seen)
        return candidates[
            hamming_distances(self._codes.take(candidates, axis=0), code) <= radius
        ]

    def _flips_within(self, radius: int) -> tuple[list[int], np.ndarray]:
        """Return the number of XOR masks to probe per table, and the concatenated masks.

        ``radius + 1`` is split into per-table thresholds. A code whose distance reaches the
        threshold in every substring is outside the radius.
        """
        if radius not in self._flips:
            threshold, remainder = divmod(radius + 1, len(self._substrings))
            popcounts = np.bitwise_count(np.arange(1 << self._width))
            masks = [
                np.flatnonzero(
                    popcounts[: 1 << len(substring)] < threshold + (table < remainder)
                )
                for table, substring in enumerate(self._substrings)
            ]
            self._flips[radius] = [
                len(table_masks) for table_masks in masks
            ], np.concatenate(masks)
        return self._flips[radius]


@dataclass(frozen=True)
class NeighbourIndex:
    """Vectors of the same dimension with their binary codes and the Hamming search ``radius``."""

    rows: DataFrame
    count: int
    radius: int
    shard_rows: int

    def search(self, is_query: Column, k: int) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of indexed rows matching ``is_query``.

        To ensure a query in a sparse region still gets ``k`` rows, the first shards expand their
        radius until together they yield several times ``k`` candidates or are exhausted.
        """
        initial_radius, (num_shards, num_blocks) = self.radius, self._grid_shape(
            is_query
        )
        num_expanding_shards = min(num_shards, _SPARE_FACTOR * k)
        quota = min(k, -(-_SPARE_FACTOR * k // num_expanding_shards)) + 1

        def probe(
            tile: pa.RecordBatch, shard_indices: np.ndarray, query_indices: np.ndarray
        ):
            codes = _extract_codes(tile)
            shard = tile["tile"][0].as_py() // num_blocks
            index = MultiIndex(codes[shard_indices])
            min_candidates = (
                min(quota, len(shard_indices)) if shard < num_expanding_shards else 0
            )
            for code, slots in zip(
                codes[query_indices], index.slots(codes[query_indices])
            ):
                radius = initial_radius
                while (
                    len(candidates := index.within(code, slots, radius))
                    < min_candidates
                ):
                    radius += 2 * len(code)
                yield candidates

        return self._nearest(is_query, k, probe, (num_shards, num_blocks)).drop(
            "distance"
        )

    def exact(self, is_query: Column, k: int) -> DataFrame:
        """Return the exact ``k`` nearest neighbours by brute force, with Hamming ``distance``."""

        def generate_all_candidates(
            tile: pa.RecordBatch, shard_indices: np.ndarray, query_indices: np.ndarray
        ):
            return repeat(np.arange(len(shard_indices)), len(query_indices))

        return self._nearest(
            is_query, k, generate_all_candidates, self._grid_shape(is_query)
        )

    def recall(self, is_query: Column, k: int) -> float:
        """Return the search's recall@k against the exact neighbours, or 1 if there are none."""
        retrieved = self.search(is_query, k).select(
            "query_id", "vec_id", lit(1.0).alias("hit")
        )
        ground_truth = self.exact(is_query, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(nvl(avg(nvl("hit", lit(0.0))), lit(1.0))).first()[0]

    def calibrated(self, is_query: Column, k: int, recall: float) -> "NeighbourIndex":
        """Return the index with the smallest radius that achieves ``recall`` on these queries."""
        histogram = sorted(
            self.exact(is_query, k).groupBy("distance").count().collect()
        )
        if not histogram:
            return self
        radii, counts = np.transpose(histogram)
        return replace(
            self, radius=int(radii[np.argmax(counts.cumsum() >= recall * counts.sum())])
        )

    def _grid_shape(self, is_query: Column) -> tuple[int, int]:
        """Return the number of shards and the number of query blocks.

        The index is replicated once per block, so blocks are as large as shards unless that would
        leave cores idle.
        """
        num_shards = ceil(self.count / self.shard_rows)
        num_queries = self.rows.where(is_query).count()
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        blocks_for_parallelism = min(
            num_cores / num_shards, num_queries / _MIN_BLOCK_ROWS
        )
        return num_shards, ceil(
            max(num_queries / self.shard_rows, blocks_for_parallelism, 1)
        )

    def _nearest(
        self,
        is_query: Column,
        k: int,
        generate_candidates: CandidateGenerator,
        shape: tuple[int, int],
    ) -> DataFrame:
        entries = self.rows.select(
            lit(0).alias("bucket"),
            col("vec_id").alias("item"),
            lit(True).alias("resides"),
            coalesce(is_query, lit(False)).alias("visits"),
            "embedding",
            "code",
        )
        tiled = tiles.replicate_to_tiles(
            entries, *(lit(size).cast("bigint") for size in shape)
        )
        candidates = tiles.apply_per_tile(
            tiled,
            lambda tile: _rerank(tile, k, generate_candidates),
            _CANDIDATES_SCHEMA,
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score", "distance").where(
            f"rank <= {k}"
        )


def _extract_codes(tile: pa.RecordBatch) -> np.ndarray:
    return tile["code"].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)


def _rerank(
    tile: pa.RecordBatch, k: int, generate_candidates: CandidateGenerator
) -> pa.RecordBatch:
    """Return each query's top ``k`` candidates in a tile by exact inner product, then by id."""
    shard_indices = tiles.get_flagged_rows(tile, "resides")
    query_indices = tiles.get_flagged_rows(tile, "visits")
    if not len(shard_indices) or not len(query_indices):
        return tile[:0]
    ids = tile["item"].to_numpy()
    points = vectors.to_matrix(tile["embedding"])
    codes = _extract_codes(tile)
    results = []
    for query, rows in zip(
        query_indices, generate_candidates(tile, shard_indices, query_indices)
    ):
        rows = shard_indices[rows]
        rows = rows[rows != query]
        scores = np.einsum("ij,j->i", points.take(rows, axis=0), points[query])
        if len(rows) > k:
            meets_cutoff = ~(scores < np.partition(scores, -k)[-k])
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.argsort(-scores, kind="stable")[:k]
        distances = hamming_distances(codes[rows[top_k]], codes[query]).astype(np.int64)
        results.append(
            (
                np.full(len(top_k), ids[query]),
                ids[rows[top_k]],
                scores[top_k],
                distances,
            )
        )
    columns = [np.concatenate(chunks) for chunks in zip(*results)]
    return pa.record_batch(columns, ["query_id", "vec_id", "score", "distance"])


def build_index(
    rows: DataFrame,
    bits: int = 256,
    sample_cells: int = 1 << 19,
    shard_cells: int = 1 << 21,
    seed: int = 0,
) -> NeighbourIndex:
    """Index ``rows``, which must be non-empty with unique ids and valid vectors of equal dimension.

    The rotations are learnt from a seeded sample of ``sample_cells`` vector components, with a
    minimum of ``4 * bits`` vectors. Each shard holds about ``shard_cells`` components. The radius
    is 0 until the index is calibrated.
    """
    if bits < 64 or bits % 64:
        raise ValueError("bits must be a positive multiple of 64")
    count, dim = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample_size = max(sample_cells // dim, 4 * bits)
    sample = rows.where(_is_sampled(2 * sample_size / count, seed)).select(
        "vec_id", "embedding"
    )
    sample = sample.orderBy(xxhash64(lit(seed), "vec_id")).limit(sample_size).toArrow()
    coder = BinaryCoder.learn(
        vectors.to_matrix(sample["embedding"].combine_chunks()), bits, seed
    )

    @arrow_udf("array<bigint>")
    def encode(embedding: pa.Array) -> pa.Array:
        words = coder.codes(vectors.to_matrix(embedding)).view(np.int64)
        return arrays.list_array(
            words.ravel(), words.shape[1] * np.arange(len(words) + 1)
        )

    encoded = materialize(rows.withColumn("code", encode("embedding")))
    return NeighbourIndex(encoded, count, 0, max(shard_cells // max(dim, 32), 1))


def _is_sampled(fraction: float, seed: int) -> Column:
    """Build a predicate that samples ``fraction`` of the rows by a seeded hash of ``vec_id``."""
    return xxhash64(lit(seed), "vec_id") / 2.0**64 + 0.5 <= fraction


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.98,
    calibration_queries: int = 200,
    seed: int = 0,
    **index_options: int,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` neighbours.

    Neighbours are ranked by descending inner product in double precision, with ties broken by the
    smaller ``vec_id``. A query is excluded from its own results, and gets all other rows if there
    are fewer than ``k``. The search uses the smallest radius that achieves ``recall`` on a seeded
    sample of about ``calibration_queries`` queries, measured against brute force over all rows.

    Rows with a null id are ignored, as are vectors that are null, zero or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Only vectors
    of the same dimension are compared. The result is empty if there are no queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive and recall must lie in (0, 1]")
    deduplicated = materialize(
        embeddings.where(col("vec_id").isNotNull() & vectors.is_valid_vector())
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"), F.max(is_query).alias("is_query"))
    )
    query_flag = col("is_query")
    dim_col = F.size("embedding")
    results = []
    for dim, num_queries in (
        deduplicated.where(query_flag).groupBy(dim_col).count().collect()
    ):
        index = build_index(
            deduplicated.where(dim_col == dim), seed=seed, **index_options
        )
        is_calibration_query = query_flag & _is_sampled(
            calibration_queries / num_queries, seed + 1
        )
        results.append(
            index.calibrated(is_calibration_query, k, recall).search(query_flag, k)
        )
    return reduce(
        DataFrame.union,
        results
        or [create_small_dataframe(deduplicated.sparkSession, [], NEIGHBOURS_SCHEMA)],
    )
