"""Product recommendations that exclude each customer's past purchases.

ALS matrix factorisation learns latent factors for each customer, which are clustered with k-means.
Products are ranked by buyer count within each cluster, and a customer is recommended their
cluster's top products that they have not purchased. Neither customers nor clusters are cross
joined with products, so the cost is linear in the number of purchases.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_union,
    broadcast,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    expr,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    nvl,
    row_number,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from tillwind.operators.ordering import number_rows
from tillwind.operators.sizing import get_shuffle_partitions
from tillwind.operators.skew import join_lookup
from tillwind.sources.workspace import create_small_dataframe, tabled

LATENT_FACTORS = 12
PREFERENCE_CLUSTERS = 16

# Weight of the global popularity prior in each cluster's ranking, as a number of customers.
_PRIOR_CUSTOMERS = 40
# Candidate ranks are searched in blocks of this size, with one row per customer and block.
_RANKS_PER_BLOCK = 256
_SEED = 1


def recommend_products(purchases: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each customer's ``top_k`` unpurchased products, ranked by ``pick_rank``."""
    interactions = tabled(purchases.select("customer_id", "product_id").distinct())
    if interactions.isEmpty():
        return interactions.selectExpr("customer_id", "0 AS pick_rank", "product_id")
    # Searching the top ``depth`` ranks is enough even if every purchased product is among them.
    customers = tabled(
        _cluster_customers(interactions).withColumn("depth", col("owned") + top_k)
    )
    interactions = join_lookup(interactions, customers, ["customer_id"], "inner")
    rankings = _rank_products_per_cluster(interactions, customers)

    rank = col("place")
    purchased_ranks = (
        join_lookup(interactions, rankings, ["taste", "product_id"], "inner")
        .where("place < depth")
        .groupBy("customer_id", (rank - rank % _RANKS_PER_BLOCK).alias("start"))
        .agg(collect_list("place").alias("taken"))
    )
    block_ranks = expr(f"sequence(start, least(start + {_RANKS_PER_BLOCK}, depth) - 1)")
    candidate_ranks = F.slice(
        array_except(block_ranks, nvl("taken", array())), 1, top_k
    )
    rank_window = Window.partitionBy("customer_id").orderBy(rank)
    top_ranks = (
        customers.selectExpr(
            "*", f"explode(sequence(0, depth - 1, {_RANKS_PER_BLOCK})) AS start"
        )
        .join(purchased_ranks, ["customer_id", "start"], "left")
        .select("customer_id", "taste", explode(candidate_ranks).alias("place"))
        .withColumn("pick_rank", row_number().over(rank_window))
        .where(col("pick_rank") <= top_k)
    )
    recommendations = join_lookup(top_ranks, rankings, ["taste", "place"], "inner")
    return recommendations.select("customer_id", "pick_rank", "product_id")


def _rank_products_per_cluster(
    interactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank each cluster's products (zero-based ``place``) up to its customers' maximum ``depth``.

    Products with no buyers in a cluster are scored by global popularity alone, so they are only
    candidates if their global rank is within that depth.
    """
    spark = interactions.sparkSession
    cluster_stats = customers.groupBy("taste").agg(F.max("depth"), count("*")).collect()
    max_depths = create_map(*(lit(value) for row in cluster_stats for value in row[:2]))
    prior_weight = _PRIOR_CUSTOMERS / sum(
        cluster_size for *_, cluster_size in cluster_stats
    )

    buyer_counts = tabled(
        interactions.groupBy("taste", "product_id").agg(count("*").alias("own_buyers"))
    )
    products = buyer_counts.groupBy("product_id").agg(
        F.sum("own_buyers").alias("buyers"),
        map_from_entries(collect_list(struct("taste", "own_buyers"))).alias(
            "own_buyers"
        ),
    )
    eligible_clusters = map_keys(
        map_filter(max_depths, lambda _, depth: col("position") <= depth)
    )
    cluster_buyers = zeroifnull(try_element_at("own_buyers", col("taste")))
    scores = (
        number_rows(products, [desc("buyers"), "product_id"])
        .withColumn(
            "taste", explode(array_union(map_keys("own_buyers"), eligible_clusters))
        )
        .select(
            "taste",
            "product_id",
            (cluster_buyers + col("buyers") * prior_weight).alias("score"),
        )
    )
    numbered = number_rows(scores, ["taste", desc("score"), "product_id"])
    offsets = numbered.groupBy("taste").agg(F.min("position")).collect()
    return tabled(
        numbered.join(
            broadcast(
                create_small_dataframe(spark, offsets, "taste int, first bigint")
            ),
            "taste",
        )
        .selectExpr("taste", "position - first AS place", "product_id")
        .where(col("place") < max_depths[col("taste")])
    )


def _cluster_customers(interactions: DataFrame) -> DataFrame:
    """Return each customer's cluster (``taste``) and purchased product count (``owned``).

    ALS requires 32-bit IDs, so IDs are hashed. Customers whose hashes collide just share a cluster.
    """
    num_blocks = get_shuffle_partitions(interactions)
    als = ALS(
        rank=LATENT_FACTORS,
        maxIter=5,
        regParam=1.0,
        alpha=8.0,
        implicitPrefs=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=_SEED,
    )
    ratings = interactions.selectExpr(
        "hash(customer_id) AS user", "hash(product_id) AS item", "1 AS rating"
    )
    l2_norm = sqrt(aggregate("features", lit(1e-30), lambda acc, x: acc + x * x))
    unit_vector = array_to_vector(transform("features", lambda x: x / col("length")))
    factors = als.fit(ratings).userFactors.withColumn("length", l2_norm)
    embeddings = tabled(factors.select("id", unit_vector.alias("features")))
    model = KMeans(
        k=PREFERENCE_CLUSTERS, maxIter=10, seed=_SEED, predictionCol="taste"
    ).fit(embeddings)
    return (
        interactions.groupBy("customer_id")
        .agg(count("*").alias("owned"))
        .join(model.transform(embeddings), F.hash("customer_id") == col("id"))
        .select("customer_id", "owned", "taste")
    )
