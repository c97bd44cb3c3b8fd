"""Recommend products purchased by similar buyers.

Matrix factorisation learns latent product factors, and buyers are clustered on the factors of the
products they bought. Products are then ranked by buyer count within each cluster. Scoring clusters
instead of individual buyers avoids a cross join of buyers and products.
"""

import numpy as np
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.models.clusters import fit_clusters
from tillflow.operators.ordered import running_count, scan
from tillflow.operators.skew import (
    hot_keys,
    lookup_join,
    slice_count,
    estimate_task_count,
)

ALS_RANK = 24
ALS_PARAMS = {"maxIter": 6, "regParam": 0.3, "alpha": 4.0}
NUM_CLUSTERS = 32
KMEANS_ITERATIONS = 10
KMEANS_TOLERANCE = 0.01

# The cluster of all buyers: the fallback when a buyer's own and nearest clusters lack candidates.
GLOBAL_CLUSTER_ID = -1


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark broadcasts neither side of a join with `df`.

    Spark estimates size from compressed files and ignores the rows added by explode, so it would
    otherwise collect tables with many rows per buyer into a single process.
    """
    return df.hint("merge")


def _with_product_factors(interactions: DataFrame) -> DataFrame:
    """Add the learned `factors` of each row's product.

    ALS requires 32-bit ids, so ids are hashed; the rare collisions only add noise. ALS also solves
    each product in a single task, so hot products are salted into several items.
    """
    salt = F.pmod(
        F.hash("uid"), slice_count(hot_keys(interactions, ["product"]), ["product"])
    )
    ratings = interactions.withColumns(
        {"user": F.hash("uid"), "item": F.hash("product", salt), "rating": F.lit(1.0)}
    )
    num_blocks = estimate_task_count(interactions.sparkSession, interactions.count())
    als = ALS(rank=ALS_RANK, implicitPrefs=True, seed=0, **ALS_PARAMS)
    model = als.setNumBlocks(num_blocks).fit(ratings)
    return lookup_join(
        ratings, _hint_shuffle_join(model.itemFactors.toDF("item", "factors")), ["item"]
    )


def _find_nearest_clusters(centroids: np.ndarray) -> list[int]:
    distances = np.linalg.norm(centroids[:, None] - centroids, axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances.argmin(axis=1).tolist()


def taste_groups(interactions: DataFrame) -> DataFrame:
    """Return each buyer's cluster (`group`) and `products` count from distinct `uid, product` rows.

    `next_group` is the nearest other cluster by centroid distance.
    """
    product_count = F.count("*").alias("products")
    if interactions.isEmpty():
        return (
            interactions.groupBy("uid")
            .agg(product_count)
            .selectExpr("*", "0 AS group", "0 AS next_group")
        )
    embedding = F.array(*(F.sum(F.col("factors")[dim]) for dim in range(ALS_RANK)))
    embeddings = (
        _with_product_factors(interactions)
        .groupBy("uid")
        .agg(product_count, embedding.alias("taste"))
    )
    buyers = Normalizer(inputCol="taste", outputCol="features").transform(
        storage.materialize(embeddings, "tastes").withColumn(
            "taste", array_to_vector(F.col("taste"))
        )
    )
    model = fit_clusters(buyers, NUM_CLUSTERS, KMEANS_ITERATIONS, KMEANS_TOLERANCE)
    cluster = F.col("prediction")
    nearest_cluster = F.lit(_find_nearest_clusters(np.array(model.clusterCenters())))[
        cluster
    ].alias("next_group")
    return model.transform(buyers).select(
        "uid", "products", cluster.alias("group"), nearest_cluster
    )


def _rank_products(interactions: DataFrame, buyers: DataFrame) -> DataFrame:
    """Rank products within each cluster by descending buyer count, with `rank` starting at 1."""
    counts = (
        lookup_join(interactions, _hint_shuffle_join(buyers), ["uid"])
        .withColumn("group", F.explode(F.array("group", F.lit(GLOBAL_CLUSTER_ID))))
        .groupBy("group", "product")
        .agg(
            (-F.count("*")).alias("most_bought"),
            F.xxhash64("product").alias("tie_break"),
        )
    )
    materialized = storage.materialize(counts, "group-products")
    ranked = scan(
        materialized, ["group"], ["most_bought", "tie_break"], rank=running_count()
    )
    return ranked.select("group", "rank", "product")


def _candidate_ranks(buyers: DataFrame, rankings: DataFrame, top_k: int) -> DataFrame:
    """Generate `group, rank` join keys per buyer, with fallback clusters if theirs may run short."""
    lengths = dict(rankings.groupBy("group").count().collect())
    ranking_length = F.lit(
        [lengths.get(cluster, 0) for cluster in range(NUM_CLUSTERS)]
    )[F.col("group")]
    # For a buyer with n products, the first n + top_k ranks always include top_k new products.
    max_rank = F.col("products") + top_k
    with_fallbacks = F.array("group", "next_group", F.lit(GLOBAL_CLUSTER_ID))
    clusters = F.when(max_rank <= ranking_length, F.array("group")).otherwise(
        with_fallbacks
    )
    return buyers.select(
        "uid",
        F.posexplode(clusters).alias("choice", "group"),
        F.explode(F.sequence(F.lit(1), max_rank)).alias("rank"),
    )


def recommend(purchases: DataFrame, top_k: int) -> DataFrame:
    """Return up to `top_k` ranked products per buyer, excluding those they already bought."""
    interactions = storage.materialize(
        purchases.select("uid", "product").dropna().distinct(), "bought"
    )
    buyers = storage.materialize(taste_groups(interactions), "taste-groups")
    rankings = _rank_products(interactions, buyers)
    candidates = _candidate_ranks(buyers, rankings, top_k)
    preference = F.min(F.struct("choice", "rank")).alias("preference")
    return (
        lookup_join(candidates, _hint_shuffle_join(rankings), ["group", "rank"])
        .groupBy("uid", "product")
        .agg(preference)
        .join(_hint_shuffle_join(interactions), ["uid", "product"], "left_anti")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("uid").orderBy("preference")),
        )
        .filter(F.col("place") <= top_k)
        .select("uid", "place", "product")
    )
