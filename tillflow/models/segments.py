"""Segment buyers by purchase frequency and average spend."""

import sys

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.models.clusters import fit_clusters
from tillflow.operators.spend import filter_valid_purchases

MAX_ITERATIONS = 50
# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.005

# K-means can converge to a poor local optimum, such as a segment with a single outlier. Restart
# until the unexplained variance ratio is at most this value; k=4 gives 0.36 on Gaussian data.
MAX_STARTS = 5
ACCEPTABLE_COST_RATIO = 0.38


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, total_variance: float
) -> KMeansModel:
    models = []
    for seed in range(MAX_STARTS):
        models.append(
            fit_clusters(points, num_segments, MAX_ITERATIONS, TOLERANCE, seed)
        )
        if models[-1].summary.trainingCost <= ACCEPTABLE_COST_RATIO * total_variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def segment_buyers(purchases: DataFrame, num_segments: int) -> DataFrame:
    """Cluster buyers on the standardised log count and log mean of their positive amounts.

    Segments are numbered from 0 in ascending order of purchase frequency.
    """
    buyer_stats = (
        filter_valid_purchases(purchases)
        .filter(F.col("amount") > 0)
        .groupBy("uid")
        .agg(F.count("*").alias("purchases"), F.avg("amount").alias("average"))
    )
    buyers = storage.materialize(buyer_stats, "buyers")
    features = [
        F.log("purchases"),
        F.log(F.least("average", F.lit(sys.float_info.max))),
    ]
    moments = buyers.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return buyers.withColumn("segment", F.lit(0))
    scaled_features = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, moments)
    ]
    points = buyers.withColumn("features", array_to_vector(F.array(scaled_features)))
    num_varying_features = sum(1 for _, stddev in moments if stddev)
    model = _fit_best_kmeans(
        points, num_segments, buyers.count() * num_varying_features
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[F.col("prediction")].alias("segment")
    return model.transform(points).select(*buyers.columns, segment)
