"""K-means clustering of buyers, deterministic regardless of input partitioning and row order."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from tillflow.operators.skew import estimate_task_count


def fit_clusters(
    buyers: DataFrame, k: int, max_iter: int, tolerance: float, seed: int = 0
) -> KMeansModel:
    """Fit k-means on `uid, features` rows, sorted first as initialisation depends on row order."""
    num_partitions = estimate_task_count(buyers.sparkSession, buyers.count())
    sorted_df = buyers.repartition(num_partitions, "uid").sortWithinPartitions("uid")
    # The block solver fails if there are fewer distinct buyers than clusters.
    return KMeans(k=k, maxIter=max_iter, tol=tolerance, seed=seed, solver="row").fit(
        sorted_df
    )
