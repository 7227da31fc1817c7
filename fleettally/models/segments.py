"""Segment clusters by size using k-means on their CPU, node and memory usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.plans.gauges import cluster_means
from fleettally.session import materialize

# Maps each feature to the metric that is log-transformed to produce it.
FEATURE_METRICS = {
    "cpu": "clusters_cpu",
    "nodes": "clusters_nodes",
    "ram": "clusters_ram",
}

_FEATURE_COLUMNS = [f"log_{feature}" for feature in FEATURE_METRICS]
_MIN_TASKS = 4
_ROWS_PER_TASK = 500_000

# A single k-means run often converges to a poor local optimum, so keep the best of several.
_NUM_RESTARTS = 4


def segment_clusters(
    gauges: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each cluster's log-scaled sizes, k-means ``segment`` and segment centroid.

    Segments are numbered in ascending order of cluster size.
    """
    log_features = [
        F.log1p(metric).alias(f"log_{feature}")
        for feature, metric in FEATURE_METRICS.items()
    ]
    points = materialize(
        cluster_means(gauges).select("cluster_id", *log_features).dropna()
    )
    centroids = F.lit(_fit_centroids(points, num_segments, seed)).cast(
        "array<array<double>>"
    )
    distances = F.transform(centroids, _squared_distance)
    nearest_segment = (
        F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )
    centroid = centroids[F.col("segment")]
    return points.withColumn("segment", nearest_segment).withColumns(
        {f"centre_{feature}": centroid[i] for i, feature in enumerate(FEATURE_METRICS)}
    )


def _fit_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    distinct_points = points.select(*_FEATURE_COLUMNS).distinct().take(num_segments + 1)
    if len(distinct_points) <= num_segments:
        return sorted(sorted(map(list, distinct_points)), key=sum)
    # Initialization samples per partition, so partitioning and order must depend only on the data.
    vectors = (
        points.repartition(
            max(_MIN_TASKS, points.count() // _ROWS_PER_TASK), "cluster_id"
        )
        .sortWithinPartitions("cluster_id")
        .select(array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features"))
    )
    kmeans = KMeans(k=num_segments, initSteps=3, maxIter=300, tol=0.001)
    vectors.persist()
    try:
        models = [
            kmeans.setSeed(seed + restart).fit(vectors)
            for restart in range(_NUM_RESTARTS)
        ]
    finally:
        vectors.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )


def _squared_distance(centre: Column) -> Column:
    diffs = [F.col(name) - centre[i] for i, name in enumerate(_FEATURE_COLUMNS)]
    return sum(diff * diff for diff in diffs)
