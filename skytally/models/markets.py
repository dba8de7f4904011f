"""Cluster routes into market types."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    when,
)

from skytally.functions.exact import mean, safe_divide
from skytally.schemas import ROUTE_COLUMNS
from skytally.storage import checkpoint_df

_FEATURE_COLUMNS = [
    "avg_total_fare",
    "avg_travel_duration",
    "avg_travel_distance",
    "non_stop_percentage",
]

# An empty cluster, or an unexplained variance ratio above this threshold, indicates a poor initialisation.
_POOR_FIT_THRESHOLD = 0.55
_MAX_INITIALISATIONS = 8


def cluster_routes(
    offers: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each route's mean fare, duration and distance, non-stop percentage and k-means ``cluster_id``.

    The four features are standardised across routes, giving equal weight to every feature and every route.
    """
    routes = checkpoint_df(
        offers.groupBy(*ROUTE_COLUMNS)
        .agg(
            mean("total_fare").alias("avg_total_fare"),
            mean("travel_duration").alias("avg_travel_duration"),
            mean("total_travel_distance").alias("avg_travel_distance"),
            safe_divide(100 * count_if("is_non_stop"), count("*")).alias(
                "non_stop_percentage"
            ),
        )
        .sortWithinPartitions(*ROUTE_COLUMNS)
    )
    features, total_sum_of_squares = _standardise_features(routes)
    distinct_points = sorted(
        row[0] for row in routes.select(features).distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        position = array_position(
            lit(distinct_points).cast("array<array<double>>"), features
        )
        return routes.withColumn("cluster_id", (position - 1).cast("int"))

    features_df = routes.withColumn("features", array_to_vector(features))
    return (
        _fit_best_kmeans(features_df, num_clusters, seed, total_sum_of_squares)
        .transform(features_df)
        .drop("features")
    )


def _standardise_features(routes: DataFrame) -> tuple[Column, float]:
    """Return the features scaled to zero mean and unit variance, and their total sum of squares."""
    stddevs = [
        when(F.min(feature) < F.max(feature), stddev_pop(feature))
        for feature in _FEATURE_COLUMNS
    ]
    route_count, means, stddevs = routes.agg(
        count("*"), array(*map(avg, _FEATURE_COLUMNS)), array(*stddevs)
    ).first()
    scaled = [
        (col(feature) - feature_mean) / stddev if stddev else lit(0.0)
        for feature, feature_mean, stddev in zip(_FEATURE_COLUMNS, means, stddevs)
    ]
    return array(*scaled), route_count * sum(map(bool, stddevs))


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, seed: int, total_sum_of_squares: float
) -> KMeansModel:
    def compute_loss(model: KMeansModel) -> tuple[int, float]:
        return (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost / total_sum_of_squares,
        )

    candidate_models = []
    for attempt in range(_MAX_INITIALISATIONS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            maxIter=200,
            tol=1e-3,
            predictionCol="cluster_id",
        ).fit(features_df)
        if compute_loss(model) <= (0, _POOR_FIT_THRESHOLD):
            return model
        candidate_models.append(model)
    return min(candidate_models, key=compute_loss)
