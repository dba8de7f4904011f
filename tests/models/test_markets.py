import numpy as np
import pytest

from skytally.models.markets import cluster_routes
from skytally.schemas import CLEAN_OFFERS_SCHEMA, ROUTE_COLUMNS
from skytally.sources import tables
from tests.building import make_df, offer
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_routes_are_assigned_to_nearest_centroid(spark, request, data):
    routes = (
        cluster_routes(tables.clean_offers(spark, request.getfixturevalue(data)))
        .toArrow()
        .to_pandas()
    )
    features = routes.drop(columns=[*ROUTE_COLUMNS, "cluster_id"]).to_numpy()
    cluster_ids = routes.cluster_id.to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster_ids) == {0, 1, 2, 3, 4}

    centroids = np.array(
        [
            scaled_features[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(5)
        ]
    )
    nearest_cluster_ids = np.linalg.norm(
        scaled_features[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert np.mean(nearest_cluster_ids == cluster_ids) >= 0.98
    assert np.sum((scaled_features - centroids[cluster_ids]) ** 2) <= 0.6 * np.sum(
        scaled_features**2
    )


def test_one_cluster_per_distinct_feature_vector_when_fewer_than_k(spark):
    routes = cluster_routes(
        make_df(
            spark,
            CLEAN_OFFERS_SCHEMA,
            [offer("A-X", 10), offer("B-X", 10), offer("C-X", 50)],
        )
    )
    assert_rows_equal(
        routes.select("starting_airport", "cluster_id"), [("A", 0), ("B", 0), ("C", 1)]
    )
