"""User segmentation by clustering latent factors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from earshot.functions.vectors import l2_normalize
from earshot.models.factors import FactorModel
from earshot.sources.scratch import materialize


def segment_users(model: FactorModel, n_segments: int = 10) -> DataFrame:
    """Cluster users with k-means, returning ``user_id, n_items, direction, segment`` and ``distance`` to the centroid.

    Vectors are L2-normalized first, because their magnitude reflects listening volume rather than taste.
    """
    users = materialize(
        l2_normalize(model.users, "features").selectExpr(
            "user_id",
            "n_pairs AS n_items",
            "CAST(features AS array<float>) AS direction",
        )
    )
    if users.isEmpty():
        return users.selectExpr("*", "0 AS segment", "0.0d AS distance")
    points = users.select(array_to_vector(col("direction")).alias("features"))
    centroids = (
        KMeans(k=n_segments, seed=model.settings.seed).fit(points).clusterCenters()
    )
    squared_distances = [
        expr(
            " + ".join(
                f"pow(direction[{i}] - ({x!r}d), 2)"
                for i, x in enumerate(centroid.tolist())
            )
        )
        for centroid in centroids
    ]
    return users.withColumn("squared", array(*squared_distances)).selectExpr(
        *users.columns,
        "int(array_position(squared, array_min(squared)) - 1) AS segment",
        "sqrt(array_min(squared)) AS distance",
    )
