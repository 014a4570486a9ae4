"""K-means clustering of counties by specialty mix."""

from __future__ import annotations

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careatlas.storage.scratch import materialize


def cluster_mixes(mixes_df: DataFrame, key_col: str, k: int) -> DataFrame:
    """Add a k-means ``cluster`` column based on the ``mix`` shares. No cluster is empty given enough distinct mixes."""
    # Sort so that the seeded initialization, and therefore the result, is deterministic.
    mixes_df = materialize(mixes_df.sortWithinPartitions(key_col))
    if mixes_df.select("mix").distinct().limit(k + 1).count() <= k:
        return mixes_df.withColumn(
            "cluster", F.dense_rank().over(Window.orderBy("mix")) - 1
        )
    features_df = mixes_df.withColumn("features", array_to_vector(F.col("mix")))
    for attempt in count():
        # Each initialization step adds mixes that are not yet centroids, so retrying with more finds even the rarest.
        kmeans = KMeans(
            k=k,
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=100,
            tol=1e-3,
            predictionCol="cluster",
        )
        model = kmeans.fit(features_df)
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == k and all(cluster_sizes):
            return model.transform(features_df).drop("features")
