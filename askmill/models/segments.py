"""Segment users with k-means on question count, answer count and total score."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, greatest, lit, log1p

from askmill.sources.scratch import Checkpoint


def segment_users(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Assign each user a ``segment``, numbered from 0 for the least active.

    The features are long-tailed, so they are log-transformed. Most users share their feature vector with many
    others, so the model is fitted to the distinct vectors, weighted by user count.
    """
    feature_cols = ["questions", "answers", "total_score"]
    total_score = (col("question_score") + col("answer_score")).alias("total_score")
    users = Checkpoint(
        profiles.select("user_id", "questions", "answers", total_score)
    ).frame
    log_features = array(*(log1p(greatest(name, lit(0))) for name in feature_cols))
    weighted_points = users.groupBy(log_features.alias("point")).count()
    if weighted_points.count() < 2:
        return users.withColumn("segment", lit(0))

    k_means = KMeans(k=num_segments, weightCol="count", maxIter=60, tol=0.01, seed=0)
    model = k_means.fit(
        weighted_points.withColumn("features", array_to_vector(col("point")))
    )
    activity = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment = (array_position(lit(clusters_by_activity), col("prediction")) - 1).cast(
        "int"
    )
    predictions = model.transform(
        users.withColumn("features", array_to_vector(log_features))
    )
    return predictions.select("user_id", *feature_cols, segment.alias("segment"))
