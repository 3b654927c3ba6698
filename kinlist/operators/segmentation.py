"""User segmentation: k-means on each user's distribution of topics across topic groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.runtime import checkpoint, create_literal_df, materialize_lookup

N_SEGMENTS = 12
MAX_ITERATIONS = 20

_RESULT = "user_id bigint, segment_no int, n_groups int, distance double"


def cluster_users(
    topic_counts: DataFrame, n_segments: int = N_SEGMENTS, seed: int = 17
) -> DataFrame:
    """Cluster users by their (user_id, topic_group, n_topics) rows.

    Returns each user's ``segment_no``, their number of topic groups as ``n_groups``, and the
    Euclidean ``distance`` from their profile to the centroid of their segment.
    """
    user_groups = checkpoint(
        topic_counts.filter("topic_group IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.expr(
                "flatten(collect_list(array_repeat(topic_group, int(n_topics)))) AS groups"
            ),
            F.expr("int(count(*)) AS n_groups"),
        )
    )
    if user_groups.isEmpty():
        return create_literal_df(topic_counts.sparkSession, [], _RESULT)

    # Profiles are sparse vectors. The vocabulary is uncapped so every topic group gets a dimension.
    vectorizer = CountVectorizer(
        inputCol="groups", outputCol="counts", vocabSize=2**31 - 1
    )
    normalizer = Normalizer(p=1.0, inputCol="counts", outputCol="features")
    profiles = normalizer.transform(vectorizer.fit(user_groups).transform(user_groups))
    profiles = checkpoint(profiles.select("user_id", "n_groups", "features"))
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="segment_no"
    )
    assigned = kmeans.fit(profiles).transform(profiles)
    # The fitted centroids lag the final assignment by one iteration, so recompute them.
    centroid = vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    centroids = materialize_lookup(assigned.groupBy("segment_no").agg(centroid))
    diffs = F.zip_with(vector_to_array("features"), "mean", lambda x, mean: x - mean)
    distance = F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x * x))
    return assigned.join(centroids, "segment_no").select(
        "user_id", "segment_no", "n_groups", distance.alias("distance")
    )
