"""Impute vectors for cold-start items from other items with the same topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.functions.vectors import is_nonzero

_ITEM_KEYS = ["segment_id", "item_id"]


def impute_item_vectors(
    item_vectors: DataFrame, item_topics: DataFrame, width: int
) -> DataFrame:
    """Return (segment_id, item_id, features, n_sources) for mapped items a segment's model lacks.

    ``item_topics`` holds distinct (item_id, topic_id) pairs. The imputed vector is the mean over
    the ``n_sources`` known items that share a topic with the item, each counted once.

    Items with the same topic set are interchangeable, both as sources and as targets. Joining
    topic sets instead of items avoids a quadratic self-join on topics with many items.
    """
    known_vectors = item_vectors.filter(is_nonzero("features"))
    topic_sets = item_topics.groupBy("item_id").agg(
        F.sort_array(F.collect_set("topic_id")).alias("topics")
    )
    sets_by_topic = (
        topic_sets.select("topics")
        .distinct()
        .withColumn("topic_id", F.explode("topics"))
    )
    overlapping_sets = (
        sets_by_topic.join(
            sets_by_topic.withColumnRenamed("topics", "wanting"), "topic_id"
        )
        .select("topics", "wanting")
        .distinct()
    )
    feature_sums = F.array(
        *(F.sum(F.get("features", i).cast("double")) for i in range(width))
    )
    return (
        known_vectors.join(topic_sets, "item_id")
        .groupBy("segment_id", "topics")
        .agg(feature_sums.alias("features"), F.count("*").alias("n_sources"))
        .join(overlapping_sets, "topics")
        .groupBy("segment_id", F.col("wanting").alias("topics"))
        .agg(feature_sums.alias("sums"), F.sum("n_sources").alias("n_sources"))
        .join(topic_sets, "topics")
        .join(known_vectors, _ITEM_KEYS, "left_anti")
        .selectExpr(
            *_ITEM_KEYS,
            "transform(sums, total -> total / n_sources) AS features",
            "n_sources"
        )
    )
