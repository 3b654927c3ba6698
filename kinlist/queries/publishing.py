"""Queries that publish lists outside the nightly job, for the largest segment and for reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlist.plans import nightly
from kinlist.plans.inputs import Inputs
from kinlist.queries.common import RUN_DATE, resolve_run_folders
from kinlist.queries.lists import STORED_VECTOR_LISTS_SQL


def largest_segment_recommendations(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    run_date: str = RUN_DATE,
) -> DataFrame:
    """Train a model and publish lists for the largest segment, which the nightly job skips."""
    base = resolve_run_folders(spark, base, run_date).base
    return nightly.publish_largest_segments(
        spark, base, run_date, inputs=Inputs.from_parquet(spark, data_dir)
    )


def segment_rerun_overwrite(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    run_date: str = RUN_DATE,
    list_length: int = 20,
) -> DataFrame:
    """Run the nightly job, rerun one segment with shorter lists and summarize the output.

    The rerun overwrites the segment with the most published rows.
    """
    inputs = Inputs.from_parquet(spark, data_dir)
    folders = resolve_run_folders(spark, base, run_date)
    sources = {"inputs": inputs, "item_vectors": inputs.raw("item_vectors")}
    published = nightly.run_nightly(spark, folders.base, run_date, **sources)
    top_segment = (
        published.groupBy("segment_id")
        .count()
        .orderBy(F.desc("count"), "segment_id")
        .first()
    )
    segment_id = top_segment.segment_id if top_segment else None
    if segment_id is not None:
        nightly.rerun_segment(
            spark, folders.base, run_date, segment_id, list_length, **sources
        )
    was_rerun = F.col("segment_id").eqNullSafe(segment_id).alias("was_rerun")
    return (
        nightly.summarize_output(spark, folders)
        .filter("n_rows > 0")
        .select("segment_id", "grade", "n_rows", "n_users", "max_rank", was_rerun)
    )


SEGMENT_RERUN_OVERWRITE_SQL = f"""
WITH published AS ({STORED_VECTOR_LISTS_SQL}), marked AS (
    SELECT *, segment_id = (SELECT segment_id FROM published GROUP BY segment_id
                            ORDER BY count(*) DESC, segment_id LIMIT 1) AS was_rerun
    FROM published
)
SELECT segment_id, grade, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       max(reco_rank) AS max_rank, was_rerun
FROM marked WHERE reco_rank <= 20 OR NOT was_rerun GROUP BY ALL
"""
