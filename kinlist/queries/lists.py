"""Queries that build candidates and recommendation lists from stored models without publishing."""

from pyspark.sql import DataFrame, SparkSession

from kinlist.operators import lists, rankings, similarity
from kinlist.operators.history import build_history_lists
from kinlist.plans import fallback
from kinlist.plans.inputs import Inputs
from kinlist.plans.serving import Serving
from kinlist.queries.catalog import GRADE_CATALOG_SQL
from kinlist.queries.common import GRADES_SQL, MEMBERS_SQL, TAKEN_SQL
from kinlist.queries.intake import SEGMENT_USAGE_SQL
from kinlist.queries.ratings import SERVED_RATINGS_SQL
from kinlist.queries.recency import MOST_RECENT_ITEM_SQL
from kinlist.queries.segments import SEGMENT_GRADE_WORKLIST_SQL
from kinlist.queries.similarity import ITEM_COSINE_SQL, ITEM_TOP_NEIGHBOURS_SQL
from kinlist.settings import ITEM_NEIGHBOURS, LIST_LENGTH, ServingRules

_CANDIDATE_COLUMNS = [
    *lists.LIST,
    "candidate_rank",
    "recent_item",
    "reco_item",
    "reco_value",
    "topic_id",
]
_LIST_WINDOW_SQL = "PARTITION BY segment_id, grade, user_id ORDER BY round(reco_value, 9) DESC, reco_item"


def _top_150_sql(candidates_sql: str) -> str:
    return f"""
    SELECT segment_id, grade, user_id, recent_item, reco_item, reco_value,
           (row_number() OVER ({_LIST_WINDOW_SQL}))::INTEGER AS reco_rank
    FROM ({candidates_sql}) QUALIFY reco_rank <= 150
    """


def recent_item_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank allowed items by similarity to each served user's latest item, once per item topic."""
    return (
        Serving(Inputs.from_parquet(spark, data_dir))
        .candidates()
        .select(*_CANDIDATE_COLUMNS)
    )


RECENT_ITEM_CANDIDATES_SQL = f"""
SELECT segment_id, grade, user_id,
       (row_number() OVER ({_LIST_WINDOW_SQL}, topic_id))::INTEGER AS candidate_rank,
       recent_item, reco_item, reco_value, topic_id
FROM (
    SELECT segment_id, grade, user_id, item_id AS recent_item, other_item AS reco_item,
           cosine AS reco_value
    FROM ({MOST_RECENT_ITEM_SQL})
    JOIN ({SEGMENT_GRADE_WORKLIST_SQL}) USING (segment_id)
    JOIN ({ITEM_COSINE_SQL}) USING (segment_id, item_id)
)
JOIN (SELECT grade, item_id AS reco_item, topic_id FROM ({GRADE_CATALOG_SQL}))
USING (grade, reco_item)
"""


def untaken_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates whose topic the user has not taken, preserving their original ranks."""
    serving = Serving(Inputs.from_parquet(spark, data_dir))
    return serving.candidates(untaken_only=True).select(*_CANDIDATE_COLUMNS)


UNTAKEN_CANDIDATES_SQL = f"""
SELECT * FROM ({RECENT_ITEM_CANDIDATES_SQL}) ANTI JOIN ({TAKEN_SQL}) USING (user_id, topic_id)
"""


def stored_vector_lists(
    spark: SparkSession, data_dir: str, rules: ServingRules = ServingRules()
) -> DataFrame:
    """Build the nightly recommendation lists from the stored vectors as a dry run."""
    return lists.explode_lists(
        Serving(Inputs.from_parquet(spark, data_dir), rules).lists()
    )


STORED_VECTOR_LISTS_SQL = _top_150_sql(UNTAKEN_CANDIDATES_SQL)


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nightly lists by approximate search, still excluding disallowed and taken items."""
    return stored_vector_lists(spark, data_dir, ServingRules(approximate=True))


def own_grade_distinct_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nightly lists for each user's own grade only, deduplicated by item."""
    rules = ServingRules(own_grade_only=True, distinct_items=True)
    return stored_vector_lists(spark, data_dir, rules)


OWN_GRADE_DISTINCT_LISTS_SQL = _top_150_sql(f"""
SELECT DISTINCT * EXCLUDE (candidate_rank, topic_id)
FROM ({UNTAKEN_CANDIDATES_SQL}) SEMI JOIN ({GRADES_SQL}) USING (user_id, grade)
""")


def segment_popular_items(
    spark: SparkSession, data_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Return the top allowed items for each segment and grade, ranked by distinct user count."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return rankings.popular_items(
        inputs.usage, inputs.members, Serving(inputs).offers, list_length
    )


SEGMENT_POPULAR_ITEMS_SQL = f"""
SELECT segment_id, grade,
       (row_number() OVER (PARTITION BY segment_id, grade ORDER BY n_users DESC, item_id))::INTEGER
           AS popularity_rank,
       item_id, n_users
FROM (SELECT segment_id, grade, item_id, count(DISTINCT user_id) AS n_users
      FROM ({SEGMENT_USAGE_SQL}) JOIN ({GRADE_CATALOG_SQL}) USING (item_id) GROUP BY ALL)
QUALIFY popularity_rank <= 150
"""


def lists_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lists for members of all segments, using popular items if no similar items exist."""
    return fallback.lists_with_fallback(Inputs.from_parquet(spark, data_dir))


LISTS_WITH_FALLBACK_SQL = f"""
WITH personal AS ({OWN_GRADE_DISTINCT_LISTS_SQL}), open_items AS (
    SELECT DISTINCT segment_id, grade, user_id, popularity_rank, item_id
    FROM (SELECT * FROM ({MEMBERS_SQL}) JOIN ({GRADES_SQL}) USING (user_id)
          ANTI JOIN personal USING (segment_id, grade, user_id))
    JOIN ({SEGMENT_POPULAR_ITEMS_SQL}) USING (segment_id, grade)
    JOIN ({GRADE_CATALOG_SQL}) USING (grade, item_id)
    ANTI JOIN ({TAKEN_SQL}) USING (user_id, topic_id)
)
SELECT segment_id, grade, user_id, reco_rank, reco_item, 'similar' AS source FROM personal
UNION ALL
SELECT segment_id, grade, user_id,
       (row_number() OVER (PARTITION BY segment_id, grade, user_id
                           ORDER BY popularity_rank))::INTEGER,
       item_id, 'popular'
FROM open_items
"""


def history_based_lists(
    spark: SparkSession, data_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Rank the neighbours of each user's rated items by total rating-weighted similarity."""
    serving = Serving(Inputs.from_parquet(spark, data_dir))
    item_vectors = serving.served(serving.inputs.item_vectors())
    nonzero_vectors = similarity.select_nonzero_vectors(
        item_vectors, "item_id", ["segment_id"]
    )
    neighbours = similarity.find_nearest_matches(
        nonzero_vectors, ["segment_id"], ITEM_NEIGHBOURS
    )
    return build_history_lists(serving.ratings, neighbours, list_length)


HISTORY_BASED_LISTS_SQL = f"""
WITH weights AS (
    SELECT segment_id, user_id, item_id, max(rating) AS weight
    FROM ({SERVED_RATINGS_SQL}) GROUP BY ALL
), supported AS (
    SELECT segment_id, user_id, other_item AS item_id, sum(weight * cosine) AS score,
           count(*) AS n_sources
    FROM weights JOIN ({ITEM_TOP_NEIGHBOURS_SQL}) USING (segment_id, item_id)
    GROUP BY segment_id, user_id, other_item
)
SELECT segment_id, user_id,
       (row_number() OVER (PARTITION BY segment_id, user_id
                           ORDER BY round(score, 9) DESC, item_id))::INTEGER AS reco_rank,
       item_id AS reco_item, score, n_sources
FROM supported ANTI JOIN weights USING (segment_id, user_id, item_id) QUALIFY reco_rank <= 150
"""
