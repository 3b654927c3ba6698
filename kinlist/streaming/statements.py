"""DuckDB reference queries for the streaming jobs' expected output after processing the full log.

``LatestItems`` and ``LiveLists`` reuse the reference SQL of the corresponding batch queries.
"""

from kinlist.queries.intake import SEGMENT_USAGE_SQL
from kinlist.queries.ratings import GROUP_RATINGS_SQL

DISTINCT_USAGE_SQL = f"""
SELECT segment_id, user_id, item_id, period, min(logged_at) AS first_logged_at, count(*) AS n_rows
FROM ({SEGMENT_USAGE_SQL}) GROUP BY ALL
"""

NAMED_GROUP_RATINGS_SQL = (
    f"SELECT * FROM ({GROUP_RATINGS_SQL}) WHERE topic_group IS NOT NULL"
)

SEGMENT_ACTIVITY_SQL = f"""
SELECT segment_id, logged_at::DATE AS log_day, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(*) FILTER (passed = 'Y') AS n_passed,
       count(*) FILTER (regexp_full_match(period, '[0-9]{{8}}')
                        AND period < strftime(logged_at, '%Y%m%d')) AS n_late
FROM ({SEGMENT_USAGE_SQL}) GROUP BY ALL
"""
