"""DuckDB reference queries for validating the final output of each streaming job."""

from kithwork.functions.sql import ONE_WAY_EDGES, span, trim
from kithwork.ingest.sql import LOAD_ACTIVITY
from kithwork.operators.sql import PAGE_ACCESS_COUNTS

STREAM_ACTIVITY_INGEST = f"SELECT DISTINCT * EXCLUDE (line_id) FROM ({LOAD_ACTIVITY})"

STREAM_TOP_PAGES = f"""
    SELECT CAST(row_number() OVER (ORDER BY n_accesses DESC, page_id) AS INT) AS place, page_id,
           coalesce({trim("nickname")}, 'UNKNOWN') AS nickname,
           coalesce({trim("job_title")}, 'UNKNOWN') AS job_title, n_accesses
    FROM ({PAGE_ACCESS_COUNTS}) LEFT JOIN user_profiles USING (page_id)
    ORDER BY place LIMIT 10"""

STREAM_USER_ACTIVITY = """
    SELECT by_who AS user_id, count(DISTINCT action_id) AS n_actions,
           count(DISTINCT what_page) AS n_pages, max(action_time) AS last_time
    FROM activity_log WHERE by_who IS NOT NULL GROUP BY by_who"""

STREAM_INACTIVITY_SPELLS = """
    SELECT by_who AS user_id, action_time AS last_time,
           lead(action_time) OVER (PARTITION BY by_who ORDER BY action_time) AS returned_at
    FROM (SELECT DISTINCT by_who, action_time FROM activity_log)
    WHERE by_who IS NOT NULL AND action_time IS NOT NULL
    QUALIFY returned_at - last_time >= 2160 OR (returned_at IS NULL AND last_time <= 997840)"""

STREAM_REGION_TRAFFIC = f"""
    SELECT {span("action_time", 24)} AS day_no, coalesce(region_code, 0) AS region_code,
           count(*) AS n_actions, count(DISTINCT by_who) AS n_users
    FROM activity_log LEFT JOIN user_profiles ON page_id = by_who
    WHERE action_time IS NOT NULL GROUP BY 1, 2"""

STREAM_ONE_WAY_FOLLOWS = f"""
    SELECT follower_id, followee_id, min(follow_time) AS first_time
    FROM ({ONE_WAY_EDGES}) JOIN follow_edges USING (follower_id, followee_id) GROUP BY ALL"""

STREAM_VISITS_AFTER_FOLLOW = """
    SELECT DISTINCT rel_id, action_id, follower_id, followee_id,
           action_time - follow_time AS hours_after
    FROM follow_edges JOIN activity_log ON by_who = follower_id AND what_page = followee_id
    WHERE hours_after BETWEEN 0 AND 24"""
