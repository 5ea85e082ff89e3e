"""DuckDB reference queries for cross-checking the graph results expressible in plain SQL."""

from kithwork.functions.sql import TIMED_LINKS

FOLLOW_CASCADES = f"""
    WITH RECURSIVE links AS ({TIMED_LINKS}),
    sources AS (
        SELECT a.followee_id AS page_id, a.follower_id AS user_id,
               first(c.follower_id ORDER BY c.follow_time DESC, c.follower_id) AS source_id
        FROM links a
        LEFT JOIN links b ON b.follower_id = a.follower_id AND b.follow_time < a.follow_time
        LEFT JOIN links c ON c.follower_id = b.followee_id AND c.followee_id = a.followee_id
            AND c.follow_time < a.follow_time
        GROUP BY ALL),
    chains AS (
        SELECT *, user_id AS root_id, 0 AS depth FROM sources WHERE source_id IS NULL
        UNION ALL
        SELECT s.*, root_id, depth + 1
        FROM chains c JOIN sources s ON s.page_id = c.page_id AND s.source_id = c.user_id)
    FROM chains"""
