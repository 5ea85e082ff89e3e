"""DuckDB SQL fragments shared by the packages' ``sql`` modules.

Those modules hold exact reference queries, written for clarity rather than scale. The jobs never
run them; the tests use them to verify job output.
"""

LINKS = """
    SELECT DISTINCT follower_id, followee_id FROM follow_edges WHERE follower_id <> followee_id"""

TIMED_LINKS = """
    SELECT follower_id, followee_id, min(follow_time) AS follow_time FROM follow_edges
    WHERE follower_id <> followee_id AND follow_time IS NOT NULL GROUP BY ALL"""

SAME_REGION_EDGES = """
    SELECT DISTINCT follower_id, followee_id, a.nickname
    FROM follow_edges
    JOIN user_profiles a ON a.page_id = follower_id
    JOIN user_profiles b ON b.page_id = followee_id
    WHERE a.region_code = b.region_code AND a.region_code <> 0"""

ONE_WAY_EDGES = f"""
    SELECT * FROM ({SAME_REGION_EDGES}) e
    WHERE follower_id = followee_id OR NOT EXISTS (
        SELECT 1 FROM follow_edges r
        WHERE r.follower_id = e.followee_id AND r.followee_id = e.follower_id)"""


def trim(text: str) -> str:
    """Return a SQL expression that trims spaces and control characters from ``text``."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def span(hour: str, bucket_hours: int) -> str:
    """Return SQL for the index of the bucket of width ``bucket_hours`` that contains ``hour``."""
    return f"({hour} // {bucket_hours} - CAST({hour} % {bucket_hours} < 0 AS BIGINT))"


def cut(table: str, keep_trailing: bool = True) -> str:
    """Return a subquery that splits lines into a field list ``f`` and an integer list ``n``."""
    line_expr = "line" if keep_trailing else "rtrim(line, ',')"
    digits_expr = r"regexp_extract(x, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1)"
    return f"""(
        SELECT *, list_transform(f, lambda x: try_cast({digits_expr} AS BIGINT)) AS n
        FROM (SELECT *, string_split({line_expr}, ',') AS f FROM {table}))"""
