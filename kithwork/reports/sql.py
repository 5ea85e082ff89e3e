"""Reference queries in DuckDB SQL for cross-checking report results."""

from kithwork.functions.sql import ONE_WAY_EDGES, cut, trim

_PROFILES = cut("profile_lines", keep_trailing=False)
_FOLLOWS = cut("follow_lines", keep_trailing=False)
_ACTIVITY = cut("activity_lines", keep_trailing=False)


def _latest_profiles(condition: str) -> str:
    return f"""
    SELECT n[1] AS page_id, f[2] AS nickname, f[3] AS job_title, n[4] AS region_code
    FROM {_PROFILES} WHERE n[1] IS NOT NULL AND {condition}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY n[1])"""


def _inactive_users(condition: str) -> str:
    return f"""
    SELECT page_id AS user_id, {trim("nickname")} AS nickname
    FROM ({_latest_profiles("len(f) >= 2")})
    WHERE page_id IN (
        SELECT n[2] FROM {_ACTIVITY} WHERE {condition} GROUP BY ALL HAVING max(n[5]) <= 997840)"""


_OWNER = f"""
    coalesce({trim("nickname")}, 'UNKNOWN') AS nickname,
    coalesce({trim("job_title")}, 'UNKNOWN') AS job_title"""

_DIRECTED_PAIRS = f"""
    WITH known AS (SELECT * FROM ({_latest_profiles("n[4] IS NOT NULL")}) WHERE region_code <> 0),
    edges AS (
        SELECT n[2] AS follower_id, n[3] AS followee_id, count(*) AS n_lines FROM {_FOLLOWS}
        WHERE n[2] IS NOT NULL AND n[3] IS NOT NULL GROUP BY ALL)
    SELECT e.follower_id AS user_id, a.nickname, e.follower_id = e.followee_id AS is_self,
           e.n_lines AS n_made, coalesce(r.n_lines, 0) AS n_back,
           a.region_code AS region, b.region_code AS other_region
    FROM edges e
    JOIN known a ON a.page_id = e.follower_id
    LEFT JOIN known b ON b.page_id = e.followee_id
    LEFT JOIN edges r ON r.follower_id = e.followee_id AND r.followee_id = e.follower_id"""

HOBBY_FREQUENCY = f"""
    SELECT {trim("f[5]")} AS hobby, count(*) AS n_profiles
    FROM {_PROFILES} WHERE len(f) >= 5 GROUP BY ALL"""

TOP_PAGES = f"""
    WITH counts AS (
        SELECT n[3] AS page_id, count(*) AS n_accesses
        FROM {_ACTIVITY} WHERE n[3] IS NOT NULL GROUP BY ALL)
    SELECT CAST(row_number() OVER (ORDER BY coalesce(n_accesses, 0) DESC, page_id) AS INT) AS place,
           page_id, {_OWNER}
    FROM counts FULL JOIN ({_latest_profiles("len(f) >= 3")}) USING (page_id)
    ORDER BY place LIMIT 10"""

PROFILES_BY_HOBBY = f"""
    SELECT f[5] AS hobby, f[2] AS nickname, f[3] AS job_title
    FROM {_PROFILES} WHERE f[5] = 'Hockey'"""

PROFILES_BY_HOBBY_SHORT = f"""
    SELECT hobby, split_part(nickname || ' ' || job_title, ' ', 1) || '-' ||
                  split_part(nickname || ' ' || job_title, ' ', 2) AS short_label
    FROM ({PROFILES_BY_HOBBY})"""

FOLLOWING_COUNTS = f"""
    SELECT page_id, {trim("nickname")} AS nickname, count(line_id) AS n_following
    FROM ({_latest_profiles("len(f) >= 2")}) LEFT JOIN {_FOLLOWS} ON n[2] = page_id
    GROUP BY ALL"""

USER_ACTIVITY_SUMMARY = f"""
    SELECT n[2] AS user_id, count(*) AS n_actions, count(DISTINCT n[3]) AS n_pages
    FROM {cut("activity_lines")}
    WHERE len(f) >= 5 AND n[2] IS NOT NULL AND n[3] IS NOT NULL GROUP BY ALL"""

ABOVE_AVERAGE_OWNERS = f"""
    WITH counts AS (
        SELECT n[3] AS page_id, count(*) AS n_followers
        FROM {_FOLLOWS} WHERE n[3] IS NOT NULL GROUP BY ALL)
    SELECT page_id, {_OWNER}, n_followers
    FROM counts LEFT JOIN ({_latest_profiles("len(f) >= 3")}) USING (page_id)
    WHERE n_followers > (SELECT avg(n_followers) FROM counts)"""

INACTIVE_USERS = _inactive_users("n[5] IS NOT NULL")

INACTIVE_USERS_FLOOR = _inactive_users("n[5] >= 2160")

ONE_WAY_FOLLOWERS = f"""
    SELECT DISTINCT user_id, nickname FROM ({_DIRECTED_PAIRS})
    WHERE region = other_region AND (is_self OR n_back = 0)"""

ONE_WAY_FOLLOWERS_COUNTED = f"""
    SELECT DISTINCT user_id, nickname FROM ({_DIRECTED_PAIRS})
    WHERE n_made = 1 AND (
        is_self OR (region = other_region AND n_back = 0) OR (other_region IS NULL AND n_back = 1))
    """

WORD_COUNT = """
    SELECT word, count(*) AS n FROM (
        SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
        FROM text_lines WHERE line = '' OR rtrim(line, ' ') <> '')
    GROUP BY word"""

ONE_WAY_FOLLOWS_PER_USER = f"""
    SELECT follower_id AS user_id, nickname, count(*) AS n_one_way
    FROM ({ONE_WAY_EDGES}) GROUP BY ALL"""
