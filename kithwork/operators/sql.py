"""DuckDB SQL reference queries for validating the operators' results."""

from kithwork.functions.sql import (
    LINKS,
    ONE_WAY_EDGES,
    SAME_REGION_EDGES,
    TIMED_LINKS,
    span,
    trim,
)

_TIMESTAMPED_ACTIVITY = (
    "(FROM activity_log WHERE by_who IS NOT NULL AND action_time IS NOT NULL)"
)
_ACTIVE_USERS = (
    f"(SELECT by_who FROM {_TIMESTAMPED_ACTIVITY} WHERE action_time > 997840)"
)
_PROFILE_DEGREES = """(
    SELECT *, (SELECT count(*) FROM follow_edges WHERE followee_id = page_id) AS n_followers,
              (SELECT count(*) FROM follow_edges WHERE follower_id = page_id) AS n_following
    FROM user_profiles)"""


def _row_number_sql(partition_by: str, order_by: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INT) AS place"


PAGE_ACCESS_COUNTS = """
    SELECT what_page AS page_id, count(*) AS n_accesses
    FROM activity_log WHERE what_page IS NOT NULL GROUP BY ALL"""

TOP_PAGES_BY_REGION = f"""
    WITH counts AS (
        SELECT region_code, what_page, count(*) AS n_accesses
        FROM activity_log JOIN user_profiles ON page_id = by_who
        WHERE region_code <> 0 AND what_page IS NOT NULL GROUP BY ALL)
    SELECT c.region_code, {_row_number_sql("c.region_code", "n_accesses DESC, what_page")},
           what_page AS page_id, coalesce({trim("nickname")}, 'UNKNOWN') AS nickname, n_accesses
    FROM counts c LEFT JOIN user_profiles ON page_id = what_page QUALIFY place <= 10"""

TRENDING_PAGES = f"""
    WITH weekly AS (
        SELECT {span("action_time", 168)} AS week_no, what_page AS page_id, count(*) AS n_accesses
        FROM activity_log WHERE what_page IS NOT NULL AND action_time IS NOT NULL GROUP BY ALL),
    gains AS (
        SELECT w.*, w.n_accesses - coalesce(p.n_accesses, 0) AS gain
        FROM weekly w LEFT JOIN weekly p ON p.page_id = w.page_id AND p.week_no = w.week_no - 1)
    SELECT week_no, {_row_number_sql("week_no", "gain DESC, page_id")}, page_id, n_accesses, gain
    FROM gains WHERE gain > 0 QUALIFY place <= 10"""

IN_DEGREES = """
    SELECT followee_id AS page_id, count(*) AS n_followers
    FROM follow_edges WHERE followee_id IS NOT NULL GROUP BY ALL"""

FOLLOWER_COUNTS = f"""
    SELECT page_id, {trim("nickname")} AS nickname, n_followers FROM {_PROFILE_DEGREES}"""

AVERAGE_FOLLOWERS = """
    SELECT count(followee_id) AS n_edges, count(DISTINCT followee_id) AS n_owners,
           n_edges / nullif(n_owners, 0) AS avg_followers
    FROM follow_edges"""

ABOVE_AVERAGE_OWNERS_ALL = f"""
    SELECT page_id, {trim("nickname")} AS nickname, {trim("job_title")} AS job_title, n_followers
    FROM {_PROFILE_DEGREES} QUALIFY n_followers > avg(n_followers) OVER ()"""

DEGREE_DISTRIBUTION = f"""
    SELECT direction, degree, count(*) AS n_profiles, share_at_least FROM (
        SELECT *, cume_dist() OVER (PARTITION BY direction ORDER BY degree DESC) AS share_at_least
        FROM (
            SELECT 'in' AS direction, n_followers AS degree FROM {_PROFILE_DEGREES}
            UNION ALL SELECT 'out', n_following FROM {_PROFILE_DEGREES}))
    GROUP BY ALL"""

FOLLOWER_GROWTH = f"""
    SELECT *, CAST(sum(n_new) OVER (PARTITION BY page_id ORDER BY period_no) AS BIGINT) AS n_total
    FROM (
        SELECT followee_id AS page_id, {span("follow_time", 720)} AS period_no, count(*) AS n_new
        FROM ({TIMED_LINKS}) GROUP BY ALL)"""

FOLLOW_BURSTS = f"""
    WITH links AS ({TIMED_LINKS}),
    days AS (
        SELECT s.follower_id AS user_id, s.follow_time AS burst_start, count(*) AS peak_follows
        FROM (SELECT DISTINCT follower_id, follow_time FROM links) s
        JOIN links l ON l.follower_id = s.follower_id
                    AND l.follow_time BETWEEN s.follow_time AND s.follow_time + 23
        GROUP BY ALL)
    SELECT * FROM days WHERE peak_follows >= 20
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY peak_follows DESC, burst_start) = 1"""

ADJACENCY_LISTS = """
    WITH edges AS (FROM follow_edges WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL),
    made AS (SELECT follower_id AS user_id, list(followee_id) AS ids FROM edges GROUP BY ALL),
    received AS (SELECT followee_id AS user_id, list(follower_id) AS ids FROM edges GROUP BY ALL)
    SELECT user_id, list_sort(coalesce(made.ids, [])) AS following_ids,
           list_sort(coalesce(received.ids, [])) AS follower_ids
    FROM made FULL JOIN received USING (user_id)"""

PAIR_EDGE_COUNTS = """
    SELECT least(follower_id, followee_id) AS lo_id, greatest(follower_id, followee_id) AS hi_id,
           count(*) AS n_edges, count(DISTINCT follower_id) AS n_directions
    FROM follow_edges WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL GROUP BY ALL"""

MUTUAL_FOLLOWS = """
    WITH firsts AS (
        SELECT follower_id, followee_id, min(follow_time) AS hour FROM follow_edges GROUP BY ALL)
    SELECT a.follower_id AS lo_id, a.followee_id AS hi_id,
           CASE WHEN a.hour >= b.hour THEN a.hour WHEN a.hour < b.hour THEN b.hour END
               AS mutual_since,
           abs(a.hour - b.hour) AS hours_to_return
    FROM firsts a JOIN firsts b ON a.follower_id = b.followee_id AND a.followee_id = b.follower_id
    WHERE a.follower_id < a.followee_id"""

SAME_REGION_FOLLOWS = SAME_REGION_EDGES

ONE_WAY_FOLLOWS = ONE_WAY_EDGES

ONE_WAY_RULE_DIFFERENCES = f"""
    WITH edges AS (SELECT follower_id, followee_id, count(*) AS n FROM follow_edges GROUP BY ALL),
    known AS (FROM user_profiles WHERE region_code <> 0),
    named AS (
        SELECT follower_id, 'links' AS rule FROM ({ONE_WAY_EDGES})
        UNION ALL
        SELECT e.follower_id, 'counted' FROM edges e
        JOIN known a ON a.page_id = e.follower_id
        LEFT JOIN known b ON b.page_id = e.followee_id
        LEFT JOIN edges r ON r.follower_id = e.followee_id AND r.followee_id = e.follower_id
        WHERE e.n = 1 AND (a.page_id = b.page_id OR (a.region_code = b.region_code AND r.n IS NULL)
                           OR (b.page_id IS NULL AND r.n = 1)))
    SELECT follower_id AS user_id, min(rule) AS only_rule, count(*) AS n_pairs
    FROM named GROUP BY follower_id HAVING count(DISTINCT rule) = 1"""

REGION_FOLLOW_MATRIX = f"""
    WITH links AS ({LINKS})
    SELECT coalesce(a.region_code, 0) AS follower_region,
           coalesce(b.region_code, 0) AS followee_region,
           count(*) AS n_links, count(r.follower_id) AS n_returned,
           n_returned / n_links AS returned_share
    FROM links l
    LEFT JOIN links r ON r.follower_id = l.followee_id AND r.followee_id = l.follower_id
    LEFT JOIN user_profiles a ON a.page_id = l.follower_id
    LEFT JOIN user_profiles b ON b.page_id = l.followee_id
    GROUP BY 1, 2"""

LAST_ACTIVITY = f"""
    SELECT by_who AS user_id, max(action_time) AS last_time FROM {_TIMESTAMPED_ACTIVITY} GROUP BY ALL"""

INACTIVE_USERS_ALL = f"""
    SELECT page_id AS user_id, {trim("nickname")} AS nickname
    FROM user_profiles WHERE page_id NOT IN {_ACTIVE_USERS}"""

INACTIVE_FOLLOWER_SHARE = f"""
    SELECT followee_id AS page_id, count(*) AS n_followers,
           count(*) FILTER (follower_id NOT IN {_ACTIVE_USERS}) AS n_inactive,
           n_inactive / n_followers AS inactive_share
    FROM ({LINKS}) GROUP BY followee_id"""

INACTIVITY_BY_REGION_HOBBY = f"""
    SELECT CASE grouping(region_code, hobby) WHEN 0 THEN 'region_hobby' WHEN 1 THEN 'region'
                WHEN 2 THEN 'hobby' ELSE 'all' END AS grain,
           region_code, hobby, count(*) AS n_profiles, count(*) FILTER (inactive) AS n_inactive
    FROM (
        SELECT coalesce(region_code, 0) AS region_code, coalesce({trim("hobby")}, '') AS hobby,
               page_id NOT IN {_ACTIVE_USERS} AS inactive
        FROM user_profiles)
    GROUP BY CUBE (region_code, hobby) HAVING count(*) > 0"""

ACTIVITY_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, action_time - lag(action_time) OVER (PARTITION BY by_who ORDER BY action_time)
                      AS gap
        FROM (SELECT DISTINCT * FROM {_TIMESTAMPED_ACTIVITY})),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY by_who ORDER BY action_time) AS no
        FROM gaps)
    SELECT by_who AS user_id, min(action_time) AS start_time, max(action_time) AS end_time,
           count(*) AS n_actions, count(DISTINCT what_page) AS n_pages
    FROM numbered GROUP BY by_who, no"""

ROLLING_ACTIVE_USERS = f"""
    WITH active AS (SELECT DISTINCT by_who, {span("action_time", 24)} AS day_no FROM {_TIMESTAMPED_ACTIVITY})
    SELECT d.day_no,
           count(DISTINCT by_who) FILTER (a.day_no = d.day_no) AS n_users_1d,
           count(DISTINCT by_who) FILTER (a.day_no > d.day_no - 30) AS n_users_30d,
           count(DISTINCT by_who) AS n_users_90d
    FROM (SELECT DISTINCT day_no FROM active) d
    JOIN active a ON a.day_no BETWEEN d.day_no - 89 AND d.day_no
    GROUP BY d.day_no"""

COHORT_RETENTION = f"""
    WITH active AS (SELECT DISTINCT by_who, {span("action_time", 720)} AS period_no FROM {_TIMESTAMPED_ACTIVITY}),
    members AS (SELECT by_who, min(period_no) AS cohort FROM active GROUP BY ALL),
    sizes AS (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY ALL)
    SELECT cohort, period_no - cohort AS periods_later, count(*) AS n_users, cohort_size,
           n_users / cohort_size AS retention
    FROM active JOIN members USING (by_who) JOIN sizes USING (cohort)
    GROUP BY cohort, period_no, cohort_size"""

FOLLOWER_VISIT_SHARE = f"""
    SELECT what_page AS page_id, count(*) AS n_visits, count(*) FILTER (follows) AS n_by_followers,
           n_by_followers / n_visits AS follower_share
    FROM (
        SELECT DISTINCT action_id, what_page, EXISTS (
            SELECT 1 FROM follow_edges
            WHERE follower_id = by_who AND followee_id = what_page AND follow_time <= action_time
        ) AS follows
        FROM {_TIMESTAMPED_ACTIVITY} WHERE what_page IS NOT NULL)
    GROUP BY what_page"""

VISIT_BEFORE_FOLLOW = """
    SELECT rel_id, action_id, action_type, follow_time - action_time AS hours_before
    FROM follow_edges LEFT JOIN activity_log
        ON by_who = follower_id AND what_page = followee_id AND action_time <= follow_time
    WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follow_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rel_id ORDER BY action_time DESC, action_id DESC) = 1"""

FOLLOW_SUGGESTIONS = f"""
    WITH links AS ({LINKS}),
    paths AS (
        SELECT a.follower_id AS user_id, b.followee_id AS suggested_id, count(*) AS n_via
        FROM links a JOIN links b ON a.followee_id = b.follower_id
        WHERE a.follower_id <> b.followee_id GROUP BY ALL)
    SELECT user_id, {_row_number_sql("user_id", "n_via DESC, suggested_id")}, suggested_id, n_via
    FROM paths ANTI JOIN links ON follower_id = user_id AND followee_id = suggested_id
    QUALIFY place <= 5"""

CO_VISITED_PAGES = f"""
    WITH visited AS (SELECT DISTINCT by_who, what_page FROM activity_log),
    shared AS (
        SELECT a.what_page AS page_id, b.what_page AS other_page_id, count(*) AS n_shared
        FROM visited a JOIN visited b USING (by_who)
        WHERE a.what_page <> b.what_page GROUP BY ALL)
    SELECT page_id, {_row_number_sql("page_id", "n_shared DESC, other_page_id")}, other_page_id, n_shared
    FROM shared WHERE n_shared >= 2 QUALIFY place <= 5"""

HOBBY_AFFINITY = f"""
    WITH fans AS (SELECT page_id, {trim("hobby")} AS hobby FROM user_profiles),
    labelled AS (
        SELECT a.hobby AS from_hobby, b.hobby AS to_hobby FROM ({LINKS})
        JOIN fans a ON a.page_id = follower_id JOIN fans b ON b.page_id = followee_id
        WHERE a.hobby <> '' AND b.hobby <> '')
    SELECT *, n_within * (SELECT count(*) FROM labelled) / nullif(n_made * n_received, 0) AS lift
    FROM (
        SELECT hobby, (SELECT count(*) FROM labelled WHERE from_hobby = hobby) AS n_made,
               (SELECT count(*) FROM labelled WHERE to_hobby = hobby) AS n_received,
               (SELECT count(*) FROM labelled WHERE from_hobby = hobby AND to_hobby = hobby)
                   AS n_within
        FROM (SELECT from_hobby AS hobby FROM labelled UNION SELECT to_hobby FROM labelled))"""

DANGLING_REFERENCES = """
    SELECT user_id, count(*) FILTER (role = 1) AS n_as_follower,
           count(*) FILTER (role = 2) AS n_as_followee,
           count(*) FILTER (role = 3) AS n_as_visitor, count(*) FILTER (role = 4) AS n_as_page
    FROM (
        SELECT follower_id AS user_id, 1 AS role FROM follow_edges
        UNION ALL SELECT followee_id, 2 FROM follow_edges
        UNION ALL SELECT by_who, 3 FROM activity_log
        UNION ALL SELECT what_page, 4 FROM activity_log)
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT page_id FROM user_profiles)
    GROUP BY user_id"""

USER_SCORECARD = f"""
    SELECT page_id, nickname, n_followers, n_following,
           (SELECT count(*) FROM activity_log WHERE by_who = page_id) AS n_actions,
           (SELECT count(*) FROM activity_log WHERE what_page = page_id) AS n_accesses,
           (SELECT count(DISTINCT what_page) FROM activity_log WHERE by_who = page_id) AS n_pages,
           (SELECT max(action_time) FROM activity_log WHERE by_who = page_id) AS last_time,
           page_id NOT IN {_ACTIVE_USERS} AS inactive,
           n_followers > avg(n_followers) OVER () AS above_average
    FROM {_PROFILE_DEGREES}"""

ACTIVITY_FEED = f"""
    SELECT follower_id AS user_id,
           CAST(row_number() OVER (
               PARTITION BY follower_id ORDER BY action_time DESC, action_id DESC) AS INT) AS place,
           action_id, by_who, what_page, action_type, action_time
    FROM ({LINKS}) JOIN (SELECT DISTINCT * FROM {_TIMESTAMPED_ACTIVITY}) ON by_who = followee_id
    QUALIFY place <= 10"""

ENGAGEMENT_FUNNEL = f"""
    WITH viewed AS (
        SELECT what_page, by_who, min(action_time) AS hour FROM {_TIMESTAMPED_ACTIVITY}
        WHERE action_type = 'glance' AND what_page IS NOT NULL GROUP BY ALL),
    engaged AS (
        SELECT what_page, by_who, min(action_time) AS hour
        FROM viewed v JOIN {_TIMESTAMPED_ACTIVITY} USING (what_page, by_who)
        WHERE action_type IN ('glance and react', 'glance and message') AND action_time >= v.hour
        GROUP BY ALL),
    subscribed AS (
        SELECT what_page, by_who, min(action_time) AS hour
        FROM engaged e JOIN {_TIMESTAMPED_ACTIVITY} USING (what_page, by_who)
        WHERE action_type = 'glance and subscribe' AND action_time >= e.hour GROUP BY ALL)
    SELECT what_page AS page_id, count(*) AS n_viewed, count(e.hour) AS n_engaged,
           count(s.hour) AS n_subscribed, n_subscribed / n_viewed AS conversion
    FROM viewed LEFT JOIN engaged e USING (what_page, by_who)
    LEFT JOIN subscribed s USING (what_page, by_who) GROUP BY what_page"""
