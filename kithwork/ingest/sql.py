"""DuckDB reference queries for cross-checking the load, merge and export results."""

from kithwork.functions.sql import cut, trim


def _validated_lines_sql(table: str, integer_fields: dict[int, str]) -> str:
    cast_checks = " ".join(
        f"WHEN try_cast(n[{field_no}] AS {sql_type}) IS NULL THEN {field_no}"
        for field_no, sql_type in integer_fields.items()
    )
    return f"""(
        SELECT *, CASE WHEN len(f) >= 5 THEN CASE {cast_checks} END END AS bad_field,
               CASE WHEN {trim("line")} = '' THEN 'blank' WHEN len(f) < 5 THEN 'short'
                    WHEN bad_field IS NOT NULL THEN 'bad_number' END AS reason
        FROM {cut(table)})"""


def _export_lines_sql(feed: str, table: str, columns: str) -> str:
    column_names = columns.split()
    fields = ", ".join(
        f"coalesce(CAST({name} AS VARCHAR), '')" for name in column_names
    )
    return rf"""
    SELECT '{feed}' AS feed, {column_names[0]} AS record_id, concat_ws(',', {fields}) AS line
    FROM {table} WHERE len(string_split(line, ',')) = 5 AND NOT regexp_matches(line, '[\r\n]')"""


_PROFILES = _validated_lines_sql("profile_lines", {1: "BIGINT", 4: "INT"})
_FOLLOWS = _validated_lines_sql("follow_lines", dict.fromkeys([1, 2, 3, 4], "BIGINT"))
_ACTIVITY = _validated_lines_sql(
    "activity_lines", dict.fromkeys([1, 2, 3, 5], "BIGINT")
)
_ALL_LINES = (
    "(FROM profile_lines UNION ALL FROM follow_lines UNION ALL FROM activity_lines)"
)

LOAD_PROFILES = f"""
    SELECT n[1] AS page_id, f[2] AS nickname, f[3] AS job_title,
           CAST(n[4] AS INT) AS region_code, f[5] AS hobby
    FROM {_PROFILES} WHERE reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY n[1])"""

LOAD_FOLLOWS = f"""
    SELECT line_id, n[1] AS rel_id, n[2] AS follower_id, n[3] AS followee_id,
           n[4] AS follow_time, f[5] AS description
    FROM {_FOLLOWS} WHERE reason IS NULL"""

LOAD_ACTIVITY = f"""
    SELECT line_id, n[1] AS action_id, n[2] AS by_who, n[3] AS what_page,
           f[4] AS action_type, n[5] AS action_time
    FROM {_ACTIVITY} WHERE reason IS NULL"""

MALFORMED_LINES = f"""
    SELECT feed, line_id, file_name, line, reason, bad_field FROM (
        SELECT 'profiles' AS feed, * FROM {_PROFILES}
        UNION ALL SELECT 'follows', * FROM {_FOLLOWS}
        UNION ALL SELECT 'activity', * FROM {_ACTIVITY})
    WHERE reason IS NOT NULL"""

STRICT_FILE_LOAD = f"""
    SELECT file_name, count(*) AS n_lines, count(reason) AS n_invalid,
           min(line_id) FILTER (reason IS NOT NULL) AS first_invalid_line_id,
           n_invalid = 0 AS accepted, CASE WHEN accepted THEN n_lines ELSE 0 END AS n_loaded
    FROM {_FOLLOWS} GROUP BY file_name"""

MIXED_INPUT_SCAN = f"""
    SELECT file_name,
           CASE WHEN len(f) < 5 OR n[1] IS NULL THEN 'other'
                WHEN list_count([n[2], n[3], n[4]]) = 3 THEN 'follow'
                WHEN list_count([n[2], n[3], n[5]]) = 3 THEN 'activity'
                WHEN n[4] IS NOT NULL THEN 'profile' ELSE 'other' END AS kind,
           count(*) AS n_lines
    FROM {cut(_ALL_LINES)} GROUP BY ALL"""

EXPORT_DELIMITED_TEXT = " UNION ALL ".join(
    [
        _export_lines_sql(
            "profiles", "user_profiles", "page_id nickname job_title region_code hobby"
        ),
        _export_lines_sql(
            "follows",
            "follow_edges",
            "rel_id follower_id followee_id follow_time description",
        ),
        _export_lines_sql(
            "activity",
            "activity_log",
            "action_id by_who what_page action_type action_time",
        ),
    ]
)

KEY_VALUE_ROUNDTRIP = r"""
    SELECT CAST(page_id AS VARCHAR) AS record_key,
           regexp_replace(coalesce(nickname, ''), '[\r\n]', ' ', 'g') AS record_value,
           row_number() OVER (ORDER BY CAST(page_id AS VARCHAR)) AS line_no
    FROM user_profiles"""

UPSERT_PROFILES = f"""
    WITH delivered AS ({LOAD_PROFILES}), changed AS (FROM delivered EXCEPT FROM user_profiles)
    SELECT *, CASE WHEN page_id IN (SELECT page_id FROM user_profiles)
                   THEN 'updated' ELSE 'inserted' END AS outcome
    FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM user_profiles ANTI JOIN changed USING (page_id)"""

MERGE_FOLLOWS = f"""
    SELECT *, false AS is_new FROM follow_edges
    UNION ALL
    SELECT * EXCLUDE (line_id), true FROM ({LOAD_FOLLOWS}) ANTI JOIN follow_edges USING (rel_id)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY rel_id)"""

PAGE_COUNTS_REFRESH = f"""
    SELECT page_id, count(*) FILTER (is_old) AS n_before, count(*) FILTER (NOT is_old) AS n_added,
           count(*) AS n_accesses
    FROM (
        SELECT what_page AS page_id, true AS is_old FROM activity_log
        UNION ALL SELECT n[3], false FROM {cut("activity_lines")})
    WHERE page_id IS NOT NULL GROUP BY page_id"""

PROFILE_HISTORY = f"""
    WITH states AS (
        SELECT *, CAST(NULL AS BIGINT) AS from_line_id FROM user_profiles
        UNION ALL
        SELECT n[1], f[2], f[3], CAST(n[4] AS INT), f[5], line_id
        FROM {_PROFILES} WHERE reason IS NULL),
    changes AS (
        FROM states WINDOW w AS (PARTITION BY page_id ORDER BY from_line_id NULLS FIRST)
        QUALIFY (nickname, job_title, region_code, hobby)
            IS DISTINCT FROM lag((nickname, job_title, region_code, hobby)) OVER w)
    SELECT page_id, CAST(row_number() OVER w AS INT) AS version_no, nickname, job_title,
           region_code, hobby, from_line_id, lead(from_line_id) OVER w AS to_line_id
    FROM changes WINDOW w AS (PARTITION BY page_id ORDER BY from_line_id NULLS FIRST)"""

RETIRE_INACTIVE_ACCOUNTS = """
    WITH retired AS (
        SELECT by_who FROM activity_log JOIN user_profiles ON page_id = by_who
        GROUP BY by_who HAVING max(action_time) <= 997840)
    SELECT feed, record_id, count(*) FILTER (leaves IS NOT TRUE) AS n_live,
           count(*) FILTER (leaves) AS n_archived
    FROM (
        SELECT 'profiles' AS feed, page_id AS record_id, page_id IN (FROM retired) AS leaves
        FROM user_profiles
        UNION ALL
        SELECT 'follows', rel_id, follower_id IN (FROM retired) OR followee_id IN (FROM retired)
        FROM follow_edges
        UNION ALL SELECT 'activity', action_id, by_who IN (FROM retired) FROM activity_log)
    GROUP BY ALL"""
