"""Loads, merges and exports match their reference SQL queries."""

from kithwork.ingest import queries, sql
from tests.support import assert_matches_sql, parametrize_queries

CASES = {
    queries.load_profiles: sql.LOAD_PROFILES,
    queries.load_follows: sql.LOAD_FOLLOWS,
    queries.load_activity: sql.LOAD_ACTIVITY,
    queries.malformed_lines: sql.MALFORMED_LINES,
    queries.strict_file_load: sql.STRICT_FILE_LOAD,
    queries.mixed_input_scan: sql.MIXED_INPUT_SCAN,
    queries.export_delimited_text: sql.EXPORT_DELIMITED_TEXT,
    queries.key_value_roundtrip: sql.KEY_VALUE_ROUNDTRIP,
    queries.upsert_profiles: sql.UPSERT_PROFILES,
    queries.merge_follows: sql.MERGE_FOLLOWS,
    queries.page_counts_refresh: sql.PAGE_COUNTS_REFRESH,
    queries.profile_history: sql.PROFILE_HISTORY,
    queries.retire_inactive_accounts: sql.RETIRE_INACTIVE_ACCOUNTS,
}


@parametrize_queries(CASES)
def test_matches_sql(spark, data, query, statement):
    assert_matches_sql(query(spark, data), data, statement)
