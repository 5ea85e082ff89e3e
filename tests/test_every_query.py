"""Invariants for every step of every batch query, including materialized steps."""

from pathlib import Path

import pytest

from kithwork.catalog import get_all_queries, get_package_queries, writes_output
from kithwork.files.lineage import get_input_paths
from tests.support import get_query_plan, recorded_plans, list_scratch_folders

STREAMING_QUERIES = get_package_queries("streaming")
QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if name not in STREAMING_QUERIES
}

# These queries broadcast a provably bounded table: a top-k list, regions or one row per task.
BOUNDED_BROADCASTS = {
    "top_pages",
    "report_suite_run",
    "key_value_roundtrip",
    "profile_history",
    "recommend_pages",
    "infer_region",
    "synthetic_follows",
    "synthetic_activity",
}


@pytest.mark.parametrize("name", QUERIES)
def test_plans_scale_and_scratch_space_is_freed(
    spark, small_data, no_broadcast, tmp_path, name
):
    output_args = [str(tmp_path / "output")] if writes_output(QUERIES[name]) else []
    scratch_before = list_scratch_folders(spark)
    with recorded_plans(spark) as plans:
        result_df = QUERIES[name](spark, small_data, *output_args)

    forbidden = ["EvalPython", "InPandas", "InArrow", "Cartesian", "NestedLoop"]
    forbidden += [] if name in BOUNDED_BROADCASTS else ["BroadcastExchange"]
    assert [
        node
        for plan in (*plans, get_query_plan(result_df))
        for node in forbidden
        if node in plan
    ] == []
    input_path_parts = {
        part for path in get_input_paths(result_df) for part in Path(path).parts
    }
    assert list_scratch_folders(spark) - scratch_before <= input_path_parts


@pytest.mark.parametrize("name", ["one_way_followers", "one_way_followers_counted"])
def test_follow_lines_are_scanned_once(spark, small_data, no_broadcast, name):
    with recorded_plans(spark) as plans:
        QUERIES[name](spark, small_data)
    assert sum(plan.count("follow_lines.parquet") for plan in plans) == 1
