"""Load, merge and export jobs write the expected output and are idempotent.

The malformed lines are synthetic test data.
"""

import pytest
from pyspark.sql import functions as F

from kithwork.ingest import exporting, loading, merging, sql
from kithwork.ingest.page_counts import PageCountStore
from kithwork.sources.feeds import ACTIVITY, FOLLOWS, PROFILES
from kithwork.sources.records import MalformedInput
from kithwork.sources.tables import Tables
from kithwork.sources.text import read_numbered_lines
from tests.support import (
    assert_matches_sql,
    make_lines,
    make_profiles,
    rows,
    read_output_lines,
)


@pytest.mark.parametrize(
    ("feed", "name"), [(FOLLOWS, "follow_lines"), (ACTIVITY, "activity_lines")]
)
def test_every_line_is_loaded_or_quarantined(spark, awkward_data, tmp_path, feed, name):
    lines = Tables(spark, awkward_data).read(name)
    loaded_df = loading.load_feed(lines, feed, f"{tmp_path}/out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert rows(quarantine_df.select(*lines.columns)) == rows(
        lines.join(loaded_df, "line_id", "anti")
    )


def test_strict_load_is_atomic(spark, tmp_path):
    valid_line = "1,a,b,3,Golf"
    output = f"{tmp_path}/out"
    with pytest.raises(MalformedInput, match="cut short"):
        loading.load_feed(
            make_lines(spark, [valid_line, "2,cut short"]),
            PROFILES,
            output,
            strict=True,
        )
    loaded_df = loading.load_feed(
        make_lines(spark, [valid_line]), PROFILES, output, strict=True
    )
    assert rows(loaded_df) == [(1, "a", "b", 3, "Golf")]


def test_rejects_entire_file_with_malformed_line(spark, tmp_path):
    valid_lines = make_lines(spark, ["1,2,3,4,a"], "good")
    lines = valid_lines.union(make_lines(spark, ["5,6,7,8,b", ""], "bad"))
    load_report = loading.load_clean_files(lines, FOLLOWS, f"{tmp_path}/out")
    assert rows(load_report) == [
        ("bad", 2, 1, 2, False, 0),
        ("good", 1, 0, None, True, 1),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/table")) == [
        (1, "good", 1, 2, 3, 4, "a")
    ]


def test_upsert_profiles_is_idempotent(spark, awkward_data, tmp_path):
    tables = Tables(spark, awkward_data)
    first_run = merging.upsert_profiles(
        tables.profiles, tables.profile_lines, f"{tmp_path}/1"
    )
    second_run = merging.upsert_profiles(
        first_run, tables.profile_lines, f"{tmp_path}/2"
    )
    assert rows(second_run) == rows(first_run.withColumn("outcome", F.lit("unchanged")))


def test_upsert_distinguishes_null_from_empty_string(spark, tmp_path):
    existing_df = make_profiles(
        spark, [(1, "a", None, 3, "c"), (2, None, None, None, None)]
    )
    merged_df = merging.upsert_profiles(
        existing_df, make_lines(spark, ["1,a,,3,c"]), f"{tmp_path}/out"
    )
    assert rows(merged_df.select("page_id", "outcome")) == [
        (1, "updated"),
        (2, "unchanged"),
    ]


def test_merge_follows_is_idempotent(spark, awkward_data, tmp_path):
    tables = Tables(spark, awkward_data)
    first_run = merging.merge_follows(
        tables.follows, tables.follow_lines, f"{tmp_path}/1"
    )
    second_run = merging.merge_follows(first_run, tables.follow_lines, f"{tmp_path}/2")
    assert rows(second_run) == rows(first_run.withColumn("is_new", F.lit(False)))


def test_counts_log_files_exactly_once_across_reruns_and_failures(
    spark, awkward_data, tmp_path
):
    tables = Tables(spark, awkward_data)
    store = PageCountStore(spark, str(tmp_path))
    lines = tables.activity_lines
    store.start(tables.activity)
    store.apply(lines.filter("file_name > 'small 2'"))
    with pytest.raises(Exception, match="crashed"):
        store.apply(lines.withColumn("line", F.raise_error("crashed").cast("string")))
    for _ in range(2):
        store.start(tables.activity)
        store.apply(lines)
        assert_matches_sql(store.read(), awkward_data, sql.PAGE_COUNTS_REFRESH)


def test_export_round_trips_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    valid_rows = [(1, ' "a"\t', "", 3, "\U0001f3d2"), (2**40, "b", "c", 0, "")]
    invalid_rows = [
        (5, "a,b", "", 1, ""),
        (6, None, "a\rb", 1, ""),
        (7, "", "", None, "\n"),
    ]
    tables = {"profiles": make_profiles(spark, valid_rows + invalid_rows)}
    exporting.export_feeds(spark, tables, f"{tmp_path}/out")

    assert len(read_output_lines(tmp_path / "out" / "profiles")) == len(valid_rows)
    lines = read_numbered_lines(spark, f"{tmp_path}/out/profiles")
    assert rows(loading.get_latest_profiles(lines)) == valid_rows
    assert (
        rows(spark.read.parquet(f"{tmp_path}/out/set_aside/profiles")) == invalid_rows
    )
