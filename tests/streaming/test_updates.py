"""Tests for incremental updates to streaming output tables."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kithwork.session import get_shuffle_partitions
from kithwork.sources.tables import Tables
from kithwork.streaming import queries
from kithwork.streaming.activity import InactivitySpells, TopPages
from kithwork.streaming.follows import OneWayFollows, VisitsAfterFollow
from kithwork.streaming.sources import stream_table
from kithwork.streaming.tables import WITHDRAWN, KeyedTable, latest
from tests.support import (
    action_records,
    make_arrow_table,
    follow_records,
    make_profiles,
    recorded_plans,
    rows,
    list_scratch_folders,
)


class FileStreamSource:
    """A Parquet source directory and a stream that reads one file per micro-batch."""

    def __init__(self, spark, folder, name):
        self.name = name
        self.folder = folder / f"{name}.parquet"
        self.folder.mkdir()
        self.stream = stream_table(Tables(spark, str(folder)), name, files_per_batch=1)

    def deliver(self, records):
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table(self.name, records), staging_path)
        return staging_path.rename(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


def test_late_events_split_shorten_and_remove_inactivity_spells(spark, tmp_path):
    activity = FileStreamSource(spark, tmp_path, "activity_log")
    job = InactivitySpells(
        activity.stream, f"{tmp_path}/live", now=1000, idle_hours=100
    )
    for hours, expected in [
        ([600, 900], [(1, 600, 900), (1, 900, None)]),
        ([700], [(1, 600, 700), (1, 700, 900), (1, 900, None)]),
        ([601, 850, 901], [(1, 700, 850)]),
    ]:
        activity.deliver(action_records((1, None, hour) for hour in hours))
        assert rows(job.catch_up()) == expected


def test_running_job_permanently_retracts_reciprocated_follow(spark, tmp_path):
    follows = FileStreamSource(spark, tmp_path, "follow_edges")
    profiles_df = make_profiles(spark, [(user, "a", "b", 1, "c") for user in (1, 2)])
    job = OneWayFollows(follows.stream, profiles_df, f"{tmp_path}/live")
    query = job.start(every="50 milliseconds")
    try:
        for edges, expected in [
            ([(2, 1, 9), (2, 2, None)], [(2, 1, 9), (2, 2, None)]),
            ([(1, 2, 10), (2, 2, 4)], [(2, 2, 4)]),
            ([(2, 1, 1)], [(2, 2, 4)]),
        ]:
            follows.deliver(follow_records(edges))
            query.processAllAvailable()
            assert rows(job.read()) == expected
    finally:
        query.stop()


def test_top_pages_are_published_after_every_batch(spark, tmp_path):
    activity = FileStreamSource(spark, tmp_path, "activity_log")
    for _ in range(3):
        activity.deliver(action_records([(1, 7), (1, 8), (None, 8)]))
    job = TopPages(activity.stream, make_profiles(spark, []), f"{tmp_path}/live", k=1)
    job.catch_up()
    top_df = spark.read.parquet(f"{tmp_path}/live/lists").select(
        "batch", "page_id", "n_accesses"
    )
    assert rows(top_df) == [(0, 8, 2), (1, 8, 4), (2, 8, 6)]


def test_reads_file_with_old_modification_time(spark, tmp_path):
    activity = FileStreamSource(spark, tmp_path, "activity_log")
    job = TopPages(activity.stream, make_profiles(spark, []), f"{tmp_path}/live")
    activity.deliver(action_records([(1, 7)]))
    job.catch_up()
    os.utime(activity.deliver(action_records([(1, 7)])), (1, 1))
    assert rows(job.catch_up().select("page_id", "n_accesses")) == [(7, 2)]


def test_joins_visits_that_arrive_before_their_follow(spark, tmp_path):
    follows = FileStreamSource(spark, tmp_path, "follow_edges")
    activity = FileStreamSource(spark, tmp_path, "activity_log")
    job = VisitsAfterFollow(follows.stream, activity.stream, f"{tmp_path}/live")
    query = job.start(every="50 milliseconds")
    try:
        for source, records, expected in [
            (activity, action_records((1, 2, hour) for hour in (89, 90, 114, 115)), []),
            (
                follows,
                follow_records([(1, 2, 90)]),
                [(1, 2, 1, 2, 0), (1, 3, 1, 2, 24)],
            ),
        ]:
            source.deliver(records)
            query.processAllAvailable()
            assert rows(job.read()) == expected
    finally:
        query.stop()


def test_skewed_join_key_is_distributed_across_tasks(spark, tmp_path):
    follows = FileStreamSource(spark, tmp_path, "follow_edges")
    activity = FileStreamSource(spark, tmp_path, "activity_log")
    events = [(1, 2, 500)] * 1000 + [(user, 2, 500) for user in range(10, 2010)]
    follows.deliver(follow_records(events))
    activity.deliver(action_records(events))
    scratch_before = list_scratch_folders(spark)
    matches_df = queries.stream_visits_after_follow(
        spark, str(tmp_path), f"{tmp_path}/live"
    )
    rows_per_task = [
        n for _, n in matches_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == matches_df.distinct().count() == 1000 * 1000 + 2000
    assert max(rows_per_task) < 2 * sum(rows_per_task) / get_shuffle_partitions(spark)
    assert list_scratch_folders(spark) == scratch_before


def test_small_batch_does_not_read_stored_data_for_other_users(spark, tmp_path):
    activity = FileStreamSource(spark, tmp_path, "activity_log")
    job = InactivitySpells(activity.stream, f"{tmp_path}/live")
    activity.deliver(action_records((user, None, 5000) for user in range(1000)))
    job.catch_up()
    activity.deliver(action_records([(7, None, 9000)]))
    with recorded_plans(spark) as plans:
        query = job.start()
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    assert plans and not any(re.search("Location: .*/live/", plan) for plan in plans)
    assert rows(job.read().filter("user_id = 7")) == [(7, 5000, 9000), (7, 9000, None)]


def test_job_rejects_restart_with_different_parameters(spark, tmp_path):
    activity = FileStreamSource(spark, tmp_path, "activity_log")
    assert rows(InactivitySpells(activity.stream, f"{tmp_path}/live").catch_up()) == []
    with pytest.raises(ValueError, match="other inputs or parameters"):
        InactivitySpells(activity.stream, f"{tmp_path}/live", idle_hours=24)


def test_keyed_table_upsert_is_idempotent_across_snapshots(spark, tmp_path):
    schema = f"id bigint, n bigint, {WITHDRAWN} boolean"
    merge_funcs = {"n": F.sum, WITHDRAWN: latest}
    table = KeyedTable(spark, str(tmp_path), schema, merge_funcs, snapshot_every=2)
    for batch_id in (0, 0, 1, 1, 2, 3, 3, 4):
        changes_df = spark.range(2).selectExpr(
            "id", "1L AS n", f"id = 1 AS {WITHDRAWN}"
        )
        table.upsert(batch_id, changes_df)
        assert rows(table.read()) == [(0, batch_id + 1)]
    assert rows(table.versions().select("batch").distinct()) == [(3,), (4,)]


def test_cleanup_deletes_only_superseded_batches_from_current_run(spark, tmp_path):
    def upsert_batches(batch_ids):
        table = KeyedTable(spark, str(tmp_path), "id bigint, n bigint", {"n": F.sum}, 2)
        for batch_id in batch_ids:
            table.upsert(batch_id, spark.range(1).selectExpr("id", "1L AS n"))
        return rows(table.read())

    def list_batch_ids(subdir):
        return sorted(
            int(path.name.partition("=")[2])
            for path in tmp_path.glob(f"{subdir}/batch=*")
        )

    assert upsert_batches([0]) == [(0, 1)]
    assert upsert_batches(range(1, 8)) == [(0, 8)]
    assert (list_batch_ids("snapshots"), list_batch_ids("changes")) == (
        [5, 7],
        [0, 6, 7],
    )
