"""Check that interrupted and failed runs resume without recomputing completed work."""

import pytest
from pyspark.sql import functions as F

from kithwork.files.stages import FINISHED_MARKER
from kithwork.reports import queries, sql
from kithwork.reports.catalog import REPORTS
from kithwork.reports.resumable import OneWayFollowersJob
from kithwork.reports.running import Options
from kithwork.reports.suite import run_suite
from kithwork.sources.tables import Tables
from kithwork.sources.text import TextFiles
from tests.small_network import write_feeds
from tests.support import (
    assert_matches_sql,
    follow_records,
    make_follows,
    make_profiles,
    recorded_plans,
    rows,
    fetch_sql_rows,
    read_output_lines,
    write_data_folder,
)


def fail_on_read(follows):
    return follows.withColumn("follower_id", F.raise_error("was read").cast("bigint"))


def test_completed_stage_is_not_recomputed(spark, small_data, tmp_path):
    tables = Tables(spark, small_data)
    OneWayFollowersJob(
        tables.follows, tables.profiles, str(tmp_path)
    ).same_region_follows()
    assert not (tmp_path / "result").exists()
    for _ in range(2):
        with recorded_plans(spark) as plans:
            job = OneWayFollowersJob(tables.follows, tables.profiles, str(tmp_path))
            assert_matches_sql(job.result(), small_data, sql.ONE_WAY_FOLLOWS_PER_USER)
        assert plans and not any(
            "follow_edges" in p and "Scan parquet" in p for p in plans
        )


def test_partially_written_stage_is_recomputed(spark, small_data, tmp_path):
    tables = Tables(spark, small_data)
    job = OneWayFollowersJob(tables.follows, tables.profiles, str(tmp_path))
    job.same_region_follows()
    for path in [*tmp_path.rglob(FINISHED_MARKER), *tmp_path.rglob("part-*")]:
        path.unlink()
    assert_matches_sql(job.result(), small_data, sql.ONE_WAY_FOLLOWS_PER_USER)


def test_resume_rejects_changed_input(spark, tmp_path):
    def run_stage(edges):
        data_dir = write_data_folder(
            tmp_path / "data", follow_edges=follow_records(edges)
        )
        tables = Tables(spark, data_dir)
        OneWayFollowersJob(
            tables.follows, tables.profiles, f"{tmp_path}/job"
        ).same_region_follows()

    run_stage([(1, 2)])
    with pytest.raises(ValueError, match="other input"):
        run_stage([(1, 2), (2, 1)])


def test_resume_supports_in_memory_inputs(spark, tmp_path):
    follows = make_follows(spark, [(1, 1)])
    profiles = make_profiles(spark, [(1, None, "", 5, "")])
    assert rows(OneWayFollowersJob(follows, profiles, str(tmp_path)).result()) == [
        (1, None, 1)
    ]
    OneWayFollowersJob(make_follows(spark, [(1, 1)]), profiles, str(tmp_path))
    with pytest.raises(ValueError, match="other input"):
        OneWayFollowersJob(make_follows(spark, [(1, 2)]), profiles, str(tmp_path))


def test_resume_rejects_same_files_with_different_filter(spark, small_data, tmp_path):
    def init_job(condition):
        tables = Tables(spark, small_data)
        OneWayFollowersJob(
            tables.follows.filter(condition), tables.profiles, str(tmp_path)
        )

    init_job("rel_id > 5")
    init_job("rel_id > 5")
    with pytest.raises(ValueError, match="other input"):
        init_job("rel_id > 6")


def test_stage_failure_aborts_run(spark, small_data, tmp_path):
    tables = Tables(spark, small_data)
    with pytest.raises(Exception, match="was read"):
        OneWayFollowersJob(
            fail_on_read(tables.follows), tables.profiles, str(tmp_path)
        ).result()
    assert not list(tmp_path.rglob(FINISHED_MARKER))
    assert not (tmp_path / "result").exists()


def test_suite_writes_all_reports(spark, small_data, tmp_path):
    outcomes = rows(queries.report_suite_run(spark, small_data, str(tmp_path)))
    row_counts = {
        name: len(fetch_sql_rows(small_data, getattr(sql, name.upper())))
        for name in REPORTS
    }
    assert outcomes == [
        (1, name, "succeeded", row_counts[name], None) for name in sorted(REPORTS)
    ]
    assert {
        name: len(read_output_lines(tmp_path / name)) for name in REPORTS
    } == row_counts


def test_suite_reruns_only_incomplete_reports(spark, tmp_path):
    def run(paths):
        feeds = TextFiles(spark, paths)
        names = ["inactive_users", "word_count"]
        outcomes = run_suite(feeds, f"{tmp_path}/out", names, Options(strict=True))
        return rows(
            outcomes.select("run_no", "report", "status", F.left("error", F.lit(14)))
        )

    # Append a synthetic malformed profile line to trigger a failure in strict mode.
    malformed_paths = write_feeds(tmp_path, profile_lines="damaged,on purpose")
    (tmp_path / "again").mkdir()
    valid_paths = malformed_paths | {
        "profile_lines": write_feeds(tmp_path / "again")["profile_lines"]
    }
    assert run(malformed_paths) == [
        (1, "inactive_users", "failed", "MalformedInput"),
        (1, "word_count", "succeeded", None),
    ]
    assert run(valid_paths) == [
        (2, "inactive_users", "succeeded", None),
        (2, "word_count", "skipped", None),
    ]
    assert len(list(tmp_path.glob("out/outcomes/run-*/*.json"))) == 4


def test_suite_rejects_stale_report_when_inputs_or_options_change(spark, tmp_path):
    def run(hobby):
        feeds = TextFiles(spark, paths)
        names = ["profiles_by_hobby"]
        outcomes = run_suite(feeds, f"{tmp_path}/out", names, Options(hobby=hobby))
        return rows(
            outcomes.select(
                "status", "n_lines", F.col("error").contains("other inputs")
            )
        )

    paths = write_feeds(tmp_path)
    first_outcomes = run("Hockey")
    original_lines = read_output_lines(tmp_path / "out" / "profiles_by_hobby")
    assert first_outcomes == [("succeeded", len(original_lines), None)]
    assert run("Chess") == [("failed", None, True)]
    assert run("Hockey") == [("skipped", len(original_lines), None)]
    write_feeds(tmp_path, profile_lines="99,new,cook,1,Hockey")
    assert run("Hockey") == [("failed", None, True)]
    assert read_output_lines(tmp_path / "out" / "profiles_by_hobby") == original_lines
