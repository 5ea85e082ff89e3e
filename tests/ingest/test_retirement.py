"""Archiving inactive accounts is lossless, atomic and idempotent."""

import pytest

from kithwork import session
from kithwork.ingest import queries, retirement
from kithwork.ingest.retirement import (
    ARCHIVE,
    LIVE,
    read_part,
    retire_inactive_accounts,
)
from kithwork.sources.feeds import ACTIVITY, FOLLOWS, PROFILES
from kithwork.sources.tables import Tables
from tests.support import (
    make_activity,
    make_follows,
    make_profiles,
    recorded_plans,
    rows,
    get_shuffle_partition_counts,
)


def test_archiving_preserves_rows_and_is_idempotent(spark, small_data, tmp_path):
    tables = Tables(spark, small_data)
    first_output = f"{tmp_path}/first"
    second_output = f"{tmp_path}/second"
    inputs = [
        (PROFILES, tables.profiles),
        (FOLLOWS, tables.follows),
        (ACTIVITY, tables.activity),
    ]
    result = rows(queries.retire_inactive_accounts(spark, small_data, first_output))
    assert (
        rows(queries.retire_inactive_accounts(spark, small_data, first_output))
        == result
    )
    live_tables = {
        feed.name: read_part(spark, first_output, LIVE, feed) for feed, _ in inputs
    }
    for feed, input_df in inputs:
        archived_df = read_part(spark, first_output, ARCHIVE, feed)
        assert rows(live_tables[feed.name].union(archived_df)) == rows(input_df)
        assert not archived_df.isEmpty()

    with pytest.raises(ValueError, match="other inputs"):
        retire_inactive_accounts(live_tables, first_output)
    retire_inactive_accounts(live_tables, second_output)
    assert (
        retirement.count_live_and_archived(spark, second_output)
        .filter("n_archived > 0")
        .isEmpty()
    )


def test_publishes_nothing_on_row_count_mismatch(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        retirement, "read_part", lambda *args: read_part(*args).offset(1)
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        queries.retire_inactive_accounts(spark, small_data, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_shuffle_partitions_scale_with_row_count(
    spark, no_broadcast, tmp_path, monkeypatch
):
    users, output = range(1, 301), f"{tmp_path}/out"
    tables = {
        PROFILES.name: make_profiles(
            spark, [(user, "a", "b", 1, "c") for user in users]
        ),
        FOLLOWS.name: make_follows(spark, [(user, 1) for user in users]),
        ACTIVITY.name: make_activity(
            spark, [(user, 1, user % 2 * 10**6) for user in users]
        ),
    }
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 100, raising=False)
    one_partition = session.using_settings(spark, {session.SHUFFLE_PARTITIONS: "1"})
    with one_partition, recorded_plans(spark) as plans:
        retire_inactive_accounts(tables, output)
        result = rows(retirement.count_live_and_archived(spark, output))
    assert result == [
        (feed, i, i % 2, 1 - i % 2) for feed in sorted(tables) for i in users
    ]
    assert min(get_shuffle_partition_counts(plans, "feed")) >= 9
    assert (
        min(
            get_shuffle_partition_counts(plans, "by_who")
            + get_shuffle_partition_counts(plans, "follower_id")
        )
        >= 3
    )
