"""Move inactive accounts from the live tables to an archive."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.files import folders
from kithwork.files.lineage import fingerprint
from kithwork.files.parquet import read_table
from kithwork.files.scratch import materialize, tidy
from kithwork.functions.clock import IDLE_CUTOFF
from kithwork.operators.inactivity import inactive_users
from kithwork.plans.skew import join_dimension
from kithwork.session import bounded_partition_conf
from kithwork.sources.feeds import ACTIVITY, FOLLOWS, PROFILES, Feed

LIVE, ARCHIVE = "live", "archive"

# Columns identifying the accounts that own a row. A visit belongs to the visitor, not the page.
_OWNERS = {
    PROFILES.name: ["page_id"],
    FOLLOWS.name: ["follower_id", "followee_id"],
    ACTIVITY.name: ["by_who"],
}
_FEEDS = (PROFILES, FOLLOWS, ACTIVITY)


@tidy
def retire_inactive_accounts(
    tables: Mapping[str, DataFrame], output: str, cutoff: int = IDLE_CUTOFF
) -> None:
    """Split each feed's table into ``<output>/live/<feed>`` and ``<output>/archive/<feed>``.

    A profile is retired if its last timestamped action is at or before ``cutoff``. The inputs are
    not modified. All six tables are published atomically once their row counts reconcile. A rerun
    with the same inputs is a no-op; a rerun with different inputs raises an error.
    """
    spark = tables[PROFILES.name].sparkSession
    input_fingerprint = fingerprint(
        *(tables[feed.name] for feed in _FEEDS), parameters=cutoff
    )
    if folders.exists(spark, output):
        folders.validate_signature(spark, output, input_fingerprint)
        return
    inactive = inactive_users(tables[ACTIVITY.name], tables[PROFILES.name], cutoff)
    row_counts = {feed.name: tables[feed.name].count() for feed in _FEEDS}
    with bounded_partition_conf(
        spark, max(row_counts[ACTIVITY.name], row_counts[PROFILES.name])
    ):
        retired = materialize(
            inactive.select("user_id", F.lit(True).alias("is_retired"))
        )
    with folders.publishing(spark, output) as staging_dir:
        for feed in _FEEDS:
            with bounded_partition_conf(spark, row_counts[feed.name]):
                _write_live_and_archived(
                    tables[feed.name], row_counts[feed.name], feed, retired, staging_dir
                )
        folders.ensure_signature(spark, staging_dir, input_fingerprint)


def read_part(spark: SparkSession, output: str, part: str, feed: Feed) -> DataFrame:
    """Read a feed's ``LIVE`` or ``ARCHIVE`` table."""
    return read_table(spark, f"{output}/{part}/{feed.name}", feed.schema)


def count_live_and_archived(spark: SparkSession, output: str) -> DataFrame:
    """Count the live and archived rows written per ``feed`` and ``record_id``."""
    record_dfs = (
        read_part(spark, output, part, feed).select(
            F.lit(feed.name), feed.columns[0], F.lit(part)
        )
        for feed in _FEEDS
        for part in (LIVE, ARCHIVE)
    )
    is_live = F.col("part") == LIVE
    records = reduce(DataFrame.union, record_dfs).toDF("feed", "record_id", "part")
    counts = F.count_if(is_live).alias("n_live"), F.count_if(~is_live).alias(
        "n_archived"
    )
    # The grouping key is nearly unique, so each task's hash table grows with its input size.
    with bounded_partition_conf(spark, records.count()):
        return materialize(records.groupBy("feed", "record_id").agg(*counts))


@tidy
def _write_live_and_archived(
    rows: DataFrame, n_rows: int, feed: Feed, retired: DataFrame, draft: str
) -> None:
    flagged, owner_cols = rows, _OWNERS[feed.name]
    for owner_col in owner_cols:
        flags = retired.toDF(owner_col, f"{owner_col}_is_retired")
        flagged = join_dimension(flagged, flags, owner_col, "left", skewed_like=rows)
    should_archive = F.coalesce(
        *(f"{owner_col}_is_retired" for owner_col in owner_cols), F.lit(False)
    )
    flagged = materialize(
        flagged.select(*rows.columns, should_archive.alias("_leaves"))
    )
    for part, condition in ((LIVE, "NOT _leaves"), (ARCHIVE, "_leaves")):
        flagged.filter(condition).drop("_leaves").write.parquet(
            f"{draft}/{part}/{feed.name}"
        )
    written_tables = (
        read_part(rows.sparkSession, draft, part, feed) for part in (LIVE, ARCHIVE)
    )
    if sum(table.count() for table in written_tables) != n_rows:
        raise RuntimeError(
            f"the live and archived {feed.name} do not add up to the input"
        )
