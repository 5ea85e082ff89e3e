"""Load, merge and export queries over a data folder. ``output`` defaults to a scratch path."""

from pyspark.sql import DataFrame, SparkSession

from kithwork.files.parquet import compact_partitions, write_table
from kithwork.files.scratch import scratch_path
from kithwork.ingest import exporting, history, inspection, loading, merging, retirement
from kithwork.ingest.page_counts import PageCountStore
from kithwork.sources.feeds import ACTIVITY, FOLLOWS, PROFILES
from kithwork.sources.tables import Tables
from kithwork.sources.text import read_key_value, write_key_value


def load_profiles(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load raw profile lines into a typed table, keeping the last valid line per id."""
    output = output or scratch_path(spark, "profiles")
    return loading.load_feed(Tables(spark, data).profile_lines, PROFILES, output)


def load_follows(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load raw follow lines into a typed table and quarantine invalid lines."""
    output = output or scratch_path(spark, "follows")
    return loading.load_feed(Tables(spark, data).follow_lines, FOLLOWS, output)


def load_activity(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load raw activity lines into a typed table and quarantine invalid lines."""
    output = output or scratch_path(spark, "activity")
    return loading.load_feed(Tables(spark, data).activity_lines, ACTIVITY, output)


def malformed_lines(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the invalid lines of all three feeds, with reasons, to one quarantine table."""
    tables = Tables(spark, data)
    lines_by_feed = {
        PROFILES.name: tables.profile_lines,
        FOLLOWS.name: tables.follow_lines,
        ACTIVITY.name: tables.activity_lines,
    }
    output = output or scratch_path(spark, "quarantine")
    return write_table(
        compact_partitions(inspection.malformed_lines(lines_by_feed)), output
    )


def strict_file_load(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load only fully valid follow files and return a validation summary for every file."""
    output = output or scratch_path(spark, "follows")
    return loading.load_clean_files(Tables(spark, data).follow_lines, FOLLOWS, output)


def mixed_input_scan(spark: SparkSession, data: str) -> DataFrame:
    """Count record types per file across the three feeds, inferring type from line format only."""
    tables = Tables(spark, data)
    lines = tables.profile_lines.union(tables.follow_lines).union(tables.activity_lines)
    return inspection.count_kinds_per_file(lines)


def export_delimited_text(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the typed tables as comma-separated text and read the lines back."""
    output = output or scratch_path(spark, "export")
    return exporting.export_feeds(spark, _tables_by_feed(Tables(spark, data)), output)


def key_value_roundtrip(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write ids and nicknames as sorted tab-separated text and read them back."""
    output = output or scratch_path(spark, "nicknames")
    write_key_value(Tables(spark, data).profiles, "page_id", "nickname", output)
    return read_key_value(spark, output)


def upsert_profiles(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert raw profile lines into the profile table."""
    tables = Tables(spark, data)
    output = output or scratch_path(spark, "profiles")
    return merging.upsert_profiles(tables.profiles, tables.profile_lines, output)


def merge_follows(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Deduplicate raw follow lines and insert the new records into the follow table."""
    tables = Tables(spark, data)
    output = output or scratch_path(spark, "follows")
    return merging.merge_follows(tables.follows, tables.follow_lines, output)


def page_counts_refresh(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Initialize page counts from the activity log, then apply any unprocessed log files."""
    tables = Tables(spark, data)
    store = PageCountStore(spark, output or scratch_path(spark, "page_counts"))
    store.start(tables.activity)
    store.apply(tables.activity_lines)
    return store.read()


def profile_history(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Build the profile version history (SCD Type 2) from stored rows and raw profile lines."""
    tables = Tables(spark, data)
    output = output or scratch_path(spark, "profile_history")
    initial_history = history.build_initial_history(tables.profiles)
    return history.extend_history(initial_history, tables.profile_lines, output)


def retire_inactive_accounts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Archive accounts inactive for 90 days and return live and archived row counts per record."""
    output = output or scratch_path(spark, "retirement")
    retirement.retire_inactive_accounts(_tables_by_feed(Tables(spark, data)), output)
    return retirement.count_live_and_archived(spark, output)


def _tables_by_feed(tables: Tables) -> dict[str, DataFrame]:
    return {
        PROFILES.name: tables.profiles,
        FOLLOWS.name: tables.follows,
        ACTIVITY.name: tables.activity,
    }
