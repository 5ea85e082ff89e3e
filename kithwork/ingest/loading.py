"""Load numbered text lines into typed tables.

Each load creates one folder containing ``table`` and ``quarantine`` and publishes both atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.files.folders import publishing, raise_if_exists
from kithwork.files.parquet import compact_partitions, read_table
from kithwork.files.scratch import materialize, tidy
from kithwork.ingest.inspection import summarize_file_validation
from kithwork.plans.skew import join_dimension
from kithwork.sources.feeds import PROFILES, Feed
from kithwork.sources.records import (
    find_invalid_lines,
    deduplicate_by_key,
    raise_if_malformed,
    parse_valid_records,
)


def get_latest_profiles(lines: DataFrame) -> DataFrame:
    """Parse profiles and deduplicate by ``page_id``, keeping the last valid line."""
    return deduplicate_by_key(
        parse_valid_records(lines, PROFILES), "page_id", PROFILES.columns
    )


def publish_load(
    table: DataFrame, quarantine: DataFrame, output: str, strict: bool
) -> DataFrame:
    """Write a table and its quarantined lines, and return the table read back from storage.

    With ``strict``, any quarantined line raises ``MalformedInput`` and nothing is written.
    """
    spark = table.sparkSession
    with publishing(spark, output) as staging_dir:
        if strict:
            raise_if_malformed(quarantine, "invalid line")
            quarantine = quarantine.limit(0)
        compact_partitions(quarantine).write.parquet(f"{staging_dir}/quarantine")
        table.write.parquet(f"{staging_dir}/table")
    return read_table(spark, f"{output}/table", table.schema)


def load_feed(
    lines: DataFrame, feed: Feed, output: str, strict: bool = False
) -> DataFrame:
    """Load a feed, deduplicating profiles by id and keeping all valid events with ``line_id``."""
    if feed == PROFILES:
        table = get_latest_profiles(lines)
    else:
        table = parse_valid_records(lines, feed).select("line_id", *feed.columns)
    return publish_load(table, find_invalid_lines(lines, feed), output, strict)


@tidy
def load_clean_files(lines: DataFrame, feed: Feed, output: str) -> DataFrame:
    """Load only the files that have no invalid lines.

    Returns the ``summarize_file_validation`` result plus ``n_loaded``, the per-file row count of
    the written table.
    """
    raise_if_exists(lines.sparkSession, output)
    file_summary = materialize(summarize_file_validation(lines, feed))
    accepted_files = file_summary.filter("accepted").select("file_name")
    valid_records = parse_valid_records(
        join_dimension(lines, accepted_files, "file_name", "left_semi"), feed
    )
    invalid_lines = find_invalid_lines(
        join_dimension(lines, accepted_files, "file_name", "left_anti"), feed
    )
    records = valid_records.select("line_id", "file_name", *feed.columns)
    table = publish_load(records, invalid_lines, output, strict=False)
    loaded_counts = table.groupBy("file_name").agg(F.count("*").alias("n_loaded"))
    return file_summary.join(loaded_counts, "file_name", "left").fillna({"n_loaded": 0})
