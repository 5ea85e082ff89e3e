"""Merge an incoming text batch into an existing table.

The result is written as a new version in a new folder, so the old one stays readable throughout.
Merges are idempotent: reapplying the same batch to the result leaves the records unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.ingest.loading import get_latest_profiles, publish_load
from kithwork.sources.feeds import FOLLOWS, PROFILES
from kithwork.sources.records import (
    find_invalid_lines,
    deduplicate_by_key,
    parse_valid_records,
)


def upsert_profiles(
    profiles: DataFrame, lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Upsert profiles from the last valid line per id, recording each row's ``outcome``."""
    attributes = F.struct(*PROFILES.columns[1:])
    existing = F.col("stored")
    incoming = F.col("delivered")
    outcome = (
        F.when(existing.isNull(), "inserted")
        .when(incoming.isNull() | incoming.eqNullSafe(existing), "unchanged")
        .otherwise("updated")
    )
    incoming_profiles = get_latest_profiles(lines).select(
        "page_id", attributes.alias("delivered")
    )
    merged = (
        profiles.select("page_id", attributes.alias("stored"))
        .join(incoming_profiles, "page_id", "full")
        .select(
            "page_id",
            F.coalesce(incoming, existing).alias("kept"),
            outcome.alias("outcome"),
        )
        .select("page_id", "kept.*", "outcome")
    )
    return publish_load(merged, find_invalid_lines(lines, PROFILES), output, strict)


def merge_follows(
    follows: DataFrame, lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Insert the first valid record for each new ``rel_id``, flagged with ``is_new``.

    The join uses only the existing table's keys; its rows are copied without a shuffle.
    """
    incoming_follows = deduplicate_by_key(
        parse_valid_records(lines, FOLLOWS), "rel_id", FOLLOWS.columns, latest=False
    )
    inserts = incoming_follows.join(follows, "rel_id", "left_anti").withColumn(
        "is_new", F.lit(True)
    )
    merged = follows.select(*FOLLOWS.columns, F.lit(False).alias("is_new")).unionByName(
        inserts
    )
    return publish_load(merged, find_invalid_lines(lines, FOLLOWS), output, strict)
