"""Profile history as a type 2 slowly changing dimension (SCD), with validity ranges in line ids.

A history table has the profile columns plus ``version_no``, ``from_line_id`` and ``to_line_id``.
``from_line_id`` is null for a version that predates all exports, and ``to_line_id`` is null for
the current version.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.files.folders import raise_if_exists
from kithwork.files.scratch import materialize, tidy
from kithwork.ingest.loading import publish_load
from kithwork.plans.ranking import add_row_numbers
from kithwork.plans.skew import join_dimension
from kithwork.sources.feeds import PROFILES
from kithwork.sources.records import find_invalid_lines, parse_valid_records


def build_initial_history(profiles: DataFrame) -> DataFrame:
    """Build a history table with a single, current version of each stored profile."""
    null_line_id = F.lit(None).cast("bigint")
    versions = profiles.select(
        "page_id", F.lit(1).alias("version_no"), *PROFILES.columns[1:]
    )
    return versions.withColumns(
        {"from_line_id": null_line_id, "to_line_id": null_line_id}
    )


@tidy
def extend_history(
    history: DataFrame, lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write the history with a new version for each valid line that changes its profile.

    Line ids must increase across exports. Lines at or before a profile's current version are
    treated as already applied, so reapplying an export is idempotent.
    """
    raise_if_exists(history.sparkSession, output)
    details = F.struct(*PROFILES.columns[1:]).alias("details")
    current = history.filter("to_line_id IS NULL AND from_line_id IS NOT NULL")
    records = materialize(
        parse_valid_records(lines, PROFILES).select("page_id", "line_id", details)
    )
    new_records = (
        join_dimension(
            records, current.select("page_id", "from_line_id"), "page_id", "left"
        )
        .filter("from_line_id IS NULL OR line_id > from_line_id")
        .drop("from_line_id")
    )
    states = history.select("page_id", "from_line_id", details).union(new_records)
    changes = _with_adjacent_state(states, "details", -1).filter(
        "NOT (details <=> neighbour)"
    )

    versions = materialize(
        _with_adjacent_state(changes.select(states.columns), "from_line_id", 1)
    )
    start_positions = versions.groupBy("page_id").agg(F.min("position").alias("start"))
    updated_history = join_dimension(versions, start_positions, "page_id").select(
        "page_id",
        (F.col("position") - F.col("start") + 1).cast("int").alias("version_no"),
        "details.*",
        "from_line_id",
        F.col("neighbour").alias("to_line_id"),
    )
    return publish_load(
        updated_history, find_invalid_lines(lines, PROFILES), output, strict
    )


def _with_adjacent_state(states: DataFrame, column: str, offset: int) -> DataFrame:
    """Add a global ``position`` and, as ``neighbour``, the profile's ``column`` ``offset`` rows later.

    Emulates lead/lag with a self-join on position, which has no hot keys. A window partitioned by
    profile would send all rows of a frequently edited profile to a single task.
    """
    numbered = add_row_numbers(
        states, ["page_id", F.asc_nulls_first("from_line_id")], "position"
    )
    shifted = numbered.select(F.col("position") - offset, "page_id", column)
    join_keys = ["position", "page_id"]
    return numbered.join(shifted.toDF(*join_keys, "neighbour"), join_keys, "left")
