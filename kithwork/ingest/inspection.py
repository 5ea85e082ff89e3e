"""Data quality checks for raw text input."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.functions.text import get_field, has_fields, to_integer
from kithwork.sources.feeds import ACTIVITY, FEEDS, FOLLOWS, PROFILES, Feed
from kithwork.sources.records import validate_lines, find_invalid_lines

# Order matters: a line is classified as the first kind whose integer fields all parse.
_FEEDS_BY_KIND = {"follow": FOLLOWS, "activity": ACTIVITY, "profile": PROFILES}
_N_FIELDS = 5


def malformed_lines(lines_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Union the invalid lines of several feeds, with a ``feed`` column identifying the source."""
    invalid_dfs = (
        find_invalid_lines(lines, FEEDS[name]).select(F.lit(name).alias("feed"), "*")
        for name, lines in lines_by_feed.items()
    )
    return reduce(DataFrame.unionByName, invalid_dfs)


def summarize_file_validation(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's line count, invalid count, first invalid line and ``accepted`` flag."""
    is_invalid = F.col("reason").isNotNull()
    return (
        validate_lines(lines, feed)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_invalid).alias("n_invalid"),
            F.min(F.when(is_invalid, F.col("line_id"))).alias("first_invalid_line_id"),
        )
        .withColumn("accepted", F.col("n_invalid") == 0)
    )


def with_record_kind(lines: DataFrame) -> DataFrame:
    """Add ``kind``, the record type inferred from each line's fields regardless of its source."""
    line = F.col("line")
    fields = {f"field_{i}": get_field(line, i) for i in range(1, _N_FIELDS + 1)}
    integer_flags = {name: to_integer(F.col(name)).isNotNull() for name in fields}

    def matches_schema(feed: Feed) -> Column:
        return F.least(
            *(f"field_{feed.field_no(name)}" for name in feed.integer_columns)
        )

    first_match = F.coalesce(
        *(F.when(matches_schema(feed), name) for name, feed in _FEEDS_BY_KIND.items())
    )
    kind = F.coalesce(F.when(has_fields(line, _N_FIELDS), first_match), F.lit("other"))
    return (
        lines.withColumns(fields)
        .withColumns(integer_flags)
        .select(*lines.columns, kind.alias("kind"))
    )


def count_kinds_per_file(lines: DataFrame) -> DataFrame:
    """Count lines by file and record type, to detect records delivered in the wrong file."""
    return (
        with_record_kind(lines)
        .groupBy("file_name", "kind")
        .agg(F.count("*").alias("n_lines"))
    )
