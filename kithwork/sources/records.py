"""Parse comma-separated lines into typed records.

There are two levels of validation. Reports use the lenient ``parse_usable_records``, which checks
only the fields a report needs. Loaders use ``validate_lines``, which checks each line against its
feed's full schema.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.functions.rows import explode_rows, all_not_null
from kithwork.functions.text import (
    get_field,
    has_fields,
    to_integer,
    trim_whitespace,
    strip_trailing_commas,
)
from kithwork.sources.feeds import Feed

# Validation failure reasons.
BLANK = "blank"
SHORT = "short"
BAD_NUMBER = "bad_number"

# Fast-path regex per data type. Matching fields are valid without further parsing.
_PLAIN_FIELD_PATTERNS = {
    "bigint": "[0-9]{1,18}+",
    "int": "[0-9]{1,9}+",
    "string": "[^,]*+",
}


class MalformedInput(ValueError):
    """Raised in strict mode for malformed input that would otherwise be skipped."""


def parse_lines(
    lines: DataFrame,
    feed: Feed,
    columns: Sequence[str],
    min_fields: int,
    keep_trailing: bool,
) -> DataFrame:
    """Add the typed ``columns`` and an ``is_short`` flag for lines with too few fields.

    Values are null if the line is short or the field cannot be parsed. Trailing empty fields count
    toward ``min_fields`` only if ``keep_trailing`` is set.
    """
    line = F.col("line")
    has_min_fields = ~F.col("is_short")
    normalized_line = line if keep_trailing else strip_trailing_commas(line)
    raw_fields = {
        c: F.when(has_min_fields, get_field(line, feed.field_no(c))) for c in columns
    }
    split_df = lines.withColumn(
        "is_short", ~has_fields(normalized_line, min_fields)
    ).withColumns(raw_fields)

    def cast_field(name: str) -> Column:
        text = F.col(name)
        return (
            text
            if name in feed.text_columns
            else to_integer(text, feed.schema[name].dataType)
        )

    # Use a generator to block predicate pushdown. With a plain projection, filters would be pushed
    # down and each predicate would reparse its fields.
    record = explode_rows(
        ["is_short", *columns], ["is_short", *map(cast_field, columns)]
    )
    return split_df.select(*lines.columns, record)


def parse_usable_records(
    lines: DataFrame,
    feed: Feed,
    columns: Sequence[str],
    *,
    min_fields: int = 1,
    keep_trailing: bool = False,
    fail_on: Collection[str] = (),
) -> DataFrame:
    """Add ``columns`` as string or bigint, keeping only the lines where all of them parse.

    A line is short if it ends before the last of ``columns`` or has fewer than ``min_fields``
    fields. ``fail_on`` lists the checks that raise ``MalformedInput`` instead of skipping the line:
    ``SHORT``, and the names of integer columns that must parse in any line with enough fields.
    """
    min_fields = max(min_fields, *map(feed.field_no, columns))
    parsed_df = parse_lines(lines, feed.widened(), columns, min_fields, keep_trailing)
    is_short = F.col("is_short")
    if fail_on:
        error_flags = [
            is_short if name == SHORT else ~is_short & F.isnull(name)
            for name in fail_on
        ]
        invalid_df = parsed_df.filter(F.array_contains(F.array(*error_flags), True))
        raise_if_malformed(
            invalid_df.select("file_name", "line"),
            f"unusable line in the {feed.name} feed",
        )
    return parsed_df.filter(~is_short & all_not_null(*columns)).drop("is_short")


def validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Validate lines against the feed's schema, adding its typed columns and any failure reason.

    ``reason`` is null for a valid line. When it is ``BAD_NUMBER``, ``bad_field`` is the 1-based
    position of the first unparseable field. Extra fields and empty text fields are allowed.
    """
    is_short = F.col("is_short")
    first_bad_field = F.coalesce(
        *(F.when(F.isnull(c), feed.field_no(c)) for c in feed.integer_columns)
    )
    reason = (
        F.when(is_short & (trim_whitespace("line") == ""), BLANK)
        .when(is_short, SHORT)
        .when(first_bad_field.isNotNull(), BAD_NUMBER)
    )
    return (
        parse_lines(lines, feed, feed.columns, len(feed.columns), keep_trailing=True)
        .withColumns(
            {"reason": reason, "bad_field": F.when(~is_short, first_bad_field)}
        )
        .drop("is_short")
    )


def parse_valid_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines that pass schema validation, with the feed's typed columns added."""
    return (
        validate_lines(lines, feed)
        .filter(F.isnull("reason"))
        .drop("reason", "bad_field")
    )


def find_invalid_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw lines that fail schema validation, with ``reason`` and ``bad_field``.

    Nearly all lines match a fast-path regex and skip validation. Only the rest are parsed.
    """
    field_patterns = (
        _PLAIN_FIELD_PATTERNS[column.dataType.simpleString()] for column in feed.schema
    )
    candidates_df = lines.filter(
        ~F.col("line").rlike(rf"\A{','.join(field_patterns)}(?:,|\z)")
    )
    invalid_df = validate_lines(candidates_df, feed).filter(all_not_null("reason"))
    return invalid_df.select(*lines.columns, "reason", "bad_field")


def deduplicate_by_key(
    records: DataFrame, key: str, columns: Sequence[str], *, latest: bool = True
) -> DataFrame:
    """Return ``columns`` from the last record per key, or the first if ``latest`` is false."""
    agg_func = F.max_by if latest else F.min_by
    values = F.struct(*(name for name in columns if name != key))
    return (
        records.groupBy(key)
        .agg(agg_func(values, "line_id").alias("kept"))
        .select(key, "kept.*")
    )


def raise_if_malformed(invalid_df: DataFrame, message: str) -> None:
    """Raise ``MalformedInput`` with an example row if ``invalid_df`` is not empty."""
    example = invalid_df.first()
    if example is not None:
        raise MalformedInput(f"{message}: {example.asDict()}")
