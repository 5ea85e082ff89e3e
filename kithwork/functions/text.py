"""Trimming, splitting and integer parsing for the raw text feed format."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Placeholder shown in reports for the attributes of a missing profile.
UNKNOWN = "UNKNOWN"

# Padding is any character up to U+0020. Non-breaking and other Unicode spaces are preserved.
_PADDING = "".join(map(chr, range(0x21)))
_INTEGER = r"\A[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z"


def trim_whitespace(text: Column | str) -> Column:
    """Strip spaces, tabs and control characters from both ends; ``F.trim`` strips only spaces."""
    return F.btrim(text, F.lit(_PADDING))


def trim_or_unknown(text: Column | str) -> Column:
    """Trim a profile attribute for display, defaulting to ``UNKNOWN`` if it is null."""
    return F.coalesce(trim_whitespace(text), F.lit(UNKNOWN))


def to_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with optional sign and padding; return null for anything else.

    The regex check runs first because a failed cast costs an exception per row, and because the
    cast alone would accept U+007F as padding.
    """
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def strip_trailing_commas(line: Column) -> Column:
    """Drop trailing empty fields. Check the suffix first, as ``rtrim`` scans the whole line."""
    return F.when(line.endswith(","), F.rtrim(line, F.lit(","))).otherwise(line)


def has_fields(line: Column, n_fields: int) -> Column:
    """Test that a comma-separated line has at least ``n_fields`` fields. Quoting is unsupported."""
    if n_fields <= 1:
        return F.lit(True)
    return F.octet_length(F.substring_index(line, ",", n_fields - 1)) < F.octet_length(
        line
    )


def get_field(line: Column, position: int) -> Column:
    """Return the field at 1-based ``position`` in a comma-separated line. The field must exist.

    This slices the line's bytes, whereas ``F.split`` would decode the line and copy every field.
    """
    return F.substring_index(F.substring_index(line, ",", position), ",", -1)


def words(line: Column) -> Column:
    """Split a line on single spaces, ignoring trailing spaces.

    Leading and consecutive spaces produce empty tokens, as does an empty line. A line containing
    only spaces returns null, for which ``explode`` emits no rows.
    """
    trimmed = F.rtrim(line)
    return F.when((trimmed != "") | (line == ""), F.split(trimmed, " "))


def concat_fields(separator: str, *fields: Column | str) -> Column:
    """Concatenate fields as strings. Nulls become empty fields; ``concat_ws`` alone skips them."""
    columns = (F.col(field) if isinstance(field, str) else field for field in fields)
    return F.concat_ws(
        separator, *(F.coalesce(c.cast("string"), F.lit("")) for c in columns)
    )
