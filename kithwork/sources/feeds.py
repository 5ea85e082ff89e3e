"""Schemas for the three feeds. Fields in a text line appear in schema order."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Feed:
    """A record type, defined by the name used in outputs and its schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == StringType()]

    @property
    def integer_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.text_columns]

    def field_no(self, column: str) -> int:
        """Return the 1-based position of ``column`` in a line."""
        return self.columns.index(column) + 1

    def widened(self) -> "Feed":
        """Return a copy of this feed with all integer columns widened to ``LongType``."""
        types = {
            c: StringType() if c in self.text_columns else LongType()
            for c in self.columns
        }
        return Feed(self.name, _build_schema(**types))


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PROFILES = Feed(
    "profiles",
    _build_schema(
        page_id=LongType(),
        nickname=StringType(),
        job_title=StringType(),
        region_code=IntegerType(),
        hobby=StringType(),
    ),
)

FOLLOWS = Feed(
    "follows",
    _build_schema(
        rel_id=LongType(),
        follower_id=LongType(),
        followee_id=LongType(),
        follow_time=LongType(),
        description=StringType(),
    ),
)

ACTIVITY = Feed(
    "activity",
    _build_schema(
        action_id=LongType(),
        by_who=LongType(),
        what_page=LongType(),
        action_type=StringType(),
        action_time=LongType(),
    ),
)

FEEDS = {feed.name: feed for feed in (PROFILES, FOLLOWS, ACTIVITY)}

# Raw text, one row per line. line_id increases with position in the input batch.
LINES_SCHEMA = _build_schema(
    line_id=LongType(), file_name=StringType(), line=StringType()
)
