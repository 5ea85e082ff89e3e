"""The seven Parquet tables that make up a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kithwork.files.parquet import read_table
from kithwork.sources.feeds import ACTIVITY, FOLLOWS, LINES_SCHEMA, PROFILES

SCHEMAS = {
    "user_profiles": PROFILES.schema,
    "follow_edges": FOLLOWS.schema,
    "activity_log": ACTIVITY.schema,
    "profile_lines": LINES_SCHEMA,
    "follow_lines": LINES_SCHEMA,
    "activity_lines": LINES_SCHEMA,
    "text_lines": LINES_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """Reader for a data directory. Each table is a file or directory named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    def read_numbered(self, name: str) -> DataFrame:
        """Read a line table. Unlike text files, it already includes ``line_id``."""
        return self.read(name)

    @property
    def profiles(self) -> DataFrame:
        return self.read("user_profiles")

    @property
    def follows(self) -> DataFrame:
        return self.read("follow_edges")

    @property
    def activity(self) -> DataFrame:
        return self.read("activity_log")

    @property
    def profile_lines(self) -> DataFrame:
        return self.read("profile_lines")

    @property
    def follow_lines(self) -> DataFrame:
        return self.read("follow_lines")

    @property
    def activity_lines(self) -> DataFrame:
        return self.read("activity_lines")
