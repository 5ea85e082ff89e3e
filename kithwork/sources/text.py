"""Reading and writing plain text files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.files.folders import publishing
from kithwork.functions.text import concat_fields
from kithwork.plans.ranking import add_row_numbers_by_run

Paths = str | list[str]


def as_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` (the full path) and ``line`` from a batch or streaming text source."""
    file_name = F.col("_metadata.file_path").alias("file_name")
    return text_df.select(file_name, F.col("value").alias("line"))


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Recursively read files, globs or directories into ``file_name`` and ``line`` columns."""
    return as_lines(spark.read.text(paths, recursiveFileLookup=True))


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines and add ``line_id``, a 1-based line number across all files in name order."""
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return add_row_numbers_by_run(read_lines(spark, paths), file_split, "line_id")


@dataclass(frozen=True)
class TextFiles:
    """Reader for raw text feeds, using the same names as the line tables of a data directory."""

    spark: SparkSession
    paths: Mapping[str, Paths | None]

    def read(self, name: str) -> DataFrame:
        """Read a feed's lines."""
        return read_lines(self.spark, self._paths_of(name))

    def read_numbered(self, name: str) -> DataFrame:
        """Read a feed's lines with ``line_id``. This requires an extra pass over the data."""
        return read_numbered_lines(self.spark, self._paths_of(name))

    def _paths_of(self, name: str) -> Paths:
        paths = self.paths.get(name)
        if not paths:
            raise ValueError(f"no path was given for {name}")
        return paths


def split_key_value(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``record_key`` and ``record_value``, splitting on the first tab."""
    parts = F.split("line", "\t", 2)
    return lines.withColumns(
        {"record_key": parts[0], "record_value": F.coalesce(F.get(parts, 1), F.lit(""))}
    ).drop("line")


def read_key_value(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read tab-separated text as ``record_key``, ``record_value`` and ``line_no``."""
    return split_key_value(read_numbered_lines(spark, paths)).select(
        "record_key", "record_value", F.col("line_id").alias("line_no")
    )


def write_lines(
    df: DataFrame, line: Column, path: str, order: Sequence[Column | str] = ()
) -> None:
    """Write one UTF-8 line per row to a new directory.

    If ``order`` is set, the output is globally sorted across the part files in name order. The sort
    is range-partitioned, so it does not require a single writer.
    """
    with publishing(df.sparkSession, path) as staging_path:
        (df.orderBy(*order) if order else df).select(line).write.text(staging_path)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write all columns as unquoted comma-separated text. Nulls become empty fields."""
    write_lines(df, concat_fields(",", *df.columns), path)


def write_key_value(df: DataFrame, key_col: str, value_col: str, path: str) -> None:
    """Write ``key<TAB>value`` lines in byte order of the key. Line breaks become spaces."""
    line = F.translate(concat_fields("\t", key_col, value_col), "\r\n", "  ")
    write_lines(df, line, path, order=[F.col(key_col).cast("string")])
