"""Streaming file sources with bounded micro-batch sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kithwork.session import get_shuffle_partitions
from kithwork.sources.tables import SCHEMAS, Tables
from kithwork.sources.text import as_lines

_BATCH_BYTES_PER_TASK = 128 * 2**20
# By default Spark ignores a file that arrives with a modification time over a week old.
_MAX_FILE_AGE = "36500d"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_table(
    tables: Tables, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and new Parquet files of a table in a data directory."""
    # Use a glob so the path can also be a single file; a plain path would have to be a directory.
    path = tables.path("{" + name + "}")
    return stream_parquet(tables.spark, path, SCHEMAS[name], files_per_batch)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from text files as they arrive in a directory."""
    return as_lines(
        _create_stream_reader(spark, files_per_batch).text(
            path, recursiveFileLookup=True
        )
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", get_shuffle_partitions(spark) * _BATCH_BYTES_PER_TASK
    )
