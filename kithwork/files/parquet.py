"""Reading and writing Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kithwork.files.folders import publishing


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. ``path`` appears only once the write succeeds."""
    with publishing(rows.sparkSession, path) as staging_dir:
        rows.write.parquet(staging_dir)
    return read_table(rows.sparkSession, path, rows.schema)


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid one small file per input split."""
    return rows.hint("rebalance")
