"""Export typed tables as the comma-separated text that the reports read."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.files.folders import publishing
from kithwork.files.parquet import compact_partitions
from kithwork.functions.text import get_field, to_integer
from kithwork.sources.feeds import FEEDS
from kithwork.sources.text import read_lines, write_delimited


def export_feeds(
    spark: SparkSession, tables: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Write each feed's table to ``<output>/<feed>``, then read back and return the lines.

    The format has no quoting, so rows whose text contains a comma or line break are quarantined in
    the Parquet table ``<output>/set_aside/<feed>`` instead.
    """
    with publishing(spark, output) as staging_dir:
        for name, table in tables.items():
            feed = FEEDS[name]
            has_delimiter = F.concat_ws("", *feed.text_columns).rlike("[,\r\n]")
            write_delimited(
                table.filter(~has_delimiter).select(*feed.columns),
                f"{staging_dir}/{name}",
            )
            compact_partitions(table.filter(has_delimiter)).write.parquet(
                f"{staging_dir}/set_aside/{name}"
            )
    record_id = to_integer(get_field(F.col("line"), 1)).alias("record_id")
    exported = (
        read_lines(spark, f"{output}/{name}").select(
            F.lit(name).alias("feed"), record_id, "line"
        )
        for name in tables
    )
    return reduce(DataFrame.unionByName, exported)
