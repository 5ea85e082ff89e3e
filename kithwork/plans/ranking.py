"""Top-k, row numbering and mean comparisons that avoid moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, materialize
from kithwork.functions.numbers import floor_div

Order = Sequence[Column | str]

# At 16 bytes per run this is 32 MB, enough to number 250 TB of text without shuffling it.
_MAX_BROADCAST_RUNS = 2_000_000


def top(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``place``. Each task emits only its top ``k``."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group_col: str, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    For ``k`` under 1000 Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle,
    so each task shuffles at most ``k`` rows even for a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def add_row_numbers(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Add column ``name`` with each row's 1-based position in ``order``, which must have no ties."""
    return add_row_numbers_by_run(df.orderBy(*order), F.spark_partition_id(), name)


def add_row_numbers_by_run(df: DataFrame, run_key: Column, name: str) -> DataFrame:
    """Add 1-based row numbers to data that is already in sorted runs, such as text file splits.

    ``run_key`` identifies and orders the runs. A row's number is its run's offset plus its position
    in the run. Positions are materialized before they are counted, because a second scan might
    be split differently if the cluster has been resized in between.
    """
    indexed = materialize(
        df.withColumns({"_run": run_key, "_at": F.monotonically_increasing_id()})
    )
    run_stats = indexed.groupBy("_run").agg(
        F.count("*").alias("n"), F.min("_at").alias("first")
    )
    # The unpartitioned window has one row per run, so it is no larger than the job's task list.
    preceding_rows = F.sum("n").over(Window.orderBy("_run")) - F.col("n")
    run_id = F.xxhash64("_run").alias("_run_id")
    offset = preceding_rows - F.col("first")
    offset_table = MaterializedTable(
        run_stats.select(run_id, offset.alias("_offset")), n=F.count("*")
    )
    offsets = (
        F.broadcast(offset_table.rows)
        if offset_table.measures["n"] <= _MAX_BROADCAST_RUNS
        else offset_table.rows
    )
    row_number = (F.col("_offset") + F.col("_at") + 1).alias(name)
    return (
        indexed.select("*", run_id)
        .join(offsets, "_run_id")
        .select(row_number, *df.columns)
    )


def is_above_mean(df: DataFrame, count: str) -> Column:
    """Return a predicate for whether the column ``count`` is strictly above its mean over ``df``.

    An integer exceeds the mean exactly when it exceeds the mean's floor, so no precision is lost.
    """
    floor_of_mean = df.select(floor_div(F.sum(count), F.nullifzero(F.count(count))))
    return F.col(count) > floor_of_mean.scalar()
