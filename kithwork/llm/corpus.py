"""Helpers for reading corpus tables and joining them without shuffling the text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable

# About 32 MB of ids, or 100 MB as a hash table.
MAX_BROADCAST_VALUES = 4_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from the Parquet file or directory ``{folder}/{table}.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def materialize_lookup_table(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Materialize a lookup table for joining to documents, and broadcast it if it is small enough.

    Lookup tables are tiny relative to the text, so broadcasting pays off beyond Spark's own
    threshold. Above ``MAX_BROADCAST_VALUES`` the join shuffles as usual. Pass ``values_per_row``
    if the rows contain arrays.
    """
    row_size = F.lit(len(df.columns)) if values_per_row is None else values_per_row
    materialized = MaterializedTable(df, n_values=F.sum(row_size))
    can_broadcast = (materialized.measures["n_values"] or 0) <= MAX_BROADCAST_VALUES
    return F.broadcast(materialized.rows) if can_broadcast else materialized.rows


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep one row per key.

    The row with the greatest ``order_col`` value is kept, with nulls sorting lowest. Only the keys
    are shuffled to check for duplicates.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    duplicate_keys = valid_df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return valid_df
    duplicate_keys = materialize_lookup_table(duplicate_keys)
    keyed_rows = valid_df.select(key, F.struct("*").alias("row"))
    max_row = F.max_by(
        "row", F.struct(F.col("row")[order_col], F.to_json("row"))
    ).alias("row")
    deduplicated = (
        keyed_rows.join(duplicate_keys, key, "left_semi").groupBy(key).agg(max_row)
    )
    return (
        keyed_rows.join(duplicate_keys, key, "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``excluded`` on ``doc_id``, preserving the columns of ``docs``."""
    excluded_ids = materialize_lookup_table(excluded.select("doc_id").distinct())
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def bounded_sample(df: DataFrame, row_hash: Column, n_rows: int) -> DataFrame:
    """Return the ``n_rows`` distinct rows with the lowest 64-bit ``row_hash``.

    A plain top-k would send ``n_rows`` rows from every task to a single task. To avoid that, the
    distinct count is estimated first and a hash threshold prefilters to about twice the sample size.
    """
    n_distinct = df.select(F.approx_count_distinct(row_hash)).first()[0]
    return (
        df.filter(row_hash <= sampling_hash_threshold(n_rows, n_distinct))
        .distinct()
        .orderBy(row_hash)
        .limit(n_rows)
    )


def sampling_hash_threshold(sample_size: int, n_distinct: int) -> float:
    """Return a threshold with about ``2 * sample_size`` of ``n_distinct`` 64-bit hashes below it."""
    return 2.0**64 * ((2 * sample_size + 100) / max(n_distinct, 1) - 0.5)


def assign_fold(n_folds: int) -> Column:
    """Return a zero-based fold that depends only on ``doc_id`` and is the same in any engine."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
