"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle,
which does not hold when one was just aggregated on the join key. That is the usual case here, so
hot keys are salted explicitly. A row's salt is a hash of its content, so it is deterministic across
task retries. Exact duplicates get the same salt, so aggregate them before joining.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable
from kithwork.functions.numbers import ceil_div
from kithwork.session import get_shuffle_partitions

SALT = "_salt"

_SHARES_PER_TASK = 4
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


class HotKeys:
    """Detect keys with too many rows for one task and choose the number of salts for each.

    ``keys_df`` has one row per key occurrence. It is sampled once, on first use, so an instance can
    be reused across joins on the same kind of key. The sample only affects partitioning: the join
    result is correct for any salt counts.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        self._keys = keys_df

    @classmethod
    def at_either_end(cls, pairs: DataFrame) -> "HotKeys":
        """Detect hot IDs across both columns of ``pairs`` in a single pass."""
        return cls(pairs.select(F.explode(F.array(*pairs.columns))))

    @cached_property
    def salts(self) -> dict[int, int]:
        """Map each hot key's hash to its salt count, a power of two that scales with its row count.

        A key is hot if it exceeds a quarter of the average rows per task. There are therefore at
        most four hot keys per task, and together they have at most eight salts per task.
        """
        max_hot_keys = _SHARES_PER_TASK * get_shuffle_partitions(
            self._keys.sparkSession
        )
        hashes = self._keys.select(F.xxhash64(*self._keys.columns).alias("hash"))
        counts = hashes.sample(_SAMPLE_FRACTION, seed=0).groupBy("hash").count()
        threshold = counts.select(F.sum("count") / max_hot_keys).scalar()
        n_rows = F.col("count")
        hot_counts = counts.filter(
            n_rows > F.greatest(threshold, F.lit(_MIN_SAMPLE_COUNT))
        )
        exponents = hot_counts.select(
            "hash", F.ceil(F.log2(n_rows / threshold))
        ).collect()
        return {key_hash: 2**exponent for key_hash, exponent in exponents}

    def scatter(self, df: DataFrame, keys: Sequence[str], by: str = "*") -> DataFrame:
        """Assign each hot-key row one of its key's salts, and all other rows salt 0.

        Rows with the same key and the same value in column ``by`` get the same salt.
        """
        n_salts = self._n_salts(keys)
        salt = F.when(n_salts > 1, _content_salt(df.select(by), n_salts))
        return df.withColumn(SALT, F.coalesce(salt, F.lit(0)))

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each hot-key row once per salt, and assign all other rows salt 0."""
        return df.withColumn(SALT, _explode_salts(self._n_salts(keys)))

    def _n_salts(self, keys: Sequence[str]) -> Column:
        # Build a SQL string to avoid a JVM call for each of potentially thousands of literals.
        cast_keys = (
            f"CAST(`{key}` AS {data_type})"
            for key, (_, data_type) in zip(keys, self._keys.dtypes)
        )
        hash_expr = f"xxhash64({', '.join(cast_keys)})"
        hashes_by_n_salts = defaultdict(list)
        for key_hash, n_salts in self.salts.items():
            hashes_by_n_salts[n_salts].append(f"{key_hash}L")
        cases = (
            f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in hashes_by_n_salts.items()
        )
        return (
            F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
            if hashes_by_n_salts
            else F.lit(1)
        )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to a ``dimension`` that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The dimension is broadcast if it
    is small enough; otherwise the hot keys are salted. Detecting them requires a scan of the keys,
    so if ``facts`` is expensive to compute, set ``skewed_like`` to its source table or to a
    ``HotKeys`` instance shared across joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the dimension's copies")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_keys, how)
    skew_source = facts if skewed_like is None else skewed_like
    hot_keys = (
        skew_source
        if isinstance(skew_source, HotKeys)
        else HotKeys(skew_source.select(join_keys))
    )
    if not hot_keys.salts:
        return facts.join(dimension, join_keys, how)
    joined = hot_keys.scatter(facts, join_keys).join(
        hot_keys.replicate(dimension, join_keys), [*join_keys, SALT], how
    )
    return joined.drop(SALT)


def join_large_dimension(facts: DataFrame, dimension: DataFrame, on: str) -> DataFrame:
    """Left join materialized ``facts`` without hot keys to a ``dimension`` that may be far larger.

    Spark cannot broadcast the preserved side of an outer join and would shuffle the whole dimension.
    It can broadcast ``facts`` in a semi-join, so one is used to prefilter the dimension.
    """
    return facts.join(dimension.join(facts, on, "left_semi"), on, "left")


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = 1024
) -> DataFrame:
    """Perform a many-to-many inner join on a key that may be skewed on both sides.

    A hot key's matches are split into tiles of about ``tile_rows`` by ``tile_rows``, which are
    distributed across tasks. Both inputs are read more than once, so they should be materialized.
    """
    n_partitions = get_shuffle_partitions(left.sparkSession)
    tile_keys = [on, "_left_salt", "_right_salt"]
    is_left = F.col("is_left")

    def count_salts(side_filter: Column) -> Column:
        return F.least(
            ceil_div(F.count_if(side_filter), tile_rows), F.lit(n_partitions)
        ).cast("int")

    tagged_keys = left.select(on, F.lit(True).alias("is_left")).union(
        right.select(on, F.lit(False))
    )
    salt_counts = MaterializedTable(
        tagged_keys.groupBy(on)
        .agg(
            count_salts(is_left).alias("_left_salt"),
            count_salts(~is_left).alias("_right_salt"),
        )
        .filter(F.greatest("_left_salt", "_right_salt") > 1),
        n=F.count("*"),
    )
    # Pin the partition count: AQE coalesces by input size, but the output is far larger.
    if not salt_counts.measures["n"]:
        salt_counts.discard()
        return left.repartition(n_partitions, on).join(
            right.repartition(n_partitions, on), on
        )

    def partition_by_tile(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        n_salts, n_other_salts = (
            F.greatest(name, F.lit(1)) for name in (salt_col, other_salt_col)
        )
        return (
            join_dimension(df, salt_counts.rows, on, "left")
            .withColumn(salt_col, _content_salt(df, n_salts))
            .withColumn(other_salt_col, _explode_salts(n_other_salts))
            .repartition(n_partitions, *tile_keys)
        )

    left_tiles = partition_by_tile(left, "_left_salt", "_right_salt")
    right_tiles = partition_by_tile(right, "_right_salt", "_left_salt")
    return left_tiles.join(right_tiles, tile_keys).drop("_left_salt", "_right_salt")


def _content_salt(df: DataFrame, n_salts: Column) -> Column:
    hashable_cols = [name for name, data_type in df.dtypes if "map<" not in data_type]
    return F.pmod(F.xxhash64(*hashable_cols), n_salts).cast("int")


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))
