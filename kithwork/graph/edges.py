"""Message-passing primitives for iterative graph algorithms."""

import math
from functools import reduce
from types import TracebackType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable
from kithwork.functions.rows import explode_rows
from kithwork.plans.skew import SALT, HotKeys, join_dimension
from kithwork.session import get_shuffle_partitions

_LEAST_EDGES_PER_CELL = 100_000
_BYTES_PER_SIDE = 384 * 2**20
_BYTES_PER_USER = 56
_BANDS_PER_PART = 3


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair of ids into two (``src``, ``dst``) edges, one per direction."""
    left_col, right_col = pairs.columns
    return pairs.select(
        explode_rows(["src", "dst"], [left_col, right_col], [right_col, left_col])
    )


def count_degrees(pairs: DataFrame, name: str) -> DataFrame:
    """Count the occurrences of each ``user_id`` in ``pairs``, as column ``name``."""
    endpoints = pairs.select(F.explode(F.array(*pairs.columns)).alias("user_id"))
    return endpoints.groupBy("user_id").agg(F.count("*").alias(name))


def build_self_loops(users: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return an edge from each ``user_id`` to itself.

    Self-loops deliver a user's own value along with their neighbours'. Each step then reads the
    values only once, so steps can be chained without the query plan doubling each time.
    """
    return users.select(
        F.col("user_id").alias("src"), F.col("user_id").alias("dst"), *extra_cols
    )


def is_own() -> Column:
    """Return whether a message from ``EdgeSet.send`` arrived over a self-loop."""
    return F.col("src") == F.col("user_id")


class EdgeSet:
    """Edges from ``src`` to ``dst``, partitioned once so that each step shuffles only values.

    A hub's edges are salted across partitions. ``edges`` should come from materialized tables, as
    the cache is rebuilt from them if an executor is lost. Use as a context manager.
    """

    def __init__(self, edges: DataFrame) -> None:
        self._hot = HotKeys(edges.select("src"))
        self._keys = ["src", SALT] if self._hot.salts else ["src"]
        self._rows = (
            (self._hot.scatter(edges, ["src"]) if self._hot.salts else edges)
            .repartition(get_shuffle_partitions(edges.sparkSession), *self._keys)
            .sortWithinPartitions(*self._keys)
        )

    def __enter__(self) -> "EdgeSet":
        # The planner knows a cached table's partitioning only once the cache is populated.
        self._rows.persist().count()
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._rows.unpersist()

    def send(self, values: DataFrame) -> DataFrame:
        """Send each ``user_id``'s row of ``values`` along its outgoing edges.

        In the result, ``user_id`` is the receiver and ``src`` the sender.
        """
        senders = values.withColumnRenamed("user_id", "src")
        senders = self._hot.replicate(senders, ["src"]) if self._hot.salts else senders
        return (
            self._rows.join(senders, self._keys)
            .drop(SALT)
            .withColumnRenamed("dst", "user_id")
        )

    def fetch(self, receivers: DataFrame, values: DataFrame) -> DataFrame:
        """Return the messages from ``send(values)`` for ``receivers``, using only their edges.

        The result includes the columns of ``receivers``. All edges must be bidirectional.
        """
        requests = self.send(receivers).withColumns(
            {"src": F.col("user_id"), "user_id": F.col("src")}
        )
        senders = values.withColumnRenamed("user_id", "src")
        return join_dimension(requests, senders, "src", skewed_like=self._hot)


class EdgeGrid:
    """Edges from ``src`` to ``dst``, 2D-partitioned for summing each user's incoming messages.

    In an ``EdgeSet``, a user's senders are spread across all tasks, so nearly every edge shuffles a
    row. Here senders are partitioned into a few *parts* and receivers into *bands*, and each task
    handles the edges from one part to one band. A step shuffles each user's values once, reused by
    all bands, plus at most one partial sum per user and part. A hub's edges span all bands.

    There is one task per core, or more if a part's or band's share of ``n_users``, at ``n_values``
    numbers each, would not fit in a task's memory. Use as a context manager.
    """

    def __init__(self, edges: DataFrame, n_users: int, n_values: int = 1) -> None:
        self._saved = MaterializedTable(edges, n=F.count("*"))
        n_cores = edges.sparkSession.sparkContext.defaultParallelism
        n_cells = min(n_cores, self._saved.measures["n"] // _LEAST_EDGES_PER_CELL + 1)
        min_partitions = (
            n_users * (_BYTES_PER_USER + 8 * n_values) // _BYTES_PER_SIDE + 1
        )
        self._n_parts = max(
            min_partitions, math.ceil(math.sqrt(n_cells / _BANDS_PER_PART))
        )
        self.n_bands = max(min_partitions, n_cells // self._n_parts)
        band = F.pmod(F.xxhash64("dst"), F.lit(self.n_bands))
        self._bands = [
            self._in_parts(
                self._saved.rows.filter(band == band_index)
            ).sortWithinPartitions("src")
            for band_index in range(self.n_bands)
        ]

    def __enter__(self) -> "EdgeGrid":
        reduce(DataFrame.union, [band.persist() for band in self._bands]).count()
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        for band in self._bands:
            band.unpersist()
        self._saved.discard()

    def gather(self, values: DataFrame, *aggregates: Column) -> DataFrame:
        """Join edges to their senders' ``values`` and compute ``aggregates`` per receiving ``user_id``.

        ``values`` should be materialized, because its query plan is repeated for every band.
        """
        senders = self._in_parts(values.withColumnRenamed("user_id", "src")).hint(
            "merge"
        )
        messages = (band.join(senders, "src").drop("src") for band in self._bands)
        return (
            reduce(DataFrame.union, messages)
            .groupBy(F.col("dst").alias("user_id"))
            .agg(*aggregates)
        )

    def _in_parts(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._n_parts, "src")
