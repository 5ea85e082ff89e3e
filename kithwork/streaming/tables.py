"""Parquet sinks that write each micro-batch exactly once.

Each batch is committed to the directory ``batch=<id>`` with a single rename. When Spark replays a
batch after a crash, that directory is either complete and left as is, or missing and then written.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.files.folders import list_child_numbers, exists, get_fs_and_path
from kithwork.files.parquet import write_table

MergeRule = Callable[[str], Column]

# Optional tombstone column for keyed tables. A key is deleted when its merged value is true.
WITHDRAWN = "is_withdrawn"


def latest(column: str) -> Column:
    """Return a key's most recently written value (a last-write-wins merge rule)."""
    return F.max_by(column, "batch")


@dataclass(frozen=True)
class AppendTable:
    """An append-only table whose directory can be read by any Parquet reader."""

    spark: SparkSession
    folder: str
    schema: str
    _written: dict[int, str] = field(default_factory=dict, init=False, compare=False)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch's rows, unless that batch is already committed."""
        path = f"{self.folder}/batch={batch_id}"
        if not exists(self.spark, path):
            write_table(df, path)
            self._written[batch_id] = path

    def expire(self, before: int) -> None:
        """Delete batches with ids below ``before``, but only those written by this instance."""
        for batch_id in [batch_id for batch_id in self._written if batch_id < before]:
            fs, path = get_fs_and_path(self.spark, self._written.pop(batch_id))
            fs.delete(path, True)

    def batch_ids(self, before: int | None = None) -> list[int]:
        """List the committed batch ids in order, optionally only those below ``before``."""
        committed = list_child_numbers(self.spark, self.folder, "batch=")
        return [
            batch_id for batch_id in committed if before is None or batch_id < before
        ]

    def batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        reader = self.spark.read.schema(f"{self.schema}, batch bigint")
        if batch_ids:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(
            *(f"{self.folder}/batch={batch_id}" for batch_id in batch_ids)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, optionally only those with ids below ``before``."""
        return self.batches(self.batch_ids(before)).drop("batch")

    def newest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, optionally the latest with an id below ``before``."""
        return self.batches(self.batch_ids(before)[-1:]).drop("batch")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. The rules in ``merge`` combine non-key columns.

    An upsert writes only the changed keys, so its cost scales with batch size, not table size.
    Readers merge the latest snapshot with up to ``snapshot_every`` subsequent upserts.

    At each snapshot, a running job deletes the data it wrote before the previous snapshot, which
    gives readers ``snapshot_every`` batches to finish. Files from earlier runs are not deleted.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Mapping[str, MergeRule]
    snapshot_every: int = 32

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Apply a batch's changes, at most one per key, unless that batch was already applied."""
        self._changes.append(batch_id, changes)
        if (batch_id + 1) % self.snapshot_every == 0:
            self._snapshots.append(batch_id, self._merged(self.versions(batch_id + 1)))
            prev_snapshot_id = batch_id - self.snapshot_every
            self._snapshots.expire(before=prev_snapshot_id)
            self._changes.expire(before=prev_snapshot_id + 1)

    def versions(self, before: int | None = None) -> DataFrame:
        """Read the unmerged row versions, optionally as of just before the given batch."""
        snapshot_ids = self._snapshots.batch_ids(before)[-1:]
        change_ids = [
            n
            for n in self._changes.batch_ids(before)
            if n > max(snapshot_ids, default=-1)
        ]
        return self._snapshots.batches(snapshot_ids).union(
            self._changes.batches(change_ids)
        )

    def read(self) -> DataFrame:
        """Read the current merged state of the table."""
        return self._merged(self.versions()).drop(WITHDRAWN)

    def _merged(self, versions: DataFrame) -> DataFrame:
        keys = [name for name in versions.columns if name not in (*self.merge, "batch")]
        merged = versions.groupBy(*keys).agg(
            *(rule(c).alias(c) for c, rule in self.merge.items())
        )
        return merged.filter(~F.col(WITHDRAWN)) if WITHDRAWN in self.merge else merged

    @cached_property
    def _changes(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/changes", self.schema)

    @cached_property
    def _snapshots(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/snapshots", self.schema)
