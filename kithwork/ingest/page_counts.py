"""Maintain page access counts incrementally, without rescanning the historical log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.files.folders import list_child_numbers, publishing
from kithwork.files.parquet import read_table
from kithwork.files.scratch import materialize, tidy
from kithwork.operators.pages import page_access_counts
from kithwork.plans.skew import join_dimension
from kithwork.sources.feeds import ACTIVITY
from kithwork.sources.records import parse_usable_records

_COUNTS_SCHEMA = "page_id bigint, n_before bigint, n_added bigint, n_accesses bigint"


@dataclass(frozen=True)
class PageCountStore:
    """Versioned snapshots under ``folder``, each holding the counts and the applied file names.

    Both are published in one atomic rename. If a run fails, the previous version stays current and
    the next run applies the pending files exactly once.
    """

    spark: SparkSession
    folder: str

    def start(self, activity: DataFrame) -> None:
        """Initialize ``n_before`` from the existing log. No-op if already initialized."""
        if not self._versions():
            counts = page_access_counts(activity).select(
                "page_id",
                F.col("n_accesses").alias("n_before"),
                F.lit(0).alias("n_added"),
            )
            empty_manifest = self.spark.range(0).select(F.lit("").alias("file_name"))
            self._publish(0, counts, empty_manifest)

    @tidy
    def apply(self, lines: DataFrame) -> None:
        """Add the accesses in ``lines`` to the counts, skipping files already applied."""
        version = self._latest()
        applied_files = self._table(version, "applied_files", "file_name string")
        incoming_files = lines.select("file_name").distinct()
        new_files = materialize(
            incoming_files.join(applied_files, "file_name", "left_anti")
        )
        if new_files.isEmpty():
            return
        new_lines = join_dimension(lines, new_files, "file_name", "left_semi")
        accesses = parse_usable_records(new_lines, ACTIVITY, ["what_page"])
        counts = (
            self._table(version, "counts", _COUNTS_SCHEMA)
            .select("page_id", "n_before", "n_added")
            .union(accesses.select("what_page", F.lit(0), F.lit(1)))
            .groupBy("page_id")
            .agg(F.sum("n_before").alias("n_before"), F.sum("n_added").alias("n_added"))
        )
        self._publish(version + 1, counts, applied_files.union(new_files))

    def read(self) -> DataFrame:
        """Return the counts from the latest version."""
        return self._table(self._latest(), "counts", _COUNTS_SCHEMA)

    def _versions(self) -> list[int]:
        return list_child_numbers(self.spark, self.folder, "version-")

    def _latest(self) -> int:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"no saved page counts in {self.folder}")
        return versions[-1]

    def _table(self, version: int, name: str, schema: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/version-{version}/{name}", schema)

    def _publish(
        self, version: int, counts: DataFrame, applied_files: DataFrame
    ) -> None:
        n_before = F.col("n_before")
        n_added = F.col("n_added").cast("bigint")
        totals = counts.select(
            "page_id", n_before, n_added, (n_before + n_added).alias("n_accesses")
        )
        with publishing(self.spark, f"{self.folder}/version-{version}") as staging_dir:
            totals.write.parquet(f"{staging_dir}/counts")
            applied_files.write.parquet(f"{staging_dir}/applied_files")
