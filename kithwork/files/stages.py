"""Named stage checkpoints that let a later run resume from intermediate results."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kithwork.files import folders
from kithwork.files.lineage import fingerprint

FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Stages:
    """Stage checkpoints for one job and input, each stored in ``<folder>/<name>/attempt-*``.

    Each attempt writes to its own directory and gets a completion marker only after all its files
    are written. Partial output is therefore never read and needs no cleanup.
    """

    spark: SparkSession
    folder: str

    def bind_to(self, *inputs: DataFrame) -> None:
        """Record the fingerprint of ``inputs``, raising if it differs from an earlier run's."""
        folders.ensure_signature(self.spark, self.folder, fingerprint(*inputs))

    def finished_path(self, name: str) -> str | None:
        """Return the path of a completed attempt of the stage, or None if there is none."""
        stage_dir = f"{self.folder}/{name}"
        attempts = (
            f"{stage_dir}/{attempt}"
            for attempt in folders.list_child_names(self.spark, stage_dir)
        )
        return next(
            (
                a
                for a in attempts
                if folders.exists(self.spark, f"{a}/{FINISHED_MARKER}")
            ),
            None,
        )

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the stage's Parquet checkpoint, calling ``build`` only if none has completed."""
        return self.spark.read.parquet(self._run(name, build, "parquet"))

    def lines(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Like ``table``, but checkpoint a single string column as plain text."""
        return self.spark.read.text(self._run(name, build, "text")).toDF("line")

    def _run(self, name: str, build: Callable[[], DataFrame], file_format: str) -> str:
        path = self.finished_path(name)
        if path is None:
            path = f"{self.folder}/{name}/attempt-{uuid.uuid4().hex}"
            build().write.save(path, file_format)
            folders.write_text_file(self.spark, f"{path}/{FINISHED_MARKER}")
        return path
