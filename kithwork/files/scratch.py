"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage in a way that survives executor loss. It also gives
the planner accurate size statistics for deciding whether to broadcast the table.
"""

import functools
import logging
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any, ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kithwork.files.folders import get_fs_and_path
from kithwork.files.lineage import get_input_paths
from kithwork.files.parquet import read_table
from kithwork.session import is_local

logger = logging.getLogger(__name__)

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_call_scratch_folders: ContextVar[list["ScratchFolder"]] = ContextVar("made_in_call")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kithwork-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A temporary directory under the checkpoint directory, deleted when the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        self.name = f"kithwork-{uuid.uuid4().hex}"
        self.path = f"{get_checkpoint_dir(spark).rstrip('/')}/{self.name}"
        self._file_system, self._made = get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)
        _call_scratch_folders.get([]).append(self)

    def discard(self) -> None:
        """Delete the directory immediately. Call only when nothing will read it again."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for temporary output that need not outlive the application."""
    return f"{ScratchFolder(spark).path}/{name}"


class MaterializedTable:
    """A DataFrame materialized to Parquet, which an iterative job can replace on each iteration.

    Keyword arguments are aggregate metrics observed during the write, so a loop can check for
    convergence without a second job. Their values are available in ``measures``.
    """

    rows: DataFrame
    measures: dict[str, Any]

    def __init__(self, df: DataFrame, **measures: Column) -> None:
        self._store(df, measures)

    def replace(self, df: DataFrame, **measures: Column) -> None:
        """Materialize ``df``, which may depend on the current version, then delete that version."""
        previous_dir = self._folder
        self._store(df, measures)
        previous_dir.discard()

    def discard(self) -> None:
        """Delete the underlying files. Plans built on ``rows`` can no longer run."""
        self._folder.discard()

    def _store(self, df: DataFrame, measures: dict[str, Column]) -> None:
        spark = df.sparkSession
        observation = Observation()
        if measures:
            df = df.observe(
                observation, *(m.alias(name) for name, m in measures.items())
            )
        self._folder = ScratchFolder(spark)
        df.write.mode("append").parquet(self._folder.path)
        self.rows = read_table(spark, self._folder.path, df.schema)
        self.measures = observation.get if measures else {}
        logger.info("stored %s in %s %s", df.columns, self._folder.path, self.measures)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and read it back, so reuse does not recompute it."""
    return MaterializedTable(df).rows


def tidy(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate a job to clean up the scratch directories it created that its result does not read.

    The job must return a DataFrame, a tuple of DataFrames, or None. Ownership of the remaining
    directories passes to the enclosing ``@tidy`` job, if there is one.
    """

    @functools.wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        created_dirs: list[ScratchFolder] = []
        token = _call_scratch_folders.set(created_dirs)
        try:
            result = job(*args, **kwargs)
        finally:
            _call_scratch_folders.reset(token)
        result_dfs = (
            () if result is None else result if isinstance(result, tuple) else (result,)
        )
        input_paths = [get_input_paths(df) for df in result_dfs] if created_dirs else []
        for scratch_dir in created_dirs:
            if None in input_paths or any(
                scratch_dir.name in path for paths in input_paths for path in paths
            ):
                _call_scratch_folders.get([]).append(scratch_dir)
            else:
                scratch_dir.discard()
        return result

    return wrapper
