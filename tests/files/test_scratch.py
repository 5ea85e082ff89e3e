"""Intermediate tables are stored in the checkpoint directory and deleted only by their owner."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kithwork.files.scratch import (
    MaterializedTable,
    materialize,
    get_checkpoint_dir,
    tidy,
)
from tests.support import rows, list_scratch_folders


def get_input_folder(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_replace_records_metrics_and_deletes_previous_version(spark):
    other_table = MaterializedTable(spark.range(1))
    table = MaterializedTable(spark.range(3))
    original_dir = get_input_folder(table.rows)
    table.replace(table.rows.selectExpr("id + 1 AS id"), total=F.sum("id"))
    assert (rows(table.rows), table.measures) == ([(1,), (2,), (3,)], {"total": 6})
    assert get_input_folder(table.rows).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert not original_dir.exists()
    assert rows(other_table.rows) == [(0,)]


def test_tidy_deletes_intermediate_tables_unused_by_result(spark):
    @tidy
    def double_ids(df):
        return materialize(materialize(df).selectExpr("2 * id AS id"))

    @tidy
    def filter_above_mean(df):
        mean_df = materialize(double_ids(df).select(F.avg("id")))
        return double_ids(double_ids(df)).filter(F.col("id") > mean_df.scalar())

    input_df = materialize(spark.range(3))
    dirs_before = list_scratch_folders(spark)
    assert rows(filter_above_mean(input_df)) == [(4,), (8,)]
    assert len(list_scratch_folders(spark) - dirs_before) == 2
    assert input_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_checkpoint_dir_once(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_dir(session)
        == get_checkpoint_dir(session)
        == str(next(tmp_path.iterdir()))
    )
