"""Check that streaming tables match their reference SQL once all available input is processed."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kithwork.session import using_settings
from kithwork.streaming import queries, sql, tables
from tests import awkward_network
from tests.support import make_arrow_table, assert_matches_sql, parametrize_queries

CASES = {
    queries.stream_activity_ingest: sql.STREAM_ACTIVITY_INGEST,
    queries.stream_top_pages: sql.STREAM_TOP_PAGES,
    queries.stream_user_activity: sql.STREAM_USER_ACTIVITY,
    queries.stream_inactivity_spells: sql.STREAM_INACTIVITY_SPELLS,
    queries.stream_region_traffic: sql.STREAM_REGION_TRAFFIC,
    queries.stream_one_way_follows: sql.STREAM_ONE_WAY_FOLLOWS,
    queries.stream_visits_after_follow: sql.STREAM_VISITS_AFTER_FOLLOW,
}


def write_batches(data_dir, n_batches):
    """Write the edge-case dataset in batches, out of event-time order, yielding each batch index."""
    network = awkward_network.generate_tables()
    for records in network.values():
        random.Random(5).shuffle(records)
    for batch_idx in range(n_batches):
        for name, records in network.items():
            batch = (
                records[batch_idx::n_batches]
                if name != "user_profiles"
                else records * (batch_idx == 0)
            )
            (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, batch),
                data_dir / f"{name}.parquet" / f"{batch_idx}.parquet",
            )
        yield batch_idx


@parametrize_queries(CASES)
def test_matches_sql(spark, data, query, statement):
    assert_matches_sql(query(spark, data), data, statement)


@parametrize_queries(CASES)
def test_matches_sql_after_late_data_restarts_and_crash(
    spark, tmp_path, monkeypatch, query, statement
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "live")
    original_write_table = tables.write_table

    def write_and_crash(df, path):
        original_write_table(df, path)
        raise OSError("crashed before the batch was committed")

    with using_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for batch_idx in write_batches(tmp_path / "data", 3):
            if batch_idx == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(tables, "write_table", write_and_crash)
                    query(spark, data_dir, output_dir)
            assert_matches_sql(query(spark, data_dir, output_dir), data_dir, statement)
        assert_matches_sql(query(spark, data_dir, output_dir), data_dir, statement)
