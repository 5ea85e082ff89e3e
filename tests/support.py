"""Helpers for building test tables and comparing results with DuckDB."""

import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout, suppress
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from kithwork.session import using_settings
from kithwork.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BIGINT[]": "array<bigint>"}


def make_arrow_table(name, records):
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def write_data_folder(folder, **tables):
    """Write every table in ``SCHEMAS`` to Parquet, leaving unspecified tables empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def follow_records(edges):
    """Build follow records from (follower, followee) or (follower, followee, hour) tuples."""
    return [(i, *edge, 1)[:4] + ("why",) for i, edge in enumerate(edges, 1)]


def action_records(visits):
    """Build activity log records from (user, page) or (user, page, hour) tuples."""
    return [
        (i, *visit[:2], "glance", (*visit, 1)[2]) for i, visit in enumerate(visits, 1)
    ]


def line_records(lines, file_name="feed.txt"):
    return [(line_no, file_name, line) for line_no, line in enumerate(lines, 1)]


def make_profiles(spark, records):
    return spark.createDataFrame(make_arrow_table("user_profiles", records))


def make_follows(spark, edges):
    return spark.createDataFrame(
        make_arrow_table("follow_edges", follow_records(edges))
    )


def make_activity(spark, visits):
    return spark.createDataFrame(
        make_arrow_table("activity_log", action_records(visits))
    )


def make_lines(spark, lines, file_name="feed.txt"):
    return spark.createDataFrame(
        make_arrow_table("text_lines", line_records(lines, file_name))
    )


def rows(df):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return _sort_nulls_first(map(tuple, df.collect()))


def get_query_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def recorded_plans(spark):
    """Yield a list, populated on exit with the physical plan of every action run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    previous_id = get_last_execution_id()
    yield plans
    runs = (
        store.execution(i) for i in range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans.extend(run.get().physicalPlanDescription() for run in runs if run.isDefined())


def get_shuffle_partition_counts(plans, key):
    """Return the partition count of each shuffle in ``plans`` whose first key is ``key``."""
    return [
        int(n)
        for n in re.findall(rf"hashpartitioning\({key}#[^)]*, (\d+)\)", "".join(plans))
    ]


def largest_partition_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    with using_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def list_scratch_folders(spark):
    return {
        path.name
        for path in Path(spark.conf.get("spark.checkpoint.dir")).glob("kithwork-*")
    }


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file currently on disk, keyed by file name."""
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    sizes = {}
    for local_dir in local_dirs:
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path.name] = path.stat().st_size
    return sizes


def read_output_lines(folder):
    """Read the lines of a folder's part files in file name order."""
    parts = sorted(Path(folder).glob("part-*"))
    return b"".join(part.read_bytes() for part in parts).decode().split("\n")[:-1]


def connect(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir, statement):
    with connect(data_dir) as connection:
        return _sort_nulls_first(connection.sql(statement).fetchall())


def assert_matches_sql(df, data_dir, statement):
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect(data_dir) as connection:
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        expected_rows = _sort_nulls_first(result.fetchall())
    actual_rows = rows(df)
    if "double" in types:
        assert len(actual_rows) == len(expected_rows)
        for actual, expected in zip(actual_rows, expected_rows):
            assert actual == tuple(_approx_if_float(value) for value in expected), (
                actual,
                expected,
            )
    else:
        actual, expected = Counter(map(repr, actual_rows)), Counter(
            map(repr, expected_rows)
        )
        assert (
            actual == expected
        ), f"extra {list(actual - expected)[:5]}, missing {list(expected - actual)[:5]}"


def parametrize_queries(cases):
    """Parametrize a test with (query, statement) pairs, using query names as test IDs."""
    names = [query.__name__ for query in cases]
    return pytest.mark.parametrize(
        ("query", "statement"), list(cases.items()), ids=names
    )


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9, abs=0) if isinstance(value, float) else value


def _sort_nulls_first(records):
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )
