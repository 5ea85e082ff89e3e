"""SparkSession setup and configuration helpers for tuning job parallelism."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_ROWS_PER_TASK = 1_000_000
_BYTES_PER_TASK = 16 * 2**20
_ROWS_PER_SHORT_TASK = 50_000
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reduce the overhead of repeatedly building large query plans in iterative jobs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "kithwork",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Set cluster size, memory and directories via ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or one per core if unset.

    On a cluster, executors may still be starting, so the fallback is at least Spark's default.
    """
    n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    n_cores = spark.sparkContext.defaultParallelism
    if spark.conf.get(SHUFFLE_PARTITIONS, None):
        return n_partitions
    return n_cores if is_local(spark) else max(n_cores, n_partitions)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_cleanup_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to delete shuffle files as soon as each action completes.

    Otherwise, shuffle files from loop iterations accumulate until JVM garbage collection runs.
    """
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return using_settings(spark, {cleanup_key: "true"})


def small_shuffle_conf(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily tune Spark for a long chain of small shuffles with salted keys.

    Adaptive query execution and broadcast joins are disabled because each adds more latency than a
    step takes. The partition count is instead fixed from the approximate row count, ``n_rows``.
    Every task reports metrics for the whole chain, so partitions are capped at one per core until
    they grow large.
    """
    max_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK + 1
    )
    n_partitions = min(
        get_shuffle_partitions(spark),
        n_rows // _ROWS_PER_SHORT_TASK + 1,
        max_partitions,
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Let identical stages share one generated class, so it is compiled only once.
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        SHUFFLE_PARTITIONS: str(n_partitions),
    }
    return using_settings(spark, settings)


def get_partitions_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return ``get_shuffle_partitions``, increased if needed to limit the rows per partition."""
    return max(get_shuffle_partitions(spark), n_rows // _ROWS_PER_TASK + 1)


def bounded_partition_conf(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily cap partition size and scale the partition count with ``n_rows``.

    Spark sizes partitions by compressed bytes, which can expand tenfold or more in a sort or hash
    table, and it never splits a shuffle into more than the configured number of partitions.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {SHUFFLE_PARTITIONS: str(get_partitions_for_rows(spark, n_rows))}
    for size_key in (
        "files.maxPartitionBytes",
        "adaptive.advisoryPartitionSizeInBytes",
    ):
        configured_size = spark.conf.get(f"spark.sql.{size_key}", None) or str(
            _BYTES_PER_TASK
        )
        settings[f"spark.sql.{size_key}"] = str(
            min(parse_bytes(configured_size), _BYTES_PER_TASK)
        )
    return using_settings(spark, settings)
