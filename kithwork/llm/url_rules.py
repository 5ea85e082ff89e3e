"""Allow or block URLs by host and path rules, using a sort-merge range join in Spark SQL.

In reverse domain notation, such as ``com.example.www.``, a host sorts directly before its
subdomains, so the keys prefixed by a rule's key form an interval. These intervals are either nested
or disjoint. Rules and URLs are sorted together, and a sweep maintains a stack of open intervals.

The first sweep matches each URL's host to rule hosts, and the second matches its path to the rule
paths on those hosts. Neither table needs to be small enough to broadcast, and stack depth is
bounded by rule nesting, so a list can have millions of rules, even on one host.

Edge cases: A null, empty or malformed URL has an empty host and path, and long URLs are not
truncated. Every row gets a verdict, including duplicates. Rules are deduplicated. Empty ``pages``
returns no rows, and empty ``rules`` gives the default verdict. Other columns pass through, unless
they share a name with one of the four added columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize, tidy
from kithwork.plans.skew import join_dimension

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_URL_PARTS = ["host", "path"]


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract a URL's ASCII-lowercased ``host`` and its ``path``, both empty without ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


@tidy
def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each ``url``.

    A rule has ``verdict``, ``host`` and ``path``. It matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest rule takes precedence, with ties broken by
    the longer host and then by ``block``. If no rule matches, as for a null or malformed URL,
    ``rule`` is null and the verdict is ``default``. A rule without a host or verdict is ignored,
    and a rule without a path matches every path. Duplicate rows are preserved.
    """
    rules = materialize(
        rules.filter("host <> '' AND verdict IS NOT NULL")
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.ifnull("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    url_parts = (
        part.alias(name) for name, part in parse_host_and_path(F.col("url")).items()
    )
    parsed = pages.select(*url_parts, F.struct("*").alias("row"))
    host_key = F.concat(
        F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")
    )

    def build_path_key(rule_host: Column) -> Column:
        return F.concat(rule_host, F.lit("/"), "path").alias("key")

    rule_hosts = rules.select(host_key.alias("key"), host_key.alias("value")).distinct()
    host_matches = match_prefixes(
        parsed.select(_URL_PARTS).distinct().withColumn("key", host_key), rule_hosts
    )
    probes = host_matches.select(*_URL_PARTS, F.explode("stack").alias("rule_host"))

    rule_name = F.concat("host", "path")
    decision = F.struct(
        F.length(rule_name).alias("size"),
        F.length("host").alias("reach"),
        rule_name.alias("rule"),
        "verdict",
    )
    rule_paths = rules.select(build_path_key(host_key), decision.alias("value"))
    best_matches = materialize(
        match_prefixes(
            probes.select(*_URL_PARTS, build_path_key(F.col("rule_host"))), rule_paths
        )
        .filter(F.size("stack") > 0)
        .groupBy(_URL_PARTS)
        .agg(F.max(F.array_max("stack")).alias("best"))
    )

    output_row = (
        F.col("row")
        .withField("host", F.col("host"))
        .withField("path", F.col("path"))
        .withField("rule", F.col("best.rule"))
        .withField("verdict", F.coalesce("best.verdict", F.lit(default)))
    )
    # Both sides come directly from a scan, so AQE can split partitions skewed by a hot URL.
    return parsed.join(best_matches, _URL_PARTS, "left").select(
        F.inline(F.array(output_row))
    )


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack`` to each point: the ``value`` of every prefix of its ``key``, shortest first.

    Both tables must have distinct rows. They are range-partitioned and sorted together, with the
    points' other columns as tiebreakers, so that a hot key spreads over several partitions. The
    stack at the start of an interval holds that interval and all enclosing ones. Each point takes
    the nearest preceding stack and drops the intervals that have since ended.
    """
    sort_keys = ["key", "is_point", *(name for name in points.columns if name != "key")]
    events = points.withColumn("is_point", F.lit(True)).unionByName(
        _build_interval_stacks(prefixes).withColumn("is_point", F.lit(False)),
        allowMissingColumns=True,
    )
    repartitioned = events.repartitionByRange(*sort_keys)
    # Materialize because range boundaries are sampled and would differ between evaluations.
    partitioned_events = materialize(
        repartitioned.withColumn("range", F.spark_partition_id())
    )

    # One row per partition, so the size is bounded by the job's task count.
    last_stacks = partitioned_events.groupBy("range").agg(
        F.max_by("stack", F.when(~F.col("is_point"), F.col("key"))).alias("stack")
    )
    latest_stack = F.last("stack", ignorenulls=True)
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_stacks = last_stacks.withColumn(
        "stack", latest_stack.over(preceding_window)
    )

    # The initial stack has a null key, so it sorts first in its partition.
    partition_window = Window.partitionBy("range").orderBy("key", "is_point")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    open_intervals = F.filter(
        "stack", lambda interval: F.col("key").cast("binary") < interval["end"]
    )
    return (
        partitioned_events.unionByName(initial_stacks, allowMissingColumns=True)
        .withColumn("stack", latest_stack.over(running_window))
        .filter("is_point")
        .select(
            *points.columns,
            F.coalesce(open_intervals["value"], F.array()).alias("stack")
        )
    )


def _build_interval_stacks(prefixes: DataFrame) -> DataFrame:
    """Return each interval's ``key`` and the ``stack`` of intervals open at that key."""
    # Byte 0xFF never occurs in UTF-8, so this is an upper bound for all keys with the prefix.
    end = F.concat(F.col("key").cast("binary"), F.lit(b"\xff")).alias("end")
    intervals = prefixes.select(
        F.col("key").alias("start"), F.struct(end, "value").alias("around")
    )
    lengths = F.sequence(F.lit(0), F.length("key"))
    starts = F.transform(lengths, lambda length: F.left("key", length))
    return (
        join_dimension(
            prefixes.select("key", F.explode(starts).alias("start")), intervals, "start"
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("around"), asc=False).alias("stack"))
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())
