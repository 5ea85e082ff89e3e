"""Check that sketch estimates are within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from kithwork.functions.sql import LINKS, span
from kithwork.operators.sql import PAGE_ACCESS_COUNTS
from kithwork.sketches import audience, frequencies, queries
from kithwork.sources.tables import Tables
from tests.graph import brute_force
from tests.support import rows, fetch_sql_rows


def assert_close(estimates, expected, p95_rtol, max_rtol):
    """Assert that rows match exactly, except for a relative tolerance on the last column.

    At least 95% of estimates must be within ``p95_rtol`` and all within ``max_rtol``.
    The minimum absolute tolerances are 1 and 3, respectively.
    """
    assert [row[:-1] for row in estimates] == [row[:-1] for row in expected]
    errors = [
        (abs(estimate[-1] - exact[-1]), exact[-1])
        for estimate, exact in zip(estimates, expected)
    ]
    assert sum(
        error <= max(1, p95_rtol * exact) for error, exact in errors
    ) >= 0.95 * len(errors)
    assert all(error <= max(3, max_rtol * exact) for error, exact in errors)


def assert_heavy_pages(heavy_hitters, counts):
    total = sum(counts.values())
    assert {page for page, n in counts.items() if 200 * n >= total} <= {
        row[0] for row in heavy_hitters
    }
    for page, estimate, n_total in heavy_hitters:
        assert n_total == total
        assert counts[page] >= 0.004 * total
        assert abs(estimate - counts[page]) <= 0.001 * total


def test_page_visitors(spark, data):
    exact_sql = """
        SELECT what_page, count(*), count(DISTINCT by_who) FROM activity_log
        WHERE by_who IS NOT NULL AND what_page IS NOT NULL GROUP BY ALL"""
    assert_close(
        rows(queries.approx_page_visitors(spark, data)),
        fetch_sql_rows(data, exact_sql),
        0.05,
        0.2,
    )


def test_page_visitors_at_high_cardinality(spark):
    activity_df = spark.range(600_000).selectExpr(
        "id div 2 AS by_who", "7L AS what_page"
    )
    assert_close(
        rows(audience.estimate_page_visitors(activity_df)),
        [(7, 600_000, 300_000)],
        0.05,
        0.05,
    )


def test_region_audience(spark, data):
    exact = fetch_sql_rows(
        data,
        f"""
        WITH visits AS (
            SELECT DISTINCT coalesce(region_code, 0) AS region,
                   {span("action_time", 720)} AS period, by_who
            FROM activity_log LEFT JOIN user_profiles ON page_id = what_page
            WHERE by_who IS NOT NULL AND what_page IS NOT NULL AND action_time IS NOT NULL)
        SELECT g.region, g.period, count(*) FILTER (v.period = g.period), count(DISTINCT by_who)
        FROM (SELECT DISTINCT region, period FROM visits) g
        JOIN visits v ON v.region = g.region AND v.period <= g.period GROUP BY ALL""",
    )
    result = rows(queries.approx_region_audience(spark, data))
    for col_idx in (2, 3):
        estimates, expected = (
            [(*row[:2], row[col_idx]) for row in records] for records in (result, exact)
        )
        assert_close(estimates, expected, 0.05, 0.15)


def test_sketches_have_bounded_size_and_merge_idempotently(spark, sample_data):
    tables = Tables(spark, sample_data)
    sketches = audience.build_region_sketches(tables.activity, tables.profiles)
    assert sketches.agg(F.max(F.length("visitors"))).first()[0] <= 2**13 + 64
    baseline, with_duplicates = map(
        audience.region_audience, [sketches, sketches.union(sketches)]
    )
    assert rows(baseline) == rows(with_duplicates)


def test_three_hop_reach(spark, data):
    followers = brute_force.build_adjacency(
        brute_force.reverse_links(fetch_sql_rows(data, LINKS))
    )
    exact = [
        (
            page,
            len(direct_followers),
            len(brute_force.bfs_distances(followers, page, limit=3)),
        )
        for page, direct_followers in sorted(followers.items())
    ]
    assert_close(rows(queries.approx_three_hop_reach(spark, data)), exact, 0.1, 0.3)


def test_heavy_hitter_pages(spark, data):
    counts = dict(fetch_sql_rows(data, PAGE_ACCESS_COUNTS))
    assert_heavy_pages(rows(queries.approx_heavy_pages(spark, data)), counts)


def test_heavy_hitters_with_far_more_pages_than_counters(spark):
    page_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 400 = 1 THEN -2 WHEN id % 4 = 2 THEN -3 END"
    activity_df = spark.range(400_000, numPartitions=8).selectExpr(
        f"coalesce({page_expr}, id) AS what_page"
    )
    heavy_hitters = rows(frequencies.find_heavy_hitter_pages(activity_df))
    assert [row[0] for row in heavy_hitters] == [-3, -1]
    assert_heavy_pages(
        heavy_hitters, dict(activity_df.groupBy("what_page").count().collect())
    )


def test_return_gap_quantiles(spark, data):
    exact = fetch_sql_rows(
        data,
        """
        SELECT coalesce(region_code, 0), list(gap ORDER BY gap) FROM (
            SELECT by_who, hour - lag(hour) OVER (PARTITION BY by_who ORDER BY hour) AS gap
            FROM (SELECT DISTINCT by_who, action_time AS hour FROM activity_log))
        LEFT JOIN user_profiles ON page_id = by_who
        WHERE by_who IS NOT NULL AND gap IS NOT NULL GROUP BY ALL""",
    )
    result = rows(queries.approx_return_gap_quantiles(spark, data))
    assert [row[:2] for row in result] == [
        (region, len(gaps)) for region, gaps in exact
    ]
    for (_, n, *estimates), (_, gaps) in zip(result, exact):
        assert estimates == sorted(estimates)
        for q, value in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(gaps, value) + 1
            max_rank = bisect_right(gaps, value)
            rank_tolerance = 0.005 * n + 1
            assert min_rank <= max_rank
            assert min_rank - rank_tolerance <= q * n <= max_rank + rank_tolerance
