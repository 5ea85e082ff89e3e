"""User engagement metrics: activity counts, sessions, active users and retention.

Windows run over a user's distinct hours, days or periods, never over individual actions. Their
size is therefore bounded by the date range, regardless of per-user activity or log volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithwork.functions.clock import DAY, PERIOD, span_no
from kithwork.functions.numbers import floor_div
from kithwork.functions.rows import explode_rows, all_not_null
from kithwork.plans.skew import join_dimension


def user_activity_summary(activity: DataFrame) -> DataFrame:
    """Return each user's log row count and exact distinct page count."""
    return (
        activity.filter(all_not_null("by_who"))
        .groupBy(F.col("by_who").alias("user_id"))
        .agg(
            F.count("*").alias("n_actions"),
            F.count_distinct("what_page").alias("n_pages"),
        )
    )


def active_spans(activity: DataFrame, span_hours: int, output_col: str) -> DataFrame:
    """Return one row per ``by_who`` and active time bucket (``output_col``) of ``span_hours``."""
    valid_activity = activity.filter(all_not_null("by_who", "action_time"))
    return valid_activity.select(
        "by_who", span_no("action_time", span_hours).alias(output_col)
    ).distinct()


def activity_sessions(activity: DataFrame, max_gap: int = 2) -> DataFrame:
    """Sessionize each user's actions, splitting on gaps of more than ``max_gap`` hours.

    Session boundaries are computed on the user's distinct hours and then joined back to the visits,
    so even a large session is aggregated across many tasks. Redelivered actions are deduplicated.
    """
    join_keys = ["by_who", "action_time"]
    valid_activity = activity.filter(all_not_null(*join_keys))
    hour = F.col("action_time")
    user_window = Window.partitionBy("by_who").orderBy("action_time")
    is_same_session = F.coalesce(
        hour - F.lag(hour).over(user_window) <= max_gap, F.lit(False)
    )
    sessions = (
        valid_activity.select(*join_keys)
        .distinct()
        .withColumn(
            "start_time", F.max(F.when(~is_same_session, hour)).over(user_window)
        )
    )
    actions = valid_activity.select(*join_keys, "what_page", "action_id").distinct()
    return (
        join_dimension(actions, sessions, join_keys, skewed_like=valid_activity)
        .groupBy(F.col("by_who").alias("user_id"), "start_time")
        .agg(
            F.max(hour).alias("end_time"),
            F.count("*").alias("n_actions"),
            F.count_distinct("what_page").alias("n_pages"),
        )
    )


def rolling_active_users(
    activity: DataFrame, window_days: tuple[int, ...] = (30, 90)
) -> DataFrame:
    """Compute exact active user counts for each day and each trailing window in ``window_days``.

    Each active day counts its user until it leaves the window or is superseded by their next active
    day. The counts are running sums of these entry and exit deltas, which avoids exploding each
    user into every day of the window. The sums restart in each block of days.
    """
    count_cols = {n_days: f"n_users_{n_days}d" for n_days in sorted({1, *window_days})}
    max_days = max(count_cols)
    day = F.col("day_no")
    block = F.col("block")
    next_day = F.lead(day).over(Window.partitionBy("by_who").orderBy(day))
    expiry_day = day + F.least("span", "days_to_next")
    blocks = F.sequence(floor_div(day, max_days), floor_div(expiry_day - 1, max_days))
    active_intervals = (
        active_spans(activity, DAY, "day_no")
        .select(day, F.least(next_day - day, F.lit(max_days)).alias("days_to_next"))
        .groupBy(day, "days_to_next")
        .count()
        .withColumn("span", F.explode(F.lit(list(count_cols))))
        .withColumn("block", F.explode(blocks))
    )
    deltas = explode_rows(
        ["day_no", "change"],
        [F.greatest(day, block * max_days), "count"],
        [expiry_day, -F.col("count")],
    )
    running_window = Window.partitionBy(block).orderBy(day)
    return (
        active_intervals.select(block, "span", deltas)
        .groupBy(block, day)
        .agg(
            *(
                F.sum(F.when(F.col("span") == n, F.col("change"))).alias(count_cols[n])
                for n in count_cols
            )
        )
        .select(
            day,
            *(
                F.sum(name).over(running_window).alias(name)
                for name in count_cols.values()
            ),
        )
        .filter(F.col(count_cols[1]) > 0)
    )


def cohort_retention(activity: DataFrame, period: int = PERIOD) -> DataFrame:
    """Compute retention per period, with users grouped into cohorts by first active period."""
    cohort = F.min("period_no").over(Window.partitionBy("by_who"))
    # Every member is active in the cohort's first period, so the maximum count is the cohort size.
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort"))
    return (
        active_spans(activity, period, "period_no")
        .withColumn("cohort", cohort)
        .groupBy(
            "cohort", (F.col("period_no") - F.col("cohort")).alias("periods_later")
        )
        .agg(F.count("*").alias("n_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("n_users") / F.col("cohort_size"))
    )
