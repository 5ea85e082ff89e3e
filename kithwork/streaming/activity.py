"""Streaming jobs over the activity log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.functions.clock import DAY, IDLE_HOURS, NOW, span_no
from kithwork.functions.rows import explode_rows, all_not_null
from kithwork.operators.inactivity import action_times
from kithwork.operators.pages import rank_pages
from kithwork.operators.profiles import NO_REGION, stated_regions
from kithwork.plans.skew import join_large_dimension
from kithwork.sources.feeds import ACTIVITY
from kithwork.sources.records import find_invalid_lines, parse_valid_records
from kithwork.streaming.job import StreamingJob, deduplicate_stream
from kithwork.streaming.tables import AppendTable, KeyedTable, latest


class ActivityIngest(StreamingJob):
    """Ingests log lines, deduplicating valid records and quarantining invalid lines."""

    def __init__(self, lines: DataFrame, folder: str) -> None:
        super().__init__(lines, folder)
        quarantine_schema = f"{lines.schema.toDDL()}, reason string, bad_field int"
        self.table = AppendTable(self.spark, f"{folder}/table", ACTIVITY.schema.toDDL())
        self.quarantine = AppendTable(
            self.spark, f"{folder}/quarantine", quarantine_schema
        )

    def updates(self) -> DataFrame:
        valid = parse_valid_records(self.source, ACTIVITY).select(*ACTIVITY.columns)
        invalid = find_invalid_lines(self.source, ACTIVITY).select(
            F.struct("*").alias("fault")
        )
        return deduplicate_stream(valid).unionByName(invalid, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = F.isnull("fault")
        self.quarantine.append(batch_id, batch.filter(~is_valid).select("fault.*"))
        self.table.append(batch_id, batch.filter(is_valid).select(*ACTIVITY.columns))

    def read(self) -> DataFrame:
        return self.table.read()


class TopPages(StreamingJob):
    """Publishes the ``k`` most accessed pages after every batch.

    Counts only increase, so each ranking needs only the previous top ``k`` and the pages updated
    in the current batch.
    """

    def __init__(
        self, activity: DataFrame, profiles: DataFrame, folder: str, k: int = 10
    ) -> None:
        super().__init__(activity, folder, k)
        self.profiles, self.k = profiles, k
        schema = "place int, page_id bigint, nickname string, job_title string, n_accesses bigint"
        self.lists = AppendTable(self.spark, f"{folder}/lists", schema)

    def updates(self) -> DataFrame:
        return (
            self.source.filter(all_not_null("what_page")).groupBy("what_page").count()
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.orderBy(F.desc("count"), "what_page").limit(self.k)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = (
            self.lists.newest(before=batch_id)
            .select("page_id", "n_accesses")
            .union(batch)
            .groupBy("page_id")
            .agg(F.max("n_accesses").alias("n_accesses"))
        )
        self.lists.append(
            batch_id, rank_pages(counts, self.profiles, self.k, fill_up=False)
        )

    def read(self) -> DataFrame:
        return self.lists.newest()


class UserActivity(StreamingJob):
    """Maintains each user's distinct action count, distinct page count and last active hour.

    State is keyed per action and per visited page rather than by user alone, so a very active user
    is spread across all state partitions. Each first occurrence increments the user's stored count.
    """

    def __init__(self, activity: DataFrame, folder: str) -> None:
        super().__init__(activity, folder)
        self.table = KeyedTable(
            self.spark,
            f"{folder}/table",
            "user_id bigint, n_actions bigint, n_pages bigint, last_time bigint",
            {"n_actions": F.sum, "n_pages": F.sum, "last_time": F.max},
        )

    def updates(self) -> DataFrame:
        action_and_page_rows = explode_rows(
            ["is_action", "seen_id", "hour"],
            [F.lit(True), "action_id", "action_time"],
            [F.lit(False), "what_page", F.lit(None).cast("bigint")],
        )
        exploded = self.source.select(
            F.col("by_who").alias("user_id"), action_and_page_rows
        )
        return deduplicate_stream(exploded.filter(all_not_null("user_id", "seen_id")))

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("user_id").agg(
            F.count_if("is_action").alias("n_actions"),
            F.count_if(~F.col("is_action")).alias("n_pages"),
            F.max("hour").alias("last_time"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch)

    def read(self) -> DataFrame:
        return self.table.read()


class RegionTraffic(StreamingJob):
    """Maintains action and distinct user counts per day and visitor region.

    Every row increments the action count. A user's first row for a day increments the user count.
    """

    def __init__(self, activity: DataFrame, profiles: DataFrame, folder: str) -> None:
        super().__init__(activity, folder)
        self.profiles = profiles
        self.table = KeyedTable(
            self.spark,
            f"{folder}/table",
            "day_no bigint, region_code int, n_actions bigint, n_users bigint",
            {"n_actions": F.sum, "n_users": F.sum},
        )

    def updates(self) -> DataFrame:
        timestamped = self.source.filter(all_not_null("action_time"))
        actions = timestamped.select(
            span_no("action_time", DAY).alias("day_no"), "by_who"
        )
        users = deduplicate_stream(actions.filter(all_not_null("by_who"))).select(
            "*", F.lit(0), F.lit(1)
        )
        increments = actions.select("*", F.lit(1), F.lit(0)).union(users)
        return increments.toDF("day_no", "by_who", "n_actions", "n_users")

    def condense(self, batch: DataFrame) -> DataFrame:
        return self._totals(batch, "by_who")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        regions = stated_regions(self.profiles, "by_who")
        with_region = join_large_dimension(batch, regions, "by_who").fillna(
            {"region_code": NO_REGION}
        )
        self.table.upsert(batch_id, self._totals(with_region, "region_code"))

    def read(self) -> DataFrame:
        return self.table.read()

    def _totals(self, increments: DataFrame, key: str) -> DataFrame:
        return increments.groupBy("day_no", key).agg(
            *(F.sum(c).alias(c) for c in self.table.merge)
        )


class InactivitySpells(StreamingJob):
    """Tracks inactivity periods of at least ``idle_hours``.

    Each period has a ``last_time`` and a ``returned_at``, which is null until the user returns.

    Each user's distinct active hours are kept in the state store, so a batch reads only the users
    it affects, and a late row can still split an earlier period. State per user is bounded by the
    hours in the time range, however active the user is. A user's periods are stored in a single
    row, which each upsert replaces.
    """

    def __init__(
        self,
        activity: DataFrame,
        folder: str,
        now: int = NOW,
        idle_hours: int = IDLE_HOURS,
    ) -> None:
        super().__init__(activity, folder, now, idle_hours)
        self.now, self.idle_hours = now, idle_hours
        schema = "user_id bigint, spells array<struct<last_time: bigint, returned_at: bigint>>"
        self.table = KeyedTable(
            self.spark, f"{folder}/table", schema, {"spells": latest}
        )

    def updates(self) -> DataFrame:
        active_hours = F.sort_array(F.collect_set("action_time")).alias("last_time")
        return action_times(self.source).groupBy("user_id").agg(active_hours)

    def condense(self, batch: DataFrame) -> DataFrame:
        def meets_idle_threshold(gap: Column) -> Column:
            end = F.coalesce(gap["returned_at"], F.lit(self.now))
            return end - gap["last_time"] >= self.idle_hours

        gaps = batch.withColumn(
            "returned_at", F.slice("last_time", 2, F.size("last_time"))
        )
        idle_periods = F.filter(
            F.arrays_zip("last_time", "returned_at"), meets_idle_threshold
        )
        return gaps.select("user_id", idle_periods.alias("spells"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch)

    def read(self) -> DataFrame:
        return self.table.read().select("user_id", F.inline("spells"))
