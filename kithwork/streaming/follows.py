"""Streaming jobs over follow events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize
from kithwork.functions.clock import DAY, span_no
from kithwork.functions.rows import explode_rows
from kithwork.operators import links
from kithwork.operators.attribution import timestamped_follows, timestamped_visits
from kithwork.operators.links import ENDPOINT_COLUMNS
from kithwork.operators.reciprocity import filter_same_region
from kithwork.plans.skew import join_dimension, tiled_join
from kithwork.streaming.job import StreamingJob, deduplicate_stream
from kithwork.streaming.tables import WITHDRAWN, AppendTable, KeyedTable, latest

_MATCH_COLUMNS = ["rel_id", "action_id", *ENDPOINT_COLUMNS, "hours_after"]
_WINDOWS_PER_SPAN = 4
_TILE_ROWS = 128


class OneWayFollows(StreamingJob):
    """Maintains unreciprocated same-region follows, retracting each once it is reciprocated.

    The state for a user pair covers both directions, so a duplicate event cannot restore a
    retracted follow.
    """

    def __init__(self, follows: DataFrame, profiles: DataFrame, folder: str) -> None:
        super().__init__(follows, folder)
        self.profiles = profiles
        self.table = KeyedTable(
            self.spark,
            f"{folder}/table",
            f"follower_id bigint, followee_id bigint, first_time bigint, {WITHDRAWN} boolean",
            {"first_time": latest, WITHDRAWN: latest},
        )

    def updates(self) -> DataFrame:
        return links.aggregate_timed_pairs(self.source)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        directions = explode_rows(
            [*ENDPOINT_COLUMNS, "first_time", "n_records"],
            ["lo_id", "hi_id", "up_time", "n_up"],
            ["hi_id", "lo_id", "down_time", "n_down"],
        )
        updated_edges = batch.select(directions, links.is_mutual().alias(WITHDRAWN))
        observed_edges = updated_edges.filter(F.col("n_records") > 0).drop("n_records")
        self.table.upsert(batch_id, filter_same_region(observed_edges, self.profiles))

    def read(self) -> DataFrame:
        return self.table.read()


class VisitsAfterFollow(StreamingJob):
    """Appends each visit by a follower to the followed page within ``hours`` after the follow.

    Both streams are deduplicated and persisted, and each batch is joined to the stored events of
    the other side. The join key is the user pair plus a time bucket of a few days, so a visit is
    compared only with follows close to it in time. Only hot keys are tiled and replicated.
    """

    def __init__(
        self, follows: DataFrame, activity: DataFrame, folder: str, hours: int = DAY
    ) -> None:
        follow_events = timestamped_follows(follows).select(
            F.lit(True), "rel_id", *ENDPOINT_COLUMNS, "follow_time"
        )
        visit_events = timestamped_visits(activity).select(
            F.lit(False), "action_id", *ENDPOINT_COLUMNS, "action_time"
        )
        events = follow_events.union(visit_events).toDF(
            "is_follow", "event_id", *ENDPOINT_COLUMNS, "hour"
        )
        super().__init__(events, folder, hours)
        self.hours = hours
        self.events = AppendTable(self.spark, f"{folder}/events", events.schema.toDDL())
        schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
        self.table = AppendTable(self.spark, f"{folder}/table", schema)

    def updates(self) -> DataFrame:
        return deduplicate_stream(self.source)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, self._matches(batch, batch_id))
        # Sort by time so that predicate pushdown lets later batches skip most of each file.
        self.events.append(batch_id, batch.sortWithinPartitions("hour"))

    def read(self) -> DataFrame:
        return self.table.read()

    def _matches(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the follow-visit matches with at least one side in ``batch``."""
        events = self._keyed(batch, is_new=True)
        if batch_id:
            min_hour, max_hour = (
                batch.select(F.min("hour"), F.max("hour")).fillna(0).first()
            )
            in_range = F.col("hour").between(
                min_hour - self.hours, max_hour + self.hours
            )
            stored = self._keyed(
                self.events.read(before=batch_id).filter(in_range), is_new=False
            )
            keys = materialize(events.select("key").distinct())
            events = events.union(
                materialize(join_dimension(stored, keys, "key", "left_semi"))
            )
        follows, visits = (
            events.filter(condition)
            .select("key", "event_id", "hour", "is_new")
            .toDF("key", *names)
            for condition, names in (
                ("is_follow", ["rel_id", "follow_time", "is_new_follow"]),
                ("NOT is_follow", ["action_id", "visit_time", "is_new_visit"]),
            )
        )
        hours_after = F.col("visit_time") - F.col("follow_time")
        return (
            tiled_join(follows, visits, "key", _TILE_ROWS)
            .filter(
                hours_after.between(0, self.hours)
                & F.expr("is_new_follow OR is_new_visit")
            )
            .select("*", "key.*", hours_after.alias("hours_after"))
            .select(*_MATCH_COLUMNS)
        )

    def _keyed(self, events: DataFrame, is_new: bool) -> DataFrame:
        """Key each visit by its time bucket and each follow by every bucket its window overlaps."""
        bucket_hours = _WINDOWS_PER_SPAN * (self.hours + 1)
        window_end = F.col("hour") + F.when(F.col("is_follow"), self.hours).otherwise(0)
        buckets = F.sequence(
            span_no("hour", bucket_hours), span_no("deadline", bucket_hours)
        )
        return (
            events.withColumn("deadline", window_end)
            .withColumn("span_no", F.explode(buckets))
            .select(
                F.struct(*ENDPOINT_COLUMNS, "span_no").alias("key"),
                "is_follow",
                "event_id",
                "hour",
            )
            .withColumn("is_new", F.lit(is_new))
        )
