"""Suffix array construction over multiple sequences by prefix doubling, and repeat detection.

Level ``k`` sorts suffixes by their first ``2 ** k`` symbols, by sorting pairs of ranks from the
previous level (Manber and Myers, 1993). A suffix is discarded once it is unique or exhausted
(Dementiev, Kärkkäinen, Mehnert and Sanders, 2008), so the levels shrink quickly. The number of
levels is the bit length of the longest repeat's length.

Suffixes that share a prefix are adjacent in the array and form a longest-common-prefix (LCP)
interval. Interval sizes can be heavily skewed, so intervals are only aggregated and joined back
from a materialized table, which lets adaptive query execution (AQE) split them across tasks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, materialize, tidy

_POSITION_KEY = ["doc_id", "at"]


@tidy
def suffix_array(sequences: DataFrame) -> DataFrame:
    """Return one row per suffix: ``doc_id``, ``at``, ``end``, ``ranks`` and ``n_shared``.

    ``sequences`` has ``doc_id``, ``start`` and the integer array ``symbols``, whose elements occupy
    positions ``[start, end)``. A document's sequences must not overlap. Ordering by ``ranks`` sorts
    the suffixes, with equal suffixes tied. For each level below ``n_shared``, the rank identifies
    the interval of all suffixes with the same first ``2 ** level`` symbols. At higher levels the
    interval contains no other suffix.
    """
    suffixes = sequences.select(
        "doc_id", "start", F.size("symbols").alias("size"), F.posexplode("symbols")
    ).select(
        "doc_id",
        (F.col("start") + F.col("pos")).alias("at"),
        (F.col("start") + F.col("size")).alias("end"),
        F.array(F.col("col").cast("long")).alias("ranks"),
        F.lit(1).alias("n_shared"),
    )
    sequence_window = Window.partitionBy("doc_id", "end").orderBy("at")
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    finished = []
    while True:
        level = len(finished)
        # An exhausted suffix gets no further rank, so it sorts before the suffixes that extend it.
        is_active = (F.col("n_shared") > level) & (
            F.col("end") - F.col("at") > 2**level
        )
        halves = F.array_prepend(
            F.lead("ranks", 2**level).over(sequence_window), F.get("ranks", level)
        )
        state = MaterializedTable(
            suffixes.withColumn("halves", F.when(is_active, halves)).withColumn(
                "is_needed", F.max(is_active).over(full_window)
            ),
            n_open=F.count("halves"),
        )
        finished.append(state.rows.filter("NOT is_needed").select(suffixes.columns))
        if not state.measures["n_open"]:
            return materialize(reduce(DataFrame.union, finished))
        doubled = _append_doubled_rank(state.rows.filter("is_needed"), 2 ** (level + 1))
        suffixes = doubled.select(suffixes.columns)


@tidy
def earlier_repeats(sequences: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``at`` and ``length`` of the longest previous match at each position.

    Occurrences are ordered by ``doc_id`` and then position, and a match may overlap its source.
    Positions where a symbol first occurs are omitted.

    The length is the depth of the deepest LCP interval in which the suffix is not the earliest. It
    is found for all suffixes at once, by a binary search that visits each level once.
    """
    suffixes = suffix_array(sequences)
    roots = suffixes.select(
        *_POSITION_KEY,
        "end",
        "n_shared",
        F.lit(0).alias("length"),
        F.array().cast("array<long>").alias("interval"),
        F.lit(False).alias("is_source"),
    )
    frontier = roots.drop("n_shared").limit(0)
    for level in reversed(range(suffixes.select(F.max("n_shared")).first()[0] or 0)):
        level_roots = roots.filter(F.col("n_shared") == level + 1).drop("n_shared")
        frontier = _refine_intervals(frontier.union(level_roots), suffixes, level)
    return materialize(
        frontier.filter("length > 0 AND NOT is_source").select(*_POSITION_KEY, "length")
    )


def _append_doubled_rank(suffixes: DataFrame, depth: int) -> DataFrame:
    """Append the rank of each suffix's two ``halves``, which together span ``depth`` symbols."""
    is_active = F.col("halves").isNotNull()
    intervals = suffixes.filter(is_active).groupBy("halves").count().orderBy("halves")
    ranked = materialize(intervals.withColumn("rank", F.monotonically_increasing_id()))
    is_shared = (F.col("count") > 1) & (F.col("end") - F.col("at") >= depth)
    return (
        suffixes.join(ranked, "halves")
        .withColumn("ranks", F.array_append("ranks", F.col("rank")))
        .withColumn("n_shared", F.col("n_shared") + is_shared.cast("int"))
        .select(suffixes.columns)
        .union(suffixes.filter(~is_active))
    )


def _refine_intervals(
    frontier: DataFrame, suffixes: DataFrame, level: int
) -> DataFrame:
    """Extend each match by ``2 ** level`` symbols if an earlier suffix in its interval shares them.

    The earliest suffix of each child interval stays in the parent interval, and is copied into the
    child as the match source for the other suffixes.
    """
    next_ranks = suffixes.filter(F.col("n_shared") > level).select(
        "doc_id",
        "end",
        F.col("at").alias("reached"),
        F.col("ranks")[level].alias("next"),
    )
    match_ends = frontier.withColumn("reached", F.col("at") + F.col("length"))
    probes = materialize(
        match_ends.join(next_ranks, ["doc_id", "end", "reached"], "left")
    )
    child_key = ["length", "interval", "next"]
    position = F.struct(*_POSITION_KEY)
    children = materialize(
        probes.filter("next IS NOT NULL")
        .groupBy(child_key)
        .agg(F.min(position).alias("earliest"), F.count("*").alias("size"))
        .filter("size > 1")
    )

    def build_state(length: Column, interval: Column, is_source: Column) -> Column:
        return F.struct(
            length.alias("length"),
            interval.alias("interval"),
            is_source.alias("is_source"),
        )

    is_earliest = F.col("earliest") == position
    current = build_state(F.col("length"), F.col("interval"), F.col("is_source"))
    extended = build_state(
        F.col("length") + 2**level,
        F.array_append("interval", F.col("next")),
        F.col("is_source") | is_earliest,
    )
    next_states = F.when(is_earliest, F.array(current, extended)).when(
        ~is_earliest, F.array(extended)
    )
    joined = probes.join(children, child_key, "left")
    return joined.select(
        *_POSITION_KEY, "end", F.inline(next_states.otherwise(F.array(current)))
    )
