"""Format pairs of chosen and rejected conversations for preference training, in Spark SQL.

The common prefix of both conversations is rendered once, as the prompt. The remaining turns on each
side form a completion, with a character-level loss mask covering the assistant's text and its
end-of-turn marker.

Edge cases: See ``format_preferences`` for the handling of nulls, ties and duplicate rows. Texts are
never truncated, and empty texts render as empty turns. Empty input returns no rows. Extra columns
are ignored, regardless of their names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import tidy
from kithwork.functions.numbers import floor_div
from kithwork.llm.corpus import materialize_lookup_table

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``start``, role, ``before_text``, text, ``end`` and ``separator``."""

    # Default to the ChatML markers.
    start: str = "<|im_start|>"
    before_text: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(F.transform(turns, lambda turn: self._rendered(turn)), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for ``render(turns)`` as zero-based ``[start, end)`` spans."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            length = acc["length"] + F.length(self._rendered(turn))
            end = length - len(self.separator)
            start = end - len(self.end) - F.length(turn["text"])
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return F.struct(length.alias("length"), spans.alias("spans"))

        empty_spans = (
            F.array().cast("array<struct<start: int, end: int>>").alias("spans")
        )
        return F.aggregate(
            turns, F.struct(F.lit(0).alias("length"), empty_spans), accumulate_spans
        )["spans"]

    def is_forged(self, turn: Column) -> Column:
        """Check whether a turn contains a template marker, which could inject extra turns."""
        content = F.concat(turn["role"], turn["text"])
        marker_checks = [
            content.contains(marker)
            for marker in (self.start, self.end)
            if marker.strip()
        ]
        return F.array_contains(F.array(F.lit(False), *marker_checks), True)

    def _rendered(self, turn: Column) -> Column:
        header = F.concat(F.lit(self.start), turn["role"], F.lit(self.before_text))
        return F.concat(header, turn["text"], F.lit(self.end + self.separator))


@tidy
def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 512,
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part_no``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``rejected``,
    ``chosen_mask``, ``rejected_mask`` and ``status``. The status is ``ok``, or the first applicable
    reason to exclude the row from training: ``identical``, ``forged_marker``, or ``no_answer`` if
    either mask is empty.

    Turns are ordered by number (nulls first), then role and text, and are compared by role and
    text. Rows are deduplicated. A null role becomes ``unknown``, a null text becomes empty, and
    rows with a null ``conv_id`` are dropped. A conversation missing from one table is treated as
    empty on that side.

    Nearly all pairs fit in one row, part 0. To keep a very long conversation from overloading a
    task, it is split so that part ``n`` starts at turn number ``n * turns_per_row``. Concatenating
    the parts in order gives a pair's full texts, while masks and ``status`` are computed per part.
    """
    turns = _extract_turns(chosen, "chosen", turns_per_row)
    turns = turns.union(_extract_turns(rejected, "rejected", turns_per_row))
    multipart_ids = materialize_lookup_table(
        turns.filter("part_no > 0").select("conv_id").distinct()
    )
    differing_parts = _group_turns_into_parts(
        turns.join(multipart_ids, "conv_id", "left_semi")
    ).filter("differs")
    divergence_points = materialize_lookup_table(
        differing_parts.groupBy("conv_id").agg(F.min("part_no").alias("fork"))
    )
    n_prompt_turns = F.when(F.col("part_no") > F.col("fork"), 0).otherwise(
        F.col("n_common")
    )

    def slice_completion(side: str) -> Column:
        return F.slice(side, F.col("n_prompt_turns") + 1, F.size(side))

    is_forged = F.exists(F.concat(*SIDES), lambda turn: template.is_forged(turn))
    status = (
        F.when((F.col("chosen") == "") & (F.col("rejected") == ""), "identical")
        .when(F.col("is_forged"), "forged_marker")
        .when(F.least(F.size("chosen_mask"), F.size("rejected_mask")) == 0, "no_answer")
        .otherwise("ok")
    )
    return (
        _group_turns_into_parts(turns)
        .join(divergence_points, "conv_id", "left")
        .withColumn("n_prompt_turns", n_prompt_turns)
        .select(
            "conv_id",
            "part_no",
            "n_prompt_turns",
            template.render(F.slice("chosen", 1, F.col("n_prompt_turns"))).alias(
                "prompt"
            ),
            *(template.render(slice_completion(side)).alias(side) for side in SIDES),
            *(
                template.mask(slice_completion(side)).alias(f"{side}_mask")
                for side in SIDES
            ),
            is_forged.alias("is_forged"),
        )
        .withColumn("status", status)
        .drop("is_forged")
    )


def _extract_turns(df: DataFrame, side: str, turns_per_row: int) -> DataFrame:
    turn_number = F.col("turn").cast("long")
    role = F.ifnull("role", F.lit("unknown"))
    text = F.ifnull("text", F.lit(""))
    return df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.greatest(floor_div(turn_number, turns_per_row), F.lit(0)).alias("part_no"),
        F.lit(side).alias("side"),
        F.struct(
            turn_number.alias("number"), role.alias("role"), text.alias("text")
        ).alias("turn"),
    )


def _group_turns_into_parts(turns: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns per part, their common prefix length and a mismatch flag."""

    def collect_sorted_turns(side: str) -> Column:
        side_turns = F.collect_set(F.when(F.col("side") == side, F.col("turn")))
        return F.sort_array(side_turns).alias(side)

    def is_same_turn(left: Column, right: Column) -> Column:
        return left["role"].eqNullSafe(right["role"]) & left["text"].eqNullSafe(
            right["text"]
        )

    turn_matches = F.array_append(F.zip_with(*SIDES, is_same_turn), False)
    return (
        turns.repartition("conv_id", "part_no")
        .groupBy("conv_id", "part_no")
        .agg(*map(collect_sorted_turns, SIDES))
        .withColumn("n_common", (F.array_position(turn_matches, False) - 1).cast("int"))
        .withColumn("differs", F.col("n_common") < F.greatest(*map(F.size, SIDES)))
    )
