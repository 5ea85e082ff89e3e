"""Deduplicate runs of lines using a suffix array, keeping the first occurrence.

Lines are identified by content. A line that occurs once cannot be part of a duplicate run, so
documents are split into *sequences* of repeated lines. A later copy of an entire sequence is
already a known duplicate. The distinct sequences go into the suffix array, which finds the longest
earlier match at each line. Only hashes and ids are shuffled.

Edge cases: Null and empty texts are unchanged, and text is never truncated. Among identical runs,
the one with the lowest id and line number is kept. Rows with a null id are dropped, and the
greatest text is kept for duplicate ids. Empty input produces no rows. Other columns pass through,
except that ``n_lines_removed`` is overwritten.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize, tidy
from kithwork.llm.corpus import deduplicate_by_key, materialize_lookup_table
from kithwork.llm.suffix_array import earlier_repeats
from kithwork.plans.skew import join_dimension

_PADDING = " \t\r\f\v"


@tidy
def repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 40
) -> DataFrame:
    """Return the maximal runs of lines that already occurred in the same or an earlier document.

    The result has ``doc_id``, ``first_line`` and ``last_line`` (zero-based), ``n_lines`` and
    ``n_chars``. Documents are ordered by ``doc_id``. Lines are split on line feeds and trimmed
    before comparison; blank lines are skipped and do not break a run. A run must meet both
    ``min_lines`` and ``min_chars``, so a line such as ``}`` only counts as part of a longer run.
    """
    return _find_duplicate_runs(
        deduplicate_by_key(docs.select("doc_id", "text")), min_lines, min_chars
    )


@tidy
def drop_repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 40
) -> DataFrame:
    """Remove the ``repeated_runs`` from each document's ``text`` and add ``n_lines_removed``.

    Blank lines inside a run are also removed. The first occurrence of every line is kept, and text
    without duplicates, including null and empty text, is unchanged. Fully duplicated text becomes
    empty.
    """
    docs = deduplicate_by_key(docs)
    spans = F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias(
        "runs"
    )
    runs = _find_duplicate_runs(docs, min_lines, min_chars).groupBy("doc_id").agg(spans)

    def slice_between_runs(prev_end: Column, next_start: Column) -> Column:
        return F.slice(
            "lines", prev_end + 2, F.greatest(next_start - prev_end - 1, F.lit(0))
        )

    run_ends = F.array_prepend("runs.last_line", -1)
    retained_lines = F.flatten(
        F.zip_with(
            run_ends,
            F.array_append("runs.first_line", F.size("lines")),
            slice_between_runs,
        )
    )
    text = F.coalesce(F.array_join("kept", "\n"), "row.text")
    n_removed = F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0))
    cleaned_row = (
        F.col("row").withField("text", text).withField("n_lines_removed", n_removed)
    )
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(materialize_lookup_table(runs, 3 + 3 * F.size("runs")), "doc_id", "left")
        .withColumn(
            "lines", F.when(F.col("runs").isNotNull(), F.split("row.text", "\n"))
        )
        .withColumn("kept", retained_lines)
        .select(F.inline(F.array(cleaned_row)))
    )


def _find_duplicate_runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    sequences = _find_repeated_line_sequences(docs)
    first_occurrences = sequences.groupBy("symbols").agg(
        F.min(F.struct("doc_id", "start")).alias("place")
    )
    distinct_sequences = materialize(first_occurrences.select("place.*", "symbols"))
    duplicates = sequences.join(distinct_sequences, ["doc_id", "start"], "left_anti")
    matches = earlier_repeats(distinct_sequences).union(
        duplicates.select("doc_id", "start", F.size("symbols"))
    )

    lines = sequences.select("doc_id", F.inline("lines"))
    start_lines = lines.selectExpr(
        "doc_id",
        "at",
        "line_no AS first_line",
        "chars_to_end - n_chars AS chars_before",
    )
    end_lines = lines.selectExpr(
        "doc_id", "at AS last", "line_no AS last_line", "chars_to_end"
    )
    return (
        # Among runs that end on the same line, the one that starts first contains the others.
        matches.groupBy("doc_id", (F.col("at") + F.col("length") - 1).alias("last"))
        .agg(F.min("at").alias("at"), F.max("length").alias("n_lines"))
        .join(end_lines, ["doc_id", "last"])
        .join(start_lines, ["doc_id", "at"])
        .withColumn("n_chars", F.col("chars_to_end") - F.col("chars_before"))
        .filter((F.col("n_lines") >= min_lines) & (F.col("n_chars") >= min_chars))
        .select("doc_id", "first_line", "last_line", "n_lines", "n_chars")
    )


@tidy
def _find_repeated_line_sequences(docs: DataFrame) -> DataFrame:
    """Return contiguous sequences of repeated lines, with their ids (``symbols``) and ``lines``."""

    def fingerprint_line(line: Column, line_no: Column) -> Column:
        # Use two hashes because a single 64-bit hash would have collisions in a large corpus.
        return F.struct(
            line_no.alias("line_no"),
            F.length(line).alias("n_chars"),
            F.xxhash64(line).alias("hash"),
            F.xxhash64(F.lit(1), line).alias("check"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    non_blank = F.filter(
        F.transform(trimmed, fingerprint_line), lambda line: line["n_chars"] > 0
    )
    exploded = docs.select("doc_id", F.posexplode(non_blank).alias("at", "line"))
    lines = materialize(exploded.select("doc_id", "at", "line.*"))
    hash_cols = ["hash", "check"]
    duplicate_hashes = lines.groupBy(hash_cols).count().filter("count > 1")
    line_ids = materialize(
        duplicate_hashes.select(
            *hash_cols, F.monotonically_increasing_id().alias("line_id")
        )
    )

    doc_window = Window.partitionBy("doc_id").orderBy("at")
    line_struct = F.struct("at", "line_no", "n_chars", "chars_to_end", "line_id")
    return materialize(
        join_dimension(lines, line_ids, hash_cols)
        .withColumn("n_skipped", F.col("at") - F.row_number().over(doc_window))
        .withColumn("chars_to_end", F.sum("n_chars").over(doc_window))
        .groupBy("doc_id", "n_skipped")
        .agg(
            F.min("at").alias("start"),
            F.sort_array(F.collect_list(line_struct)).alias("lines"),
        )
        .select("doc_id", "start", F.col("lines.line_id").alias("symbols"), "lines")
    )
