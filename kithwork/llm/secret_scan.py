"""Detect credentials in text using only Spark SQL, with a random forest to filter false positives.

A high-recall regex matches every long token and every value assigned to a name like ``password``.
Most candidates are words, checksums, ids or placeholders. A forest trained on reviewed findings
classifies them by length, character class transitions, dictionary coverage, file path and
surrounding words.

Edge cases: A null or empty text has no candidates, a null path provides no signal, and texts are
never truncated. Rows with a null id are dropped, and duplicate ids resolve to the greatest text. A
score equal to the threshold counts as a secret. Empty input returns no rows. Extra columns are
ignored or passed through, regardless of their names.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.files.scratch import tidy
from kithwork.llm.corpus import (
    bounded_sample,
    deduplicate_by_key,
    materialize_lookup_table,
)
from kithwork.llm.forest import Forest, fit_forest

CONTEXT_CHARS = 48

_TOKEN_PATTERN = r"(?<![\w+/-])[\w+/-]{16,}+"
_ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[ "'=:])(?<=[=:][ "']{0,2})"""
    r"""(?<=(?i:password|passwd|pwd|secret|token|key)["']? ?[=:] ?["']?)[^\s"']{6,}+"""
)
_CANDIDATE_PATTERN = f"{_ASSIGNED_VALUE_PATTERN}|{_TOKEN_PATTERN}"

# Keywords that indicate either a credential or a false positive.
_SECRET_WORDS = "passw|pwd|secret|token|key|auth|bearer|credential"
_HARMLESS_WORDS = (
    r"commit|sha\d|md5|hash|checksum|digest|revision|uuid|etag|(?<![a-z])id\b"
)
_PLACEHOLDER_WORDS = "example|sample|dummy|placeholder|changeme|your|redacted|xxxx"
_HARMLESS_PATHS = "test|example|sample|fixture|mock|docs?/|readme|lock"
_SETTINGS_PATHS = r"\.env|config|settings|credential|secret|\.pem|\.ini|\.ya?ml"

# Matches each transition between character classes: lowercase, uppercase, digit or symbol.
_CHAR_CLASS_CHANGE_PATTERN = (
    "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^a-zA-Z0-9](?=[a-zA-Z0-9])"
)
_FRAGMENT_PATTERN = "(?=([a-z]{4}))"


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the dictionary used to compute its features."""

    dictionary: frozenset[str]
    forest: Forest

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add ``score``, the probability of a secret, to rows in the ``extract_candidates`` schema."""
        with_features = candidates.select(
            F.struct("*").alias("row"), *_build_features(self.dictionary)
        )
        return with_features.select(
            F.inline(
                F.array(F.col("row").withField("score", self.forest.probability()))
            )
        )


def find_common_words(docs: DataFrame, n_words: int = 5000) -> frozenset[str]:
    """Build a dictionary of the corpus's most frequent words of 4 to 20 lowercase ASCII letters."""
    words = F.regexp_extract_all("text", F.lit(r"(?<!\S)[a-z]{4,20}+(?!\S)"), 0)
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return frozenset(
        row.word for row in counts.orderBy(F.desc("count"), "word").take(n_words)
    )


def fit_secret_model(
    findings: DataFrame, dictionary: Collection[str], max_findings: int = 20_000
) -> SecretModel:
    """Train on ``findings``: rows in the ``extract_candidates`` schema plus a boolean ``is_secret``.

    The forest is fitted on at most ``max_findings`` distinct labelled rows, sampled by hash.
    With no labelled rows, every candidate scores 0.5 and is reported.
    """
    columns = ["candidate", "before", "after", "path", "is_secret"]
    labelled = findings.select(columns).filter("is_secret IS NOT NULL")
    sample = bounded_sample(labelled, F.xxhash64(*columns), max_findings)
    examples = sample.select(*columns, *_build_features(dictionary))
    forest = fit_forest(examples, examples.columns[len(columns) :], "is_secret")
    return SecretModel(frozenset(dictionary), forest)


def extract_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Extract every string that might be a secret. Candidates never overlap.

    Returns ``doc_id``, ``start`` (zero-based), ``candidate``, the context ``before`` and ``after``
    it, and the document's ``path``.
    """
    texts = (
        deduplicate_by_key(docs)
        .select("doc_id", path, "text")
        .toDF("doc_id", "path", "text")
    )
    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    end_offset = F.sum(F.col("n_between") + F.length("candidate")).over(doc_window)

    def add_context(candidate: Column, index: Column) -> Column:
        before = F.get("gaps", index)
        after = F.get("gaps", index + 1)
        return F.struct(
            candidate.alias("candidate"),
            F.length(before).alias("n_between"),
            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(after, F.lit(CONTEXT_CHARS)).alias("after"),
        )

    candidates = F.transform(
        F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0), add_context
    )
    # A long variable name is itself a candidate, so include it in the next value's context.
    before = F.concat_ws("", F.lag("candidate").over(doc_window), "before")
    return (
        texts.withColumn("gaps", F.split("text", _CANDIDATE_PATTERN))
        .select("doc_id", "path", F.posexplode(F.when(F.size("gaps") > 1, candidates)))
        .select("doc_id", "path", "pos", "col.*")
        .select(
            "doc_id",
            (end_offset - F.length("candidate")).cast("int").alias("start"),
            "candidate",
            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
            "after",
            "path",
        )
    )


def scan_for_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row from ``extract_candidates``, omitting the matched string from the output.

    Returns ``doc_id``, ``start``, ``length``, ``score`` and ``is_secret``, which is true when
    ``score >= threshold``. A null or empty text yields no rows, and a null path provides no signal.
    """
    return model.judge(extract_candidates(docs, path)).select(
        "doc_id",
        "start",
        F.length("candidate").alias("length"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


@tidy
def redact(docs: DataFrame, verdicts: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Return the documents with each secret found by ``scan_for_secrets`` replaced by ``mask``."""
    indexed_verdicts = verdicts.withColumn(
        "number", F.row_number().over(Window.partitionBy("doc_id").orderBy("start")) - 1
    )
    secret_indices = F.collect_set("number").alias("hidden")
    secrets = indexed_verdicts.filter("is_secret").groupBy("doc_id").agg(secret_indices)

    def mask_if_secret(candidate: Column, index: Column) -> Column:
        return F.when(F.array_contains("hidden", index), mask).otherwise(candidate)

    matches = F.transform(
        F.regexp_extract_all("row.text", F.lit(_CANDIDATE_PATTERN), 0), mask_if_secret
    )
    gaps = F.split("row.text", _CANDIDATE_PATTERN)
    segments = F.zip_with(gaps, matches, lambda gap, match: F.concat_ws("", gap, match))
    redacted_text = F.when(F.col("hidden").isNull(), F.col("row.text")).otherwise(
        F.array_join(segments, "")
    )
    return (
        deduplicate_by_key(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(materialize_lookup_table(secrets, 3 + F.size("hidden")), "doc_id", "left")
        .select(F.inline(F.array(F.col("row").withField("text", redacted_text))))
    )


def _build_features(dictionary: Collection[str]) -> list[Column]:
    """Build small-integer feature columns. Ratios to the candidate's length are scaled to 0-20."""
    candidate, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("candidate", "before", "after", "path")
    )

    def normalize_count(count: Column) -> Column:
        return F.round(
            20 * count.cast("long") / F.greatest(F.length(candidate), F.lit(1))
        )

    def matches_pattern(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}")

    known_ngrams = {
        ngram
        for word in dictionary
        for ngram in re.findall(_FRAGMENT_PATTERN, word.lower())
    }
    known_ngrams_sql = ", ".join(f"'{ngram}'" for ngram in ["", *sorted(known_ngrams)])
    candidate_ngrams_sql = (
        f"regexp_extract_all(lower(coalesce(candidate, '')), '{_FRAGMENT_PATTERN}')"
    )
    preceding_name = F.regexp_extract(before, r"([\w.-]+)\W{0,6}$", 1)
    features = {
        "length": F.round(4 * F.log2(F.length(candidate) + 1)),
        "transitions": normalize_count(
            F.regexp_count(candidate, F.lit(_CHAR_CLASS_CHANGE_PATTERN))
        ),
        "repeats": normalize_count(F.regexp_count(candidate, F.lit(r"(.)(?=\1)"))),
        "digits": normalize_count(F.regexp_count(candidate, F.lit("[0-9]"))),
        "symbols": normalize_count(F.regexp_count(candidate, F.lit("[^a-zA-Z0-9]"))),
        "is_hex": matches_pattern(candidate, "^[0-9a-f]+$"),
        "coverage": normalize_count(
            F.size(
                F.expr(
                    f"filter({candidate_ngrams_sql}, part -> part IN ({known_ngrams_sql}))"
                )
            )
        ),
        "is_placeholder": matches_pattern(candidate, _PLACEHOLDER_WORDS),
        "in_harmless_path": matches_pattern(path, _HARMLESS_PATHS),
        "in_settings_path": matches_pattern(path, _SETTINGS_PATHS),
        "is_assigned": before.rlike(r"""[=:] ?["']?$"""),
        "has_secret_name": matches_pattern(preceding_name, _SECRET_WORDS),
        "has_harmless_name": matches_pattern(preceding_name, _HARMLESS_WORDS),
        "near_secret_word": matches_pattern(
            F.concat_ws(" ", before, after), _SECRET_WORDS
        ),
        "near_harmless_word": matches_pattern(
            F.concat_ws(" ", before, after), _HARMLESS_WORDS
        ),
    }
    return [feature.cast("int").alias(name) for name, feature in features.items()]
