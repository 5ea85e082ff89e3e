"""Detect benchmark items in documents using MinHash containment search, entirely in Spark SQL.

A short item in a long document has a Jaccard similarity near zero, so matching uses containment:
the fraction of the item's shingles found in the document. The MinHash overlap required for a given
containment threshold depends on the set sizes, so the index is partitioned by size and each
partition has its own signature length (Zhu, Nargesian, Pu and Miller, "LSH Ensemble", 2016).

An item's signature consists of its smallest shingle hashes. Its length exceeds the number of
missing shingles allowed for the partition's largest item, so a matching document must share at
least the difference. A document's sketch consists of its hashes up to the highest signature value
among the partitions it is large enough to match. The sketch therefore grows with the document,
whereas a fixed-length sketch would miss short items. There are no false negatives, and candidates
are verified against the full shingle sets.

Edge cases: Documents and items that are null or have no words match nothing, and text is never
truncated. Documents with a null id are dropped, and the greatest text is kept for duplicate ids.
Every distinct item is searched, regardless of its id. If either table is empty, there are no
matches. Other columns can have any name and are ignored or passed through.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize, tidy
from kithwork.functions.numbers import floor_div
from kithwork.llm.corpus import deduplicate_by_key, materialize_lookup_table, without

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Require several matching hashes so that a common phrase in an item does not generate candidates.
_OVERSAMPLING_FACTOR = 4
_MIN_HASH_VALUE = -(2**63)


@tidy
def contained_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the pairs where a document has at least ``min_percent`` of an item's distinct shingles.

    ``items`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, ``n_shared``,
    ``n_shingles`` (of the item) and ``containment``. Words are lowercased runs of letters and
    digits. A text with fewer than ``shingle_words`` words forms one shingle, so such an item only
    matches a document with the same words. Texts without words match nothing. Duplicate items count
    once; distinct items with the same id or a null id are searched separately.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    texts = deduplicate_by_key(docs.select("doc_id", "text"))
    index = _build_index(items.select("item_id", "text"), shingle_words, min_percent)

    signatures = materialize_lookup_table(
        index.select("entry", "n_needed", F.explode("signature").alias("hash"))
    )
    candidates = (
        _with_shingles(texts, shingle_words)
        .withColumn("sketch_limit", _sketch_hash_threshold(index))
        .select("doc_id", "sketch_limit", F.explode_outer("shingles").alias("hash"))
        .filter("hash <= sketch_limit")
        .select("doc_id", "hash")
        .join(signatures, "hash")
        .groupBy("doc_id", "entry", "n_needed")
        .agg(F.size(F.collect_set("hash")).alias("n_agreeing"))
        .filter("n_agreeing >= n_needed")
        .groupBy("doc_id")
        .agg(F.collect_list("entry").alias("entries"))
    )

    candidate_docs = texts.join(
        materialize_lookup_table(candidates, 3 + F.size("entries")), "doc_id"
    )
    item_shingles = materialize_lookup_table(
        index.select("entry", "item_id", "wanted"), 4 + F.size("wanted")
    )
    overlaps = materialize(
        _with_shingles(candidate_docs, shingle_words)
        .select("doc_id", "shingles", F.explode("entries").alias("entry"))
        .join(item_shingles, "entry")
        .select(
            "doc_id",
            "item_id",
            F.size(F.array_intersect("shingles", "wanted")).alias("n_shared"),
            F.size("wanted").alias("n_shingles"),
        )
    )
    matches = overlaps.filter(
        100 * F.col("n_shared") >= min_percent * F.col("n_shingles")
    )
    return matches.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


@tidy
def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Drop documents that contain a benchmark item, as detected by ``contained_items``."""
    docs = deduplicate_by_key(docs)
    return without(docs, contained_items(docs, items, shingle_words, min_percent))


def _with_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with ``shingles``: its word n-gram hashes, or null if it has no words."""
    n_words = F.size("words")
    starts = F.when(
        n_words > 0, F.sequence(F.lit(0), F.greatest(n_words - shingle_words, F.lit(0)))
    )

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            *(F.get("words", start + offset) for offset in range(shingle_words))
        )

    return (
        df.withColumn("words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0))
        .withColumn("shingles", F.transform(starts, hash_shingle))
        .drop("text", "words")
    )


def _sketch_hash_threshold(index: DataFrame) -> Column:
    """Return the maximum hash for a document's sketch. The index has at most 32 partitions."""
    bound_aggs = F.min("least_doc_size"), F.max(F.array_max("signature"))
    partitions = index.groupBy("partition").agg(*bound_aggs).collect()
    thresholds = (
        F.when(F.size("shingles") >= min_size, max_hash)
        for _, min_size, max_hash in partitions
    )
    # Keep this non-nullable, or the optimizer would recompute the shingles for a null check.
    return reduce(F.greatest, thresholds, F.lit(_MIN_HASH_VALUE))


def _build_index(items: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Index each item's shingles (``wanted``), ``partition``, ``signature`` and required matches.

    ``partition`` is the item's shingle count rounded up to a power of two.
    """

    def max_missing(n_shingles: Column) -> Column:
        return floor_div(n_shingles.cast("long") * (100 - min_percent), 100).cast("int")

    item_size = F.size("wanted")
    signature_length = max_missing(F.col("partition")) + _OVERSAMPLING_FACTOR
    return materialize(
        _with_shingles(items, shingle_words)
        .select("item_id", F.sort_array(F.array_distinct("shingles")).alias("wanted"))
        .distinct()
        .withColumn("entry", F.monotonically_increasing_id())
        .withColumn(
            "partition", F.pow(F.lit(2), F.ceil(F.log2(item_size))).cast("long")
        )
        .withColumn("least_doc_size", item_size - max_missing(item_size))
        .withColumn("signature", F.slice("wanted", F.lit(1), signature_length))
        .withColumn("n_needed", F.size("signature") - max_missing(item_size))
    ).filter("wanted IS NOT NULL")
