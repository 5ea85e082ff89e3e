"""Exact Jaccard similarity self-join on document word shingles, using parity sketches.

1. Deduplicate identical shingle sets, using the lowest document id as the representative.
2. Count block frequencies across all sketches. A document with more unique blocks than its mismatch
   tolerance cannot have a match, which prunes most of a corpus without generating any pairs.
3. Join the remaining documents per size band on their ``tolerance + 1`` rarest blocks (prefix
   filtering). Each bucket's most typical member is its leader, and buckets with the same leader
   form a *candidate group*.
4. Compare members with their leader. Those that match are already connected, so only the rest are
   compared with the other members. This keeps the cost linear for large groups of near-duplicates.

Comparisons run in tiles of bounded size, by Hamming distance first and then by set intersection.

Edge cases: A null or blank text forms a singleton group, and texts are never truncated. Rows with a
null id are dropped, and duplicate ids resolve to the greatest text. Empty input returns no rows.
Extra columns are ignored or passed through, regardless of their names.
"""

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize, tidy
from kithwork.functions.numbers import ceil_div
from kithwork.functions.rows import explode_rows
from kithwork.graph.groups import component_labels
from kithwork.llm.batches import map_texts
from kithwork.llm.corpus import deduplicate_by_key, materialize_lookup_table, without
from kithwork.llm.hashing import shingle_sets
from kithwork.llm.parity_sketch import BAND_BITS, ParitySketcher
from kithwork.plans.skew import join_dimension
from kithwork.session import get_shuffle_partitions

# Each side of a tile holds about 4 MB of shingles, and about 2,000 documents at most.
_TILE_SHINGLES = 1 << 19
_LEAST_WEIGHT = 256


class SimilarityJoin(NamedTuple):
    """Result of ``similarity_join``.

    ``members`` has ``doc_id``, ``n_shingles`` and ``set_id``, the lowest document id with the same
    shingles. ``links`` has ``lo_id``, ``hi_id`` and ``similarity`` for matching pairs of set ids.
    """

    members: DataFrame
    links: DataFrame


@tidy
def similarity_join(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    spanning: bool = False,
) -> SimilarityJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace, with A to Z lowercased, and shingles are compared by
    64-bit hashes. A text with fewer than ``shingle_words`` words is one shingle. A null or blank
    text has no shingles and never matches. With ``spanning``, links that would not change the
    connected components may be omitted. Below about 70 percent the join stays exact but prunes
    few candidates.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    texts = deduplicate_by_key(docs.select(F.col("doc_id").cast("long"), "text"))
    sketcher = ParitySketcher(min_percent)
    members = _build_members(texts, shingle_words, sketcher)
    candidate_ids = materialize_lookup_table(
        _filter_candidate_sets(texts, members, shingle_words, sketcher)
    )
    sets = materialize(
        _compute_sketches(texts.join(candidate_ids, "doc_id"), shingle_words, sketcher)
    )
    candidate_groups = _build_candidate_groups(sets)

    is_leader = F.col("doc_id") == F.col("leader")
    followers = candidate_groups.filter(~is_leader)
    leader_links = materialize(
        _compare_within_groups(
            candidate_groups.filter(is_leader), followers, sets, sketcher, spanning
        )
    )
    matched = leader_links.select(
        F.col("one").alias("leader"), F.col("other").alias("doc_id")
    )
    to_compare = (
        followers.join(matched, matched.columns, "left_anti") if spanning else followers
    )
    follower_links = _compare_within_groups(
        materialize(to_compare), followers, sets, sketcher, spanning
    )

    endpoints = F.least("one", "other").alias("lo_id"), F.greatest(
        "one", "other"
    ).alias("hi_id")
    links = (
        leader_links.union(follower_links).select(*endpoints, "similarity").distinct()
    )
    return SimilarityJoin(
        members.select("doc_id", "n_shingles", "set_id"), materialize(links)
    )


@tidy
def duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the lowest id in its component.

    See ``similarity_join`` for how documents are linked.
    """
    join_result = similarity_join(docs, shingle_words, min_percent, spanning=True)
    return _with_components(join_result).select("doc_id", "n_shingles", "component_id")


@tidy
def link_counts(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``duplicate_groups`` plus ``n_links``, the number of other documents each one matches.

    Exact duplicates are counted without generating pairs. Every link between distinct texts is
    computed, which for a large group of near-duplicates costs far more than finding the group.
    """
    join_result = similarity_join(docs, shingle_words, min_percent)
    docs_per_set = materialize(
        join_result.members.groupBy("set_id").agg(F.count("*").alias("n"))
    )
    directed_links = join_result.links.select(
        explode_rows(["own", "set_id"], ["lo_id", "hi_id"], ["hi_id", "lo_id"])
    )
    neighbor_counts = join_dimension(directed_links, docs_per_set, "set_id").select(
        "own", "n"
    )
    match_counts = docs_per_set.withColumn("n", F.col("n") - 1).union(neighbor_counts)
    totals = materialize(
        match_counts.groupBy("set_id").agg(F.sum("n").alias("n_links"))
    )
    with_counts = join_dimension(
        _with_components(join_result), totals, "set_id", skewed_like=join_result.members
    )
    return with_counts.select("doc_id", "n_shingles", "component_id", "n_links")


@tidy
def drop_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest id in each of the ``duplicate_groups``."""
    docs = deduplicate_by_key(docs)
    groups = duplicate_groups(docs, shingle_words, min_percent)
    return without(docs, groups.filter("doc_id <> component_id"))


def _with_components(join_result: SimilarityJoin) -> DataFrame:
    """Return the members with a ``component_id`` column added."""
    labels = component_labels(join_result.links.select("lo_id", "hi_id")).toDF(
        "set_id", "label"
    )
    min_ids = materialize(labels.groupBy("label").agg(F.min("set_id").alias("least")))
    labelled = join_dimension(
        join_result.members,
        materialize(join_dimension(labels, min_ids, "label")),
        "set_id",
        "left",
    )
    component_id = F.coalesce("least", "set_id").alias("component_id")
    return labelled.select(*join_result.members.columns, component_id)


def _band_from_key() -> Column:
    return F.col("key").bitwiseAND(BAND_BITS).cast("int")


def _build_members(
    texts: DataFrame, shingle_words: int, sketcher: ParitySketcher
) -> DataFrame:
    """Compute each document's shingle count, per-band tolerances and representative ``set_id``."""

    def summarize_batch(batch: pa.Array) -> list[list]:
        sets = shingle_sets(batch, shingle_words)
        sizes = [len(shingles) for shingles in sets]
        digests = [
            blake2b(shingles.tobytes(), digest_size=16).digest() for shingles in sets
        ]
        return [sizes, digests, [sketcher.tolerances(size) for size in sizes]]

    schema = "n_shingles long, digest binary, tolerances map<int, int>"
    summaries = materialize(map_texts(texts, summarize_batch, schema))
    representatives = (
        summaries.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    members = join_dimension(summaries, materialize(representatives), "digest", "left")
    set_id = F.coalesce("first", "doc_id").alias("set_id")
    return materialize(members.select("doc_id", "n_shingles", set_id, "tolerances"))


def _filter_candidate_sets(
    texts: DataFrame, members: DataFrame, shingle_words: int, sketcher: ParitySketcher
) -> DataFrame:
    """Return the ids of representatives whose unique block count is within tolerance in any band."""

    def compute_block_keys(batch: pa.Array) -> list[list]:
        return [
            [
                sketcher.block_keys(shingles)
                for shingles in shingle_sets(batch, shingle_words)
            ]
        ]

    unshared_counts = (
        map_texts(texts, compute_block_keys, "keys array<long>")
        .select("doc_id", F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_docs"))
        .filter("n_docs = 1")
        .groupBy("doc_id", _band_from_key().alias("band"))
        .agg(F.count("*").alias("n_unshared"))
    )
    return (
        members.filter("doc_id = set_id")
        .select("doc_id", F.explode("tolerances").alias("band", "tolerance"))
        .join(unshared_counts, ["doc_id", "band"], "left")
        .filter(F.coalesce("n_unshared", F.lit(0)) <= F.col("tolerance"))
        .select("doc_id")
        .distinct()
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, sketcher: ParitySketcher
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list[list]:
        sets = shingle_sets(batch, shingle_words)
        return [
            [shingles.tobytes() for shingles in sets],
            [max(len(shingles), _LEAST_WEIGHT) for shingles in sets],
            [sketcher.block_keys(shingles) for shingles in sets],
            [sketcher.tolerances(len(shingles)) for shingles in sets],
        ]

    schema = "shingles binary, weight int, keys array<long>, tolerances map<int, int>"
    return map_texts(texts, sketch_batch, schema)


@tidy
def _build_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``weight`` such that any two similar sets share a leader.

    Uses prefix filtering: all documents rank their blocks in the same order, rarest first. The
    first block that two similar sets share is then among the first ``tolerance + 1`` of each.
    """
    blocks = sets.select("doc_id", "tolerances", F.explode("keys").alias("key")).select(
        "doc_id", "key", F.element_at("tolerances", _band_from_key()).alias("tolerance")
    )
    shared_key_counts = materialize(blocks.groupBy("key").count().filter("count > 1"))
    sketch_window = Window.partitionBy("doc_id", "band")
    prefix_blocks = materialize(
        join_dimension(blocks, shared_key_counts, "key", "left")
        .withColumns({"band": _band_from_key(), "count": F.coalesce("count", F.lit(1))})
        .withColumn("place", F.row_number().over(sketch_window.orderBy("count", "key")))
        .withColumn("typicality", F.avg("count").over(sketch_window))
        .filter("place <= tolerance + 1 AND count > 1")
        .select("key", "doc_id", "typicality")
    )
    leader = F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("leader")
    buckets = (
        prefix_blocks.groupBy("key")
        .agg(leader, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    with_leaders = join_dimension(
        prefix_blocks.drop("typicality"), materialize(buckets), "key"
    )
    candidate_groups = with_leaders.select("leader", "doc_id").distinct()
    return materialize(candidate_groups.join(sets.select("doc_id", "weight"), "doc_id"))


def _compare_within_groups(
    left: DataFrame,
    right: DataFrame,
    sets: DataFrame,
    sketcher: ParitySketcher,
    spanning: bool,
) -> DataFrame:
    """Find links from ``one`` in ``left`` to ``other`` in ``right`` within each candidate group."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        doc_ids, first_indices, inverse = np.unique(
            tile["doc_id"].to_numpy(), return_index=True, return_inverse=True
        )
        shingles = [
            np.frombuffer(tile["shingles"][i].as_py(), np.uint64) for i in first_indices
        ]
        is_left = tile["is_left"].to_numpy()
        matches = sketcher.links(
            shingles, np.sort(inverse[is_left]), np.sort(inverse[~is_left]), spanning
        )
        links = np.array(
            list(matches), [("one", int), ("other", int), ("similarity", float)]
        )
        columns = [
            doc_ids[links["one"]],
            doc_ids[links["other"]],
            links["similarity"].copy(),
        ]
        return pa.table(columns, names=links.dtype.names)

    tile_keys = ["leader", "left_part", "right_part"]
    own_part = F.col("own_part")
    other_part = F.col("other_part")
    return (
        _split_into_tiles(left, right)
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .withColumn(
            "other_part", F.explode(F.sequence(F.lit(0), F.col("n_other_parts") - 1))
        )
        .withColumn(
            "left_part", F.when(F.col("is_left"), own_part).otherwise(other_part)
        )
        .withColumn(
            "right_part", F.when(F.col("is_left"), other_part).otherwise(own_part)
        )
        .select(*tile_keys, "is_left", "doc_id", "shingles")
        .repartition(get_shuffle_partitions(sets.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_tile, "one long, other long, similarity double")
    )


def _split_into_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Hash-partition both sides of each candidate group into tile-sized parts."""
    is_left = F.col("is_left")
    sides = left.withColumn("is_left", F.lit(True))
    sides = sides.unionByName(right.withColumn("is_left", F.lit(False)))

    def count_parts(side_filter: Column) -> Column:
        return ceil_div(F.sum(F.when(side_filter, F.col("weight"))), _TILE_SHINGLES)

    part_counts = sides.groupBy("leader").agg(
        count_parts(is_left).alias("n_left"), count_parts(~is_left).alias("n_right")
    )
    n_own_parts = F.when(is_left, F.col("n_left")).otherwise(F.col("n_right"))
    return join_dimension(sides, materialize(part_counts.dropna()), "leader").select(
        "leader",
        "doc_id",
        "is_left",
        F.pmod(F.xxhash64("doc_id"), n_own_parts).alias("own_part"),
        (F.col("n_left") + F.col("n_right") - n_own_parts).alias("n_other_parts"),
    )
