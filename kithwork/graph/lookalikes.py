"""Detect accounts that follow nearly the same pages, such as follow farms and duplicates."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize, tidy
from kithwork.functions.draws import KeyedRandom
from kithwork.functions.numbers import ceil_div
from kithwork.operators.links import links
from kithwork.plans.skew import join_dimension, tiled_join

_PAIR = ["small_id", "small_n", "large_id", "large_n"]
# Number of hash buckets that break ties between equally popular pages, to keep prefixes short.
_TIE_BREAKS = 16
_BITMAP = ["bits_0", "bits_1", "bits_2", "bits_3"]


@tidy
def lookalike_followers(
    follows: DataFrame, min_similarity: float = 0.6, min_links: int = 10
) -> DataFrame:
    """Return all account pairs whose followee sets have Jaccard ``similarity`` >= ``min_similarity``.

    Uses prefix filtering: sufficiently similar sets must share some of their rarest pages (Bayardo,
    Ma and Srikant, "Scaling up all pairs similarity search", 2007), so only those pages are joined.
    Accounts that follow only popular pages still match in that join, so a small per-account bitmap
    prunes most such pairs before the shuffle. There are no false negatives. Each candidate is then
    verified against its full sets. Identical sets are deduplicated before comparison, so a farm of
    duplicate accounts costs no more than its output rows.
    """
    threshold = Fraction(min_similarity).limit_denominator(1000)
    all_links = materialize(links(follows).toDF("user_id", "page_id"))
    accounts = materialize(_group_identical_sets(all_links, min_links))
    is_canonical = F.col("user_id") == F.col("original_id")

    sets = join_dimension(
        all_links, accounts.filter(is_canonical).select("user_id", "n"), "user_id"
    )
    sets = materialize(
        join_dimension(sets, _popularity(all_links), "page_id", skewed_like=all_links)
    )
    min_prefix_overlap = 2 if threshold * min_links > 1 else 1
    overlaps = _overlaps(
        materialize(_find_candidate_pairs(sets, threshold, min_prefix_overlap)), sets
    )

    similar = overlaps.filter(
        F.col("n_shared") >= _ceil_share(threshold, F.col("n_either"))
    )
    identical = accounts.filter(~is_canonical).select("original_id", "n").distinct()
    matches = similar.union(identical.select("original_id", "original_id", "n", "n"))
    return _expand_to_account_pairs(
        materialize(matches), accounts.select("original_id", "user_id")
    )


def _group_identical_sets(all_links: DataFrame, min_links: int) -> DataFrame:
    """Map each account with ``n`` >= ``min_links`` links to the lowest id with the same followees."""
    digest = (
        F.bit_xor(KeyedRandom(F.col("page_id")).bits(half)) for half in ("high", "low")
    )
    accounts = materialize(
        all_links.groupBy("user_id")
        .agg(F.count("*").alias("n"), F.array(*digest).alias("digest"))
        .filter(F.col("n") >= min_links)
    )
    canonical_ids = accounts.groupBy("n", "digest").agg(
        F.min("user_id").alias("original_id")
    )
    return join_dimension(accounts, canonical_ids, ["n", "digest"]).drop("digest")


def _popularity(all_links: DataFrame) -> DataFrame:
    """Return a sort key for each page: its follower count with a hash tie-breaker."""
    tie_break = F.pmod(F.xxhash64("page_id"), F.lit(_TIE_BREAKS))
    popularity = F.count("*") * _TIE_BREAKS + tie_break
    return all_links.groupBy("page_id").agg(popularity.alias("popularity"))


def _overlaps(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Count each candidate pair's shared pages by joining links, so no set has to fit in one row."""
    members = sets.select("user_id", "page_id")
    union_size = F.col("small_n") + F.col("large_n") - F.col("n_shared")
    return (
        tiled_join(candidates, members.toDF("small_id", "page_id"), "small_id")
        .join(members.toDF("large_id", "page_id"), ["large_id", "page_id"], "left_semi")
        .groupBy(*_PAIR)
        .agg(F.count("*").alias("n_shared"))
        .select("small_id", "large_id", "n_shared", union_size.alias("n_either"))
    )


def _expand_to_account_pairs(matches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Expand each pair of matching sets into all pairs of accounts that have those sets."""
    small_expanded = materialize(
        tiled_join(matches, accounts.toDF("small_id", "one"), "small_id")
    )
    return (
        tiled_join(small_expanded, accounts.toDF("large_id", "other"), "large_id")
        .filter(
            (F.col("small_id") != F.col("large_id")) | (F.col("one") < F.col("other"))
        )
        .select(
            F.least("one", "other").alias("lo_id"),
            F.greatest("one", "other").alias("hi_id"),
            "n_shared",
            (F.col("n_shared") / F.col("n_either")).alias("similarity"),
        )
    )


def _ceil_share(fraction: Fraction, total: Column) -> Column:
    return ceil_div(total * fraction.numerator, fraction.denominator)


def _parity_bitmap() -> list[Column]:
    """Return XOR aggregates for a bitmap in which each page toggles one bit, chosen by its hash."""
    bit_index = F.pmod(
        F.xxhash64(F.lit("bit"), "page_id"), F.lit(64 * len(_BITMAP))
    ).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    return [
        F.bit_xor(
            F.when(F.shiftright(bit_index, 6) == word_index, bit_mask).otherwise(0)
        ).alias(word)
        for word_index, word in enumerate(_BITMAP)
    ]


def _find_candidate_pairs(
    sets: DataFrame, threshold: Fraction, min_prefix_overlap: int
) -> DataFrame:
    """Return pairs of similar size whose prefixes share at least ``min_prefix_overlap`` pages.

    A set that must share s of its n pages has ``min_prefix_overlap`` of them in its prefix, the
    rarest n - s + ``min_prefix_overlap``. The smaller set of a pair must share a larger fraction.
    """
    n, popularity = F.col("n"), F.col("popularity")
    overlap_ratios = {"small": 2 * threshold / (1 + threshold), "large": threshold}
    # Each window has one row per distinct popularity, and E links allow only O(sqrt(E)) of those.
    rarest_first = Window.partitionBy("user_id").orderBy("popularity")
    n_rarer = F.sum("count").over(rarest_first) - F.col("count")

    def get_prefix_limit(side: str) -> Column:
        in_prefix = (
            F.col("n_rarer")
            < n - _ceil_share(overlap_ratios[side], n) + min_prefix_overlap
        )
        return F.max(F.when(in_prefix, popularity)).alias(f"{side}_limit")

    limits = (
        sets.groupBy("user_id", "n", "popularity")
        .agg(F.count("*").alias("count"), *_parity_bitmap())
        .withColumn("n_rarer", n_rarer)
        .groupBy("user_id")
        .agg(
            *map(get_prefix_limit, overlap_ratios),
            *(F.bit_xor(word).alias(word) for word in _BITMAP),
        )
    )
    prefixes = materialize(
        join_dimension(sets, limits, "user_id").filter(
            popularity <= F.col("large_limit")
        )
    )

    def select_prefix(side: str) -> DataFrame:
        prefix = prefixes.filter(popularity <= F.col(f"{side}_limit"))
        names = (f"{side}_{name}" for name in ("id", "n", *_BITMAP))
        return prefix.select("page_id", "user_id", "n", *_BITMAP).toDF(
            "page_id", *names
        )

    small_n = F.col("small_n")
    large_n = F.col("large_n")
    ids_ascending = F.col("small_id") < F.col("large_id")
    is_ordered = (small_n < large_n) | ((small_n == large_n) & ids_ascending)
    # Shared pages cancel under XOR, giving a lower bound on the size of the symmetric difference.
    min_diff = sum(
        F.bit_count(F.expr(f"small_{word} ^ large_{word}")) for word in _BITMAP
    )
    could_qualify = small_n + large_n - min_diff >= _ceil_share(
        threshold, small_n + large_n + min_diff
    )
    return (
        tiled_join(select_prefix("small"), select_prefix("large"), "page_id")
        .filter(
            is_ordered & (small_n >= _ceil_share(threshold, large_n)) & could_qualify
        )
        .groupBy(*_PAIR)
        .count()
        .filter(F.col("count") >= min_prefix_overlap)
        .drop("count")
    )
