"""Synthetic networks for load tests and demos.

The ``generate_*`` functions build a network of any size, with uniformly distributed ids and hours.
``synthesize_profiles``, ``randomize_follows`` and ``activity_like`` preserve the size and skew of
real tables, which uniform ids cannot reproduce. In both cases, half of the rows use text from a
small vocabulary and the rest use random tokens. Output is deterministic for a given seed,
regardless of partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize, tidy
from kithwork.functions.clock import NOW
from kithwork.functions.draws import KeyedRandom
from kithwork.plans.ranking import add_row_numbers

N_USERS = 200_000
N_FOLLOWS = 20_000_000
N_ACTIONS = 10_000_000
N_REGIONS = 50

NICKNAMES = (
    "AmberFinch",
    "BirchWalker",
    "CobaltOtter",
    "DuneRunner7",
    "EmberMoth",
    "FernAndFog",
    "GraniteGull",
    "HazelHeron",
    "IndigoIbis",
    "JuniperJay",
    "KelpDiver42",
    "LanternLynx",
    "MapleMarten",
)
JOB_TITLES = (
    "Ferry Pilot",
    "Park Ranger",
    "Piano Tuner",
    "Head of Catering",
    "Tram Mechanic",
)
HOBBIES = (
    "Archery",
    "Beekeeping",
    "Board games",
    "Chess",
    "Gardening",
    "Hockey",
    "Kayaking",
    "Origami",
    "Pottery",
)
DESCRIPTIONS = (
    "Coached my team",
    "Likes the same bands",
    "Lives on my street",
    "Met at a flea market",
    "Old colleague",
    "Posts good recipes",
    "Same rowing club",
    "Shared a night train",
)
ACTION_TYPES = (
    "glance",
    "glance and message",
    "glance and react",
    "glance and subscribe",
)

_PROFILE_TOKEN_LENGTH = 15
_EVENT_TOKEN_LENGTH = 40
_ROWS_PER_TASK = 2_000_000


def generate_profiles(
    spark: SparkSession, n_users: int = N_USERS, seed: int = 0
) -> DataFrame:
    """Generate profiles with ids from 1 to ``n_users``."""
    region = (
        KeyedRandom(F.col("id"), seed).integer("region_code", 1, N_REGIONS).cast("int")
    )
    users = _ids(spark, n_users).select("id", region).toDF("page_id", "region_code")
    return synthesize_profiles(users, seed)


def generate_follows(
    spark: SparkSession,
    n_users: int = N_USERS,
    n_follows: int = N_FOLLOWS,
    seed: int = 0,
) -> DataFrame:
    """Generate follow edges without self-follows. Duplicate pairs are possible."""
    rng = KeyedRandom(F.col("id"), seed)
    return _ids(spark, n_follows).select(
        F.col("id").alias("rel_id"),
        *_random_user_pair(rng, "follower_id", "followee_id", n_users),
        _random_hour(rng, "follow_time"),
        _random_description(rng),
    )


def generate_activity(
    spark: SparkSession,
    n_users: int = N_USERS,
    n_actions: int = N_ACTIONS,
    seed: int = 0,
) -> DataFrame:
    """Generate page visits. Users never visit their own page."""
    rng = KeyedRandom(F.col("id"), seed)
    return _ids(spark, n_actions).select(
        F.col("id").alias("action_id"),
        *_random_user_pair(rng, "by_who", "what_page", n_users),
        _random_action_type(rng),
        _random_hour(rng, "action_time"),
    )


def synthesize_profiles(profiles: DataFrame, seed: int = 0) -> DataFrame:
    """Return profiles with the same ids and regions and synthetic text columns."""
    rng = KeyedRandom(F.col("page_id"), seed)
    use_vocab = rng.coin("stock_profile")
    return profiles.select(
        "page_id",
        _random_text(rng, "nickname", use_vocab, NICKNAMES, _PROFILE_TOKEN_LENGTH),
        _random_text(rng, "job_title", use_vocab, JOB_TITLES, _PROFILE_TOKEN_LENGTH),
        "region_code",
        _random_text(rng, "hobby", use_vocab, HOBBIES, _PROFILE_TOKEN_LENGTH),
    )


def randomize_follows(follows: DataFrame, seed: int = 0) -> DataFrame:
    """Randomly rewire follow edges, preserving each user's in-degree and out-degree."""
    rng = KeyedRandom(F.col("rel_id"), seed)
    permuted = _permute_column(follows.drop("description"), "followee_id", rng)
    return permuted.select(
        "rel_id", "follower_id", "followee_id", "follow_time", _random_description(rng)
    )


@tidy
def activity_like(activity: DataFrame, seed: int = 0) -> DataFrame:
    """Randomly reassign the page of each log row, preserving its user and hour.

    Pages are permuted among actions with the same duplicate count, so duplicate rows remain
    duplicates and every page keeps its row count.
    """
    rng = KeyedRandom(F.col("action_id"), seed)
    actions = materialize(activity.groupBy("action_id", "what_page").count())
    permuted = _permute_column(actions, "what_page", rng, among="count").select(
        "action_id", "what_page"
    )
    # Both join sides are plain scans, so AQE can split the skewed partition of a hot action_id.
    joined = activity.drop("what_page").join(
        materialize(permuted).hint("merge"), "action_id"
    )
    return joined.select(
        "action_id", "by_who", "what_page", _random_action_type(rng), "action_time"
    )


def _permute_column(
    df: DataFrame, column: str, rng: KeyedRandom, among: str | None = None
) -> DataFrame:
    """Permute one column by joining two independent random orderings on row number.

    If ``among`` is set, values are permuted only within groups defined by that column.
    """
    group_cols = [among] if among else []
    targets = add_row_numbers(
        df.drop(column), [*group_cols, rng.bits("hand")], "position"
    )
    values = add_row_numbers(
        df.select(rng.key, column, *group_cols),
        [*group_cols, rng.bits("card")],
        "position",
    )
    return targets.join(values.select("position", column), "position")


def _ids(spark: SparkSession, n_rows: int) -> DataFrame:
    n_partitions = max(spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK)
    return spark.range(1, n_rows + 1, numPartitions=n_partitions)


def _random_user_pair(
    rng: KeyedRandom, actor_col: str, target_col: str, n_users: int
) -> tuple[Column, Column]:
    if n_users < 2:
        raise ValueError("follows and visits need at least two users")
    actor_id = rng.integer(actor_col, 1, n_users)
    return actor_id.alias(actor_col), rng.other_id(target_col, actor_id, n_users).alias(
        target_col
    )


def _random_hour(rng: KeyedRandom, name: str) -> Column:
    return rng.integer(name, 1, NOW + 1).alias(name)


def _random_description(rng: KeyedRandom) -> Column:
    return _random_text(
        rng, "description", rng.coin("stock_follow"), DESCRIPTIONS, _EVENT_TOKEN_LENGTH
    )


def _random_action_type(rng: KeyedRandom) -> Column:
    return _random_text(
        rng, "action_type", rng.coin("stock_action"), ACTION_TYPES, _EVENT_TOKEN_LENGTH
    )


def _random_text(
    rng: KeyedRandom, name: str, use_vocab: Column, vocab: Sequence[str], length: int
) -> Column:
    return (
        F.when(use_vocab, rng.choice(name, vocab))
        .otherwise(rng.token(name, length))
        .alias(name)
    )
