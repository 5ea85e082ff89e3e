"""Weakly and strongly connected components of the follow graph."""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, materialize, tidy
from kithwork.functions.draws import KeyedRandom
from kithwork.functions.rows import explode_rows
from kithwork.graph.edges import (
    EdgeSet,
    to_bidirectional_edges,
    count_degrees,
    build_self_loops,
)
from kithwork.operators.links import (
    ENDPOINT_COLUMNS,
    links,
    distinct_user_ids,
    undirected_pairs,
)
from kithwork.plans.skew import HotKeys, join_dimension

_STEPS_PER_PASS = 4
_PASSES_BEFORE_POINTER_JUMPING = 2
_SLOW_HUB_PASSES = 4
_MIN_GAIN = 0.02
_DIRECTIONS = ("upstream", "downstream")
_CHANGED_COLUMNS = {side: f"{side}_is_news" for side in _DIRECTIONS}
_MIN_RANK = -(2**63)
# The sentinels differ so that an unreached user is not mistaken for part of a resolved component.
_UNMARKED_SENTINELS = dict(zip(_DIRECTIONS, [2**63 - 1, 2**63 - 2]))


@tidy
def connected_groups(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each user's weakly connected component and its size."""
    users = distinct_user_ids(follows).union(profiles.select("page_id")).distinct()
    return _assign_group_ids(users, component_labels(follows.select(*ENDPOINT_COLUMNS)))


@tidy
def component_labels(pairs: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``user_id`` that is paired with another id.

    Each pass draws a new random ranking and contracts the ids that share a minimum-rank neighbour
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The graph
    shrinks by a constant factor each time, so even a long chain takes few passes.
    """
    contractions = []
    edges = MaterializedTable(
        undirected_pairs(pairs.toDF(*ENDPOINT_COLUMNS)), n=F.count("*")
    )
    while edges.measures["n"]:
        contractions.append(
            materialize(
                _label_by_min_rank_neighbour(edges.rows, seed=len(contractions))
            )
        )
        relabelled = edges.rows
        hot_keys = HotKeys.at_either_end(edges.rows)
        for key, name in zip(edges.rows.columns, ENDPOINT_COLUMNS):
            relabelled = join_dimension(
                relabelled, contractions[-1].toDF(key, name), key, skewed_like=hot_keys
            )
        edges.replace(undirected_pairs(relabelled), n=F.count("*"))

    labels = contractions.pop() if contractions else edges.rows.toDF("user_id", "label")
    for contraction in reversed(contractions):
        joined = join_dimension(
            contraction, labels.toDF("label", "final"), "label", "left"
        )
        final_label = F.coalesce("final", "label").alias("label")
        labels = materialize(joined.select("user_id", final_label))
    return labels


@tidy
def strong_groups(follows: DataFrame) -> DataFrame:
    """Return each linked user's strongly connected component and its size.

    Users are ranked at random, and each gets the minimum rank that reaches it and the minimum rank
    it can reach. If the two match, that user's component is resolved. Members of any other
    component share both values, so edges between users whose values differ are removed before the
    next pass. As in quicksort, this splits the graph into many independent subproblems at once.

    The first pass propagates only the highest-degree user's rank, which traverses each edge once.
    In a social network, resolving that user's component removes most of the edges.
    """
    edges = MaterializedTable(links(follows).toDF("src", "dst"), n=F.count("*"))
    users = materialize(count_degrees(edges.rows, "n_links").select("user_id"))
    components = [_label_users(users.limit(0), 0, "user_id")]
    while edges.measures["n"]:
        pass_no = len(components)
        min_ranks = _propagate_min_ranks(
            edges.rows, seed=pass_no, hub_first=pass_no == 1
        )
        is_resolved = F.col("upstream") == F.col("downstream")
        components.append(
            _label_users(min_ranks.filter(is_resolved), pass_no, "upstream")
        )
        subgraphs = min_ranks.filter(~is_resolved).select(
            "user_id", F.struct("upstream", "downstream")
        )
        labelled = edges.rows
        hot_keys = HotKeys.at_either_end(edges.rows)
        for key in edges.rows.columns:
            labelled = join_dimension(
                labelled, subgraphs.toDF(key, f"{key}_part"), key, skewed_like=hot_keys
            )
        internal_edges = labelled.filter(F.col("src_part") == F.col("dst_part"))
        edges.replace(internal_edges.select("src", "dst"), n=F.count("*"))
    return _assign_group_ids(users, reduce(DataFrame.union, components))


def _label_users(users: DataFrame, pass_no: int, rank_col: str) -> DataFrame:
    """Label users by pass number and rank, since a rank identifies a component only within a pass."""
    label = F.struct(F.lit(pass_no).alias("pass_no"), F.col(rank_col).alias("mark"))
    return users.select("user_id", label.alias("label"))


def _random_rank(user_col: str, seed: int) -> Column:
    """Return a unique random rank: for a fixed seed, the hash is a permutation of the ids."""
    return KeyedRandom(F.col(user_col), seed).bits("rank")


def _label_by_min_rank_neighbour(pairs: DataFrame, seed: int) -> DataFrame:
    """Label each user with the minimum-rank id among themselves and their neighbours.

    On alternate passes, a leaf takes its only neighbour's id regardless of rank. This contracts
    all the leaves of a star at once, whereas random ranks alone would contract only half of them.
    """
    is_leaf = (F.count("*") == 1) & F.lit(seed % 2 == 0)
    use_neighbour = F.col("is_leaf") | (
        _random_rank("first", seed) < _random_rank("user_id", seed)
    )
    label = F.when(use_neighbour, F.col("first")).otherwise(F.col("user_id"))
    return (
        to_bidirectional_edges(pairs)
        .groupBy(F.col("src").alias("user_id"))
        .agg(
            F.min_by("dst", _random_rank("dst", seed)).alias("first"),
            is_leaf.alias("is_leaf"),
        )
        .select("user_id", label.alias("label"))
    )


@tidy
def _propagate_min_ranks(directed: DataFrame, seed: int, hub_first: bool) -> DataFrame:
    """Return the minimum rank reaching each user (``upstream``) and reachable from it (``downstream``).

    With ``hub_first``, only the global minimum is propagated, and unreached users keep their
    ``_UNMARKED_SENTINELS`` values. If that converges slowly, as on a chain, the remaining ranks are
    propagated too, because pointer jumping needs them.
    """
    degree_key = F.struct("n_links", "user_id")
    users = MaterializedTable(
        count_degrees(directed, "n_links"),
        hub=F.max_by(_random_rank("user_id", seed), degree_key),
    )
    # XOR all ranks with one mask so that the highest-degree user gets the minimum. That user's rank
    # propagates fastest, and they are the most likely to be in the largest component.
    rank = _random_rank("user_id", seed).bitwiseXOR(users.measures["hub"] ^ _MIN_RANK)

    direction = F.col("way")
    both_directions = explode_rows(
        ["src", "dst", "way"], ["src", "dst", F.lit(1)], ["dst", "src", F.lit(-1)]
    )
    edge_filters = dict(zip(_DIRECTIONS, [direction >= 0, direction <= 0]))
    min_ranks = {
        side: F.min(F.when(edge_filters[side], F.col(side))) for side in _DIRECTIONS
    }
    decreased = {
        side: min_ranks[side] < F.min(F.when(direction == 0, F.col(side)))
        for side in _DIRECTIONS
    }
    aggregates = [min_ranks[side].alias(side) for side in _DIRECTIONS]
    aggregates += [
        decreased[side].alias(_CHANGED_COLUMNS[side]) for side in _DIRECTIONS
    ]
    send_forward, send_backward = map(F.col, _CHANGED_COLUMNS.values())
    should_send = (
        F.when(direction > 0, send_forward)
        .when(direction < 0, send_backward)
        .otherwise(True)
    )
    n_reached = sum(F.count_if(F.col(side) == _MIN_RANK) for side in _DIRECTIONS)

    is_source = rank == _MIN_RANK if hub_first else F.lit(True)
    initial_cols = {
        side: F.when(is_source, rank).otherwise(_UNMARKED_SENTINELS[side])
        for side in _DIRECTIONS
    }
    initial_cols |= dict.fromkeys(_CHANGED_COLUMNS.values(), is_source)
    state = MaterializedTable(
        users.rows.select("user_id").withColumns(initial_cols), n=F.count("*")
    )
    min_gain = _MIN_GAIN * len(_DIRECTIONS) * state.measures["n"]
    with EdgeSet(
        directed.select(both_directions).union(build_self_loops(users.rows, F.lit(0)))
    ) as edges:

        def propagate_and_check_convergence(current: DataFrame) -> bool:
            for _ in range(_STEPS_PER_PASS):
                current = (
                    edges.send(current)
                    .filter(should_send)
                    .groupBy("user_id")
                    .agg(*aggregates)
                )
            state.replace(
                current,
                n_news=F.count_if(send_forward | send_backward),
                n_reached=n_reached,
            )
            return not state.measures["n_news"]

        if hub_first:
            n_slow_passes = 0
            while n_slow_passes < _SLOW_HUB_PASSES:
                n_before = state.measures.get("n_reached", 0)
                if propagate_and_check_convergence(state.rows):
                    return state.rows
                n_slow_passes += state.measures["n_reached"] - n_before < min_gain
            own_ranks = {
                side: F.when(F.col(side) == _UNMARKED_SENTINELS[side], rank)
                for side in _DIRECTIONS
            }
            changed = {
                _CHANGED_COLUMNS[side]: F.col(_CHANGED_COLUMNS[side])
                | own_ranks[side].isNotNull()
                for side in _DIRECTIONS
            }
            ranks = {side: F.coalesce(own_ranks[side], side) for side in _DIRECTIONS}
            state.replace(state.rows.withColumns(changed | ranks))
        for pass_no in itertools.count():
            if propagate_and_check_convergence(
                state.rows
                if pass_no < _PASSES_BEFORE_POINTER_JUMPING
                else _jump_pointers(state.rows, rank)
            ):
                return state.rows


def _jump_pointers(state: DataFrame, rank: Column) -> DataFrame:
    """Replace each minimum rank with that of the user it points to, to cover long paths in few passes."""
    updated = state
    for side, changed_col in _CHANGED_COLUMNS.items():
        pointers = state.select(rank, side).toDF(side, "further")
        updated = join_dimension(
            updated, pointers, side, skewed_like=state
        ).withColumns(
            {
                changed_col: F.col(changed_col) | (F.col("further") < F.col(side)),
                side: F.col("further"),
            }
        )
        updated = updated.drop("further")
    return updated


def _assign_group_ids(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Identify each component by its lowest user id. Unlabelled users become singletons."""
    groups = materialize(
        labels.groupBy("label").agg(
            F.min("user_id").alias("lowest"), F.count("*").alias("size")
        )
    )
    return users.join(
        join_dimension(labels, groups, "label"), "user_id", "left"
    ).select(
        "user_id",
        F.coalesce("lowest", "user_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
