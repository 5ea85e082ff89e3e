"""Exact two-hop path counts from sources to targets, without expanding paths through hubs.

A node with a million sources and a million targets lies on 10^12 paths. A *hub* is a node on more
paths than the graph has edges. A graph with E edges has at most sqrt(E) hubs and at most E^1.5
paths through non-hub nodes. Each source and target gets a *mask*, a variable-length array of its
adjacent hubs. A pair's paths through hubs are the intersection of its two masks. To rank targets:

1. Expand and count the paths through non-hub nodes, then add the number of shared hubs. This gives
   the exact count for every target reachable through a non-hub node. Paths are shuffled as target
   lists and exploded only in the task that counts them.
2. Score targets reachable only through hubs by their masks alone. Sources with the same mask share
   one candidate list. A cheap first pass computes a lower bound on each list's scores, and only
   masks that could reach that bound are compared.
3. In the rare case that too many of a source's candidates are excluded, fall back to expanding its
   paths through hubs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, materialize, tidy
from kithwork.functions.numbers import ceil_div
from kithwork.functions.rows import explode_rows
from kithwork.plans.ranking import top_k_per_group
from kithwork.plans.skew import SALT, HotKeys, join_dimension, tiled_join
from kithwork.session import (
    bounded_partition_conf,
    get_partitions_for_rows,
    get_shuffle_partitions,
)

_PAIR = ["source", "target"]
_CANDIDATE_FACTOR = 4
_TARGET_CHUNK_SIZE = 128
# Large enough in magnitude to make an excluded pair's total negative for any path count.
_EXCLUSION_WEIGHT = -(2**40)


@tidy
def best_two_hop(
    first: DataFrame,
    second: DataFrame,
    k: int,
    *,
    min_paths: int = 1,
    barred: DataFrame | None = None,
    wanted: DataFrame | None = None,
    symmetric: bool = False,
    hub_paths: int | None = None,
) -> DataFrame:
    """Return ``source``, ``place``, ``target`` and ``n_paths`` for each source's top ``k`` targets.

    ``first`` holds the distinct edges (source, via) and ``second`` the distinct edges (via, target).
    Both must be materialized, and their columns are matched by position. Ties are broken by lowest
    target. Self-pairs and the (source, target) pairs in ``barred`` are excluded.

    ``wanted`` holds (source, target, tag) rows for additional pairs to return with their exact
    ``n_paths``, however low, unless they are excluded. They are counted in the same pass. The result
    then replaces ``place`` with each pair's maximum ``tag``, or null if it is not in ``wanted``.

    Two arguments affect performance only. ``symmetric`` indicates that ``second`` is ``first``
    reversed, so only half of the paths need to be counted. ``hub_paths`` overrides the path count
    threshold for treating a node as a hub.
    """
    first, second = first.toDF("source", "via"), second.toDF("via", "target")
    # ID pairs are far larger as a hash table than as Parquet, so never broadcast them.
    barred = None if barred is None else barred.toDF(*_PAIR).hint("merge")
    wanted = (
        None if wanted is None else wanted.toDF(*_PAIR, "tag").filter("tag IS NOT NULL")
    )
    depth = k + 1 if barred is None else _CANDIDATE_FACTOR * k
    degrees = _compute_via_degrees(first, second)
    hubs = find_hubs(first, second, depth, hub_paths, degrees)
    if not hubs.measures["n"]:
        if wanted is None:
            return _select_top_targets(
                _count_allowed_paths(first, second, degrees.rows, barred, symmetric),
                k,
                min_paths,
            )
        pair_counts = _count_and_rank_paths(
            first, second, tiled_join(first, second, "via"), wanted, barred, k
        )
        top_targets = top_k_per_group(
            pair_counts.filter(F.col("n_paths") >= min_paths),
            "source",
            _path_count_order(),
            k,
        )
        return (
            top_targets.filter("tag IS NULL")
            .drop("place")
            .union(pair_counts.filter("tag IS NOT NULL"))
        )

    first, sources = _add_hub_masks(first, "source", hubs.rows)
    is_hub = F.col("hub_no").isNotNull()
    in_edges = materialize(
        join_dimension(first.filter(~is_hub).drop("hub_no"), sources, "source", "left")
    )
    if symmetric:
        second, targets, out_edges = (
            _rename_source_to_target(df) for df in (first, sources, in_edges)
        )
    else:
        second, targets = _add_hub_masks(second, "target", hubs.rows)
        out_edges = join_dimension(
            second.filter(~is_hub).drop("hub_no"), targets, "target", "left"
        )
    may_share_hub = F.col("source_bits").bitwiseAND(F.col("target_bits")) != 0
    bonus = F.when(may_share_hub, _n_shared_hubs())
    if wanted is None:
        non_hubs = degrees.rows.join(hubs.rows, "via", "left_anti")
        path_counts = _count_allowed_paths(
            in_edges, out_edges, non_hubs, barred, symmetric, bonus
        )
    else:
        paths = tiled_join(in_edges, out_edges, "via")
        wanted_with_masks = join_dimension(wanted, sources, "source", "left")
        wanted_with_masks = join_dimension(
            wanted_with_masks, targets, "target", "left", skewed_like=wanted
        )
        path_counts = _count_and_rank_paths(
            first, second, paths, wanted_with_masks, barred, k, bonus
        )
    initial_top_k = materialize(_select_top_targets(path_counts, k, min_paths))

    # A source needs more candidates only if hub paths alone could match its k-th best score.
    kth_scores = initial_top_k.filter(F.col("place") == k).select(
        "source", F.col("n_paths").alias("bar")
    )
    unsettled = (
        sources.join(kth_scores, "source", "left")
        .fillna({"bar": min_paths})
        .filter(F.size("source_mask") >= F.col("bar"))
    )
    hub_candidates = join_dimension(
        unsettled, _select_hub_candidates(unsettled, targets, depth), "source_mask"
    )
    candidates = initial_top_k.drop("place").unionByName(
        hub_candidates.select(*_PAIR, "n_paths")
    )
    if barred is not None:
        # The threshold allows for one more unusable candidate: the source itself.
        fallback_sources = (
            hub_candidates.join(barred, _PAIR, "left_semi").groupBy("source").count()
        )
        fallback_sources = fallback_sources.filter(F.col("count") >= depth - k)
        fallback_edges = materialize(
            first.filter(is_hub)
            .drop("hub_no")
            .join(fallback_sources, "source", "left_semi")
        )
        if not fallback_edges.isEmpty():
            expanded_hub_paths = tiled_join(
                fallback_edges, second.filter(is_hub), "via"
            )
            candidates = candidates.unionByName(_count_paths(expanded_hub_paths))
    deduplicated = candidates.groupBy(*_PAIR).agg(F.max("n_paths").alias("n_paths"))
    top_targets = _select_top_targets(deduplicated, k, min_paths, barred)
    if wanted is None:
        return top_targets
    tagged = path_counts.filter("tag IS NOT NULL")
    untagged = top_targets.drop("place").join(tagged.hint("merge"), _PAIR, "left_anti")
    return tagged.unionByName(untagged, allowMissingColumns=True)


def find_hubs(
    first: DataFrame,
    second: DataFrame,
    depth: int,
    hub_paths: int | None = None,
    degrees: MaterializedTable | None = None,
) -> MaterializedTable:
    """Return each hub's ``via`` and a ``hub_no`` that increases with its out-degree.

    The measure ``n`` is the hub count. Nodes with at most ``depth`` targets are skipped, since
    expanding them costs no more than a candidate list of that length. Pass precomputed ``degrees``
    per ``via`` to avoid another scan of the edges.
    """
    degrees = degrees or _compute_via_degrees(first, second)
    hub_threshold = degrees.measures["n_steps"] if hub_paths is None else hub_paths
    hubs = degrees.rows.filter(
        (F.col("n_paths") >= hub_threshold) & (F.col("n_out") > depth)
    )
    hub_no = F.monotonically_increasing_id().alias("hub_no")
    return MaterializedTable(
        hubs.orderBy("n_out", "via").select("via", hub_no), n=F.count("*")
    )


@tidy
def paths_between(pairs: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row per ``via`` connecting the ``source`` and ``target`` of each of ``pairs``.

    ``first`` holds the distinct edges from ``source`` to ``via`` and ``second`` those from ``via``
    to ``target``. All inputs must be materialized, and extra columns are preserved. Each pair is
    traversed from its lower-degree endpoint to avoid scanning a popular page's followers.
    """
    annotated_pairs = pairs
    hot_keys = HotKeys.at_either_end(pairs.select(_PAIR))
    for endpoint, edges in zip(_PAIR, (first, second)):
        degrees = materialize(
            edges.groupBy(endpoint).agg(F.count("*").alias(f"n_{endpoint}"))
        )
        annotated_pairs = join_dimension(
            annotated_pairs, degrees, endpoint, skewed_like=hot_keys
        )
    annotated_pairs = materialize(
        annotated_pairs.select(
            *pairs.columns, F.expr("n_source <= n_target AS is_forward")
        )
    )
    forward = tiled_join(annotated_pairs.filter("is_forward"), first, "source")
    backward = tiled_join(annotated_pairs.filter("NOT is_forward"), second, "target")
    return (
        forward.join(second.hint("merge"), ["via", "target"])
        .unionByName(backward.join(first.hint("merge"), ["source", "via"]))
        .drop("is_forward")
    )


def _compute_via_degrees(first: DataFrame, second: DataFrame) -> MaterializedTable:
    """Compute ``n_in``, ``n_out`` and ``n_paths`` per ``via``; measure ``n_steps`` counts edges."""
    endpoints = first.select("via", F.lit(True).alias("is_in")).union(
        second.select("via", F.lit(False))
    )
    n_in = F.count_if("is_in")
    n_out = F.count_if(~F.col("is_in"))
    degrees = endpoints.groupBy("via").agg(
        n_in.alias("n_in"),
        n_out.alias("n_out"),
        (n_in.cast("double") * n_out).alias("n_paths"),
    )
    return MaterializedTable(
        degrees, n_steps=F.zeroifnull(F.sum(F.col("n_in") + F.col("n_out")))
    )


def _add_hub_masks(
    edges: DataFrame, endpoint: str, hubs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edges with a nullable ``hub_no``, and each endpoint's mask and 64-bit signature."""
    edges = materialize(join_dimension(edges, hubs, "via", "left"))
    masks = (
        edges.filter("hub_no IS NOT NULL")
        .groupBy(endpoint)
        .agg(
            F.sort_array(F.collect_list("hub_no")).alias(f"{endpoint}_mask"),
            F.bit_or(F.expr("shiftleft(1L, int(hub_no % 63))")).alias(
                f"{endpoint}_bits"
            ),
        )
    )
    return edges, materialize(masks)


def _rename_source_to_target(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.replace("source", "target") for name in df.columns))


def _n_shared_hubs() -> Column:
    return F.size(F.array_intersect("source_mask", "target_mask")).cast("bigint")


def _count_allowed_paths(
    first: DataFrame,
    second: DataFrame,
    degrees: DataFrame,
    barred: DataFrame | None,
    symmetric: bool,
    bonus: Column | int = 0,
) -> DataFrame:
    """Compute ``n_paths`` for each connected pair that is not in ``barred``.

    Target lists are shuffled by source, then exploded, counted and filtered in the same task.
    Sources that might exceed one task's share of the paths are distributed by target instead.
    """
    if symmetric and barred is not None:
        # A pair is counted once for both directions, but may be excluded in only one.
        path_counts = _count_allowed_paths(
            first, second, degrees, None, symmetric, bonus
        )
        return path_counts.join(barred, _PAIR, "left_anti")
    count_paths = _count_symmetric_paths if symmetric else _count_paths
    n_paths = int(degrees.select(F.sum("n_paths")).first()[0] or 0)
    n_partitions = get_partitions_for_rows(
        first.sparkSession, n_paths // 2 if symmetric else n_paths
    )
    high_degree_nodes = materialize(
        degrees.filter(F.col("n_out") > _TARGET_CHUNK_SIZE).select("via", "n_out")
    )
    high_fanout_sources = _find_high_fanout_sources(
        first, high_degree_nodes, max(n_paths // n_partitions, _TARGET_CHUNK_SIZE**2)
    )

    def flag_high_fanout(df: DataFrame) -> DataFrame:
        if not high_fanout_sources.measures["n"]:
            return df.withColumn("is_wide", F.lit(False))
        return join_dimension(df, high_fanout_sources.rows, "source", "left").fillna(
            {"is_wide": False}
        )

    def explode_and_count(target_lists: DataFrame) -> DataFrame:
        return count_paths(
            target_lists.withColumn("target", F.explode("targets")), F.col("bonus")
        )

    target_lists = tiled_join(
        flag_high_fanout(first),
        _collect_target_lists(second, high_degree_nodes),
        "via",
        _TARGET_CHUNK_SIZE,
    )
    target_lists = target_lists.select(
        "source", "is_wide", "targets", F.lit(bonus).alias("bonus")
    )
    if symmetric:
        target_lists = target_lists.withColumn(
            "targets", F.filter("targets", lambda t: t > F.col("source"))
        )
    if barred is not None:
        exclusions = flag_high_fanout(barred).select(
            "source", "is_wide", F.array("target"), F.lit(_EXCLUSION_WEIGHT)
        )
        target_lists = target_lists.union(exclusions)
    low_fanout_counts = explode_and_count(
        target_lists.filter("NOT is_wide").repartition(n_partitions, "source")
    )
    return low_fanout_counts.union(
        explode_and_count(target_lists.filter("is_wide"))
    ).filter("n_paths > 0")


def _collect_target_lists(second: DataFrame, high_degree_nodes: DataFrame) -> DataFrame:
    """Collect targets into ``targets`` arrays, grouping by ``via`` and any extra columns.

    For ``high_degree_nodes``, the ``n_out`` targets are split into chunks to keep rows small.
    """
    group_cols = [name for name in second.columns if name != "target"]
    chunk_id = F.pmod(
        F.xxhash64("target"), ceil_div(F.col("n_out"), _TARGET_CHUNK_SIZE)
    )
    grouped = join_dimension(second, high_degree_nodes, "via", "left").groupBy(
        *group_cols, chunk_id.alias("list_no")
    )
    targets = F.sort_array(F.collect_list("target")).alias("targets")
    return materialize(grouped.agg(targets).drop("list_no"))


def _find_high_fanout_sources(
    first: DataFrame, high_degree_nodes: DataFrame, max_paths: int
) -> MaterializedTable:
    """Find sources whose path count upper bound exceeds ``max_paths``; measure ``n`` counts them."""
    upper_bound = F.sum(F.coalesce("n_out", F.lit(_TARGET_CHUNK_SIZE)))
    by_source = join_dimension(first, high_degree_nodes, "via", "left").groupBy(
        "source"
    )
    high_fanout_sources = by_source.agg(
        (upper_bound > max_paths).alias("is_wide")
    ).filter("is_wide")
    return MaterializedTable(high_fanout_sources, n=F.count("*"))


def _count_paths(paths: DataFrame, bonus: Column | int = 0) -> DataFrame:
    n_paths = F.count("*") + F.min(F.coalesce(F.lit(bonus), F.lit(0)))
    return paths.groupBy(*_PAIR).agg(n_paths.alias("n_paths"))


def _count_symmetric_paths(paths: DataFrame, bonus: Column | int = 0) -> DataFrame:
    canonical_counts = _count_paths(
        paths.filter(F.col("source") < F.col("target")), bonus
    )
    return canonical_counts.select(explode_rows(_PAIR, _PAIR, _PAIR[::-1]), "n_paths")


def _count_and_rank_paths(
    first: DataFrame,
    second: DataFrame,
    paths: DataFrame,
    wanted: DataFrame,
    barred: DataFrame | None,
    k: int,
    bonus: Column | int = 0,
) -> DataFrame:
    """Return ``n_paths`` and ``tag`` for ``wanted`` and at least each source's top ``k`` other pairs.

    Counting, exclusion and ranking share one shuffle by source. Hot sources are salted by target.
    """
    weight = F.col("weight")
    exclusion_weight = F.lit(_EXCLUSION_WEIGHT)
    shared_hub_count = F.coalesce(F.lit(bonus), F.lit(0)).alias("shared")
    weighted_pairs = paths.select(
        *_PAIR, F.lit(1).alias("weight"), shared_hub_count
    ).unionByName(
        wanted.select(*_PAIR, F.lit(0).alias("weight"), shared_hub_count, "tag"),
        allowMissingColumns=True,
    )
    if barred is not None:
        weighted_pairs = weighted_pairs.unionByName(
            barred.withColumn("weight", exclusion_weight), allowMissingColumns=True
        )
    hot_keys = HotKeys(first.select("source").union(wanted.select("source")))
    mean_out_degree = F.try_divide(F.count("*"), F.approx_count_distinct("via"))
    estimated_rows = first.count() * (
        1 + (second.select(mean_out_degree).first()[0] or 0)
    )
    # Each tagged pair gets its own window partition, so it always passes the top-k filter.
    tagged_target = F.when(F.col("tag").isNotNull(), F.col("target"))
    row_number = F.row_number().over(
        Window.partitionBy("source", SALT, tagged_target).orderBy(*_path_count_order())
    )
    with bounded_partition_conf(
        paths.sparkSession, int(estimated_rows) + wanted.count()
    ):
        return materialize(
            hot_keys.scatter(
                weighted_pairs.filter(F.col("source") != F.col("target")),
                ["source"],
                by="target",
            )
            .repartition(get_shuffle_partitions(paths.sparkSession), "source", SALT)
            .groupBy("source", SALT, "target")
            .agg(
                (F.sum(weight) + F.max("shared")).alias("n_paths"),
                F.max("tag").alias("tag"),
            )
            .filter(F.col("n_paths") >= 0)
            .withColumn("place", row_number)
            .filter(F.col("place") <= k)
            .select(*_PAIR, "n_paths", "tag")
        )


def _path_count_order() -> list[Column]:
    return [F.desc("n_paths"), F.asc("target")]


def _select_top_targets(
    path_counts: DataFrame, k: int, min_paths: int, barred: DataFrame | None = None
) -> DataFrame:
    allowed = path_counts.filter(
        (F.col("source") != F.col("target")) & (F.col("n_paths") >= min_paths)
    )
    if barred is not None:
        allowed = allowed.join(barred, _PAIR, "left_anti")
    ranked = top_k_per_group(allowed, "source", _path_count_order(), k)
    return ranked.select("source", "place", "target", "n_paths")


@tidy
def _select_hub_candidates(
    unsettled: DataFrame, targets: DataFrame, depth: int
) -> DataFrame:
    """Return the top ``depth`` targets for each source mask, counting only paths through hubs.

    Intermediate results identify each mask by the lowest source or target ID that has it.
    """
    order = [F.desc("n_paths"), "target"]
    candidate_targets = materialize(
        top_k_per_group(targets, "target_mask", ["target"], depth)
    )
    by_mask = unsettled.groupBy("source_mask", "source_bits")
    source_masks = materialize(
        by_mask.agg(F.min("source").alias("source"), F.min("bar").alias("bar"))
    )
    source_masks = _raise_score_thresholds(source_masks, candidate_targets, depth)

    # Prefix filter: if two masks share `threshold` hubs, their first shared hub is followed by at
    # least `threshold - 1` more in both masks.
    mask_size = F.size("source_mask")
    threshold = F.col("bar")
    probes = source_masks.withColumn(
        "hub_no", F.explode(F.slice("source_mask", 1, mask_size - threshold + 1))
    )
    postings = candidate_targets.filter("place = 1").select(
        "*", F.posexplode(F.reverse("target_mask"))
    )
    min_missing_hubs = F.bit_count(
        F.col("source_bits").bitwiseAND(F.bitwise_not("target_bits"))
    )
    scored = (
        tiled_join(probes, postings.withColumnRenamed("col", "hub_no"), "hub_no")
        .filter(
            (F.col("pos") + 1 >= threshold)
            & (mask_size - min_missing_hubs >= threshold)
        )
        .withColumn(
            "shared",
            F.explode(F.array(F.array_intersect("source_mask", "target_mask"))),
        )
        .filter(
            (F.array_min("shared") == F.col("hub_no")) & (F.size("shared") >= threshold)
        )
        .select("source", "target", F.size("shared").cast("bigint").alias("n_paths"))
    )
    top_masks = materialize(
        top_k_per_group(scored, "source", order, depth).drop("place")
    )
    targets_by_mask = candidate_targets.groupBy("target_mask").agg(
        F.min("target").alias("target"), F.collect_list("target").alias("alike")
    )
    candidates = join_dimension(
        top_masks, targets_by_mask.drop("target_mask"), "target"
    )
    candidates = candidates.select(
        "source", F.explode("alike").alias("target"), "n_paths"
    )
    top_candidates = top_k_per_group(candidates, "source", order, depth).join(
        source_masks, "source"
    )
    return materialize(top_candidates.select("source_mask", "target", "n_paths"))


def _raise_score_thresholds(
    source_masks: DataFrame, candidate_targets: DataFrame, depth: int
) -> DataFrame:
    """Raise each mask's threshold ``bar`` to its ``depth``-th best score over a subset of targets.

    The subset holds, for each hub in the mask, the ``depth`` targets with the largest masks.
    """
    targets_by_hub = candidate_targets.select(
        "target", "target_mask", F.explode("target_mask").alias("hub_no")
    )
    seed_targets = materialize(
        top_k_per_group(
            targets_by_hub, "hub_no", [-F.size("target_mask"), "target"], depth
        )
    )
    repartitioned = source_masks.repartition(
        get_shuffle_partitions(source_masks.sparkSession), "source"
    )
    seed_pairs = join_dimension(
        repartitioned.withColumn("hub_no", F.explode("source_mask")),
        seed_targets,
        "hub_no",
    )
    scores = seed_pairs.select(
        "source", "bar", "target", _n_shared_hubs().alias("n_paths")
    ).distinct()
    lower_bound = F.get(F.sort_array(F.collect_list("n_paths"), asc=False), depth - 1)
    threshold = F.greatest(F.min("bar"), lower_bound).cast("int").alias("bar")
    return materialize(
        source_masks.drop("bar").join(scores.groupBy("source").agg(threshold), "source")
    )
