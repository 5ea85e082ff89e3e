"""A random forest trained with aggregations and evaluated as a single SQL expression.

All trees are trained together, one level per job (Panda, Herbach, Basu and Bayardo, "PLANET",
2009). Examples are counted by tree, node, feature and value, and cumulative sums give every
candidate split. Only the best split for each node is collected. Bootstrap weights and feature
subsets are derived from hashes, so the same examples produce the same forest on any cluster.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable

_ROOT = 1
# CDF of Poisson(1), which models how many times a row appears in a bootstrap sample.
_POISSON_CDF = list(
    itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(6))
)


@dataclass(frozen=True)
class Tree:
    """A decision tree. Node ``n`` routes to ``2n`` if ``feature <= threshold``, else ``2n + 1``."""

    splits: dict[int, tuple[str, float]]
    rates: dict[int, float]

    def sql(self, leaf_values: dict[int, float], node: int = _ROOT) -> str:
        """Build a SQL expression for the value of the leaf that a row reaches."""
        if node not in self.splits:
            return f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        left_sql = self.sql(leaf_values, 2 * node)
        right_sql = self.sql(leaf_values, 2 * node + 1)
        return f"IF(`{feature}` <= {threshold!r}D, {left_sql}, {right_sql})"


@dataclass(frozen=True)
class Forest:
    """An ensemble of trees whose ``rates`` hold the fraction of positive examples in each node."""

    trees: list[Tree]

    def probability(self) -> Column:
        """Return the mean prediction across trees. Requires the feature columns used in training."""
        return sum(F.expr(tree.sql(tree.rates)) for tree in self.trees) / len(
            self.trees
        )


def fit_forest(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    n_trees: int = 24,
    max_depth: int = 6,
    seed: int = 0,
) -> Forest:
    """Fit a forest on numeric ``feature_cols`` and a boolean ``label_col`` using Gini impurity.

    Features should have low cardinality, since every distinct value is a candidate threshold. Null
    features are treated as greater than any threshold, and rows with a null label are skipped. A
    tree with no examples predicts 0.5.
    """
    uniform = F.pmod(
        F.xxhash64(F.lit(seed), "tree", *examples.columns), F.lit(1 << 30)
    ) / (1 << 30)
    bootstrap = MaterializedTable(
        examples.filter(F.col(label_col).isNotNull())
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
        .withColumn(
            "n", sum((uniform >= cutoff).cast("int") for cutoff in _POISSON_CDF)
        )
        .filter("n > 0")
        .select(
            "tree",
            *feature_cols,
            "n",
            (F.col("n") * F.col(label_col).cast("int")).alias("n_true"),
        )
    )
    root_rates = dict(
        bootstrap.rows.groupBy("tree").agg(F.sum("n_true") / F.sum("n")).collect()
    )
    trees = [
        Tree({}, {_ROOT: root_rates.get(tree_id, 0.5)}) for tree_id in range(n_trees)
    ]
    for depth in range(max_depth):
        when_clauses = (
            f"WHEN {tree_id} THEN {tree.sql({node: node for node in tree.rates})}"
            for tree_id, tree in enumerate(trees)
        )
        node_rows = bootstrap.rows.withColumn(
            "node", F.expr(f"int(CASE tree {' '.join(when_clauses)} END)")
        )
        splits = _find_best_splits(
            node_rows.filter(F.col("node") >= 2**depth), feature_cols, seed
        ).collect()
        for split in splits:
            tree = trees[split.tree]
            tree.splits[split.node] = (feature_cols[split.feature], split.limit)
            tree.rates.update(
                {2 * split.node: split.low, 2 * split.node + 1: split.high}
            )
        if not splits:
            break
    bootstrap.discard()
    return Forest(trees)


def _find_best_splits(
    node_rows: DataFrame, feature_cols: Sequence[str], seed: int
) -> DataFrame:
    """Return the best split for each impure node from a random subset of its splittable features."""
    values = F.array(*(F.col(name).cast("double") for name in feature_cols))
    feature_window = Window.partitionBy("tree", "node", "feature")
    running_window = feature_window.orderBy(F.asc_nulls_last("limit"))
    n_left = F.sum("n").over(running_window)
    n_true_left = F.sum("n_true").over(running_window)
    n_right = F.sum("n").over(feature_window) - n_left
    right_rate = F.try_divide(
        F.sum("n_true").over(feature_window) - n_true_left, n_right
    )
    # Within a node, this is proportional to the decrease in Gini impurity.
    gain = F.col("n_pairs") * F.pow(F.col("low") - F.col("high"), 2)
    feature_hash = F.xxhash64(F.lit(seed), "tree", "node", "feature")
    feature_rank = F.dense_rank().over(
        Window.partitionBy("tree", "node").orderBy(feature_hash)
    )
    return (
        node_rows.select(
            "tree",
            "node",
            "n",
            "n_true",
            F.posexplode(values).alias("feature", "limit"),
        )
        .groupBy("tree", "node", "feature", "limit")
        .agg(F.sum("n").alias("n"), F.sum("n_true").alias("n_true"))
        .repartition("tree", "node")
        .withColumns(
            {
                "low": n_true_left / n_left,
                "high": right_rate,
                "n_pairs": n_left * n_right,
            }
        )
        .withColumn("gain", gain)
        .filter("gain > 0")
        .withColumn("turn", feature_rank)
        .filter(F.col("turn") <= math.ceil(math.sqrt(len(feature_cols))))
        .groupBy("tree", "node")
        .agg(F.max(F.struct("gain", "feature", "limit", "low", "high")).alias("best"))
        .select("tree", "node", "best.*")
    )
