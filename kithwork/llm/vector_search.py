"""Exact top-k inner product search, using branch and bound over columnar blocks.

Queries and vectors are hash-partitioned into blocks, and each pair of blocks is one unit of work.
Within a block, vectors are stored by dimension. A query's scores are accumulated a few dimensions
at a time, and a vector is pruned once the norm of its remaining dimensions is too small to reach
the k-th best score (de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN search on vertically
decomposed data", 2002).

Pruning also applies across blocks. Of B vector blocks, sqrt(B) are searched first, and a query's
k-th score in those becomes its threshold for the rest. Each query then emits about
2 * sqrt(B) * k candidates instead of B * k.

Edge cases: Rows with a null id, or a null or non-finite value, are dropped, and an empty vector
scores 0. Rows are deduplicated, and ties go to the smaller id. If either table is empty, so is the
result. Other columns are ignored, regardless of their names.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kithwork.files.scratch import materialize, tidy
from kithwork.llm.corpus import deduplicate_by_key
from kithwork.plans.ranking import top_k_per_group
from kithwork.session import get_shuffle_partitions

_N_STEPS = 8
# Widen bounds by this fraction of the maximum possible score, so rounding never causes pruning.
_TOLERANCE = 1e-9


@tidy
def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    exclude_self: bool = True,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller
    ``vec_id``, and ``exclude_self`` prevents a query from matching its own id. Rows with a null id,
    a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Shorter vectors are zero-padded. Scores are exact 64-bit integers
    if both tables hold integers, otherwise doubles. A block holds about ``block_values``
    components.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, vectors = _clean_vectors(queries, dtype), _clean_vectors(vectors, dtype)
    n_vector_blocks = _n_blocks(vectors, block_values)
    n_query_blocks = _n_blocks(queries, block_values)
    n_seed_blocks = math.isqrt(n_vector_blocks)
    vectors = vectors.withColumn("vector_block", _block_no(n_vector_blocks))

    def select_top_k(matches: DataFrame) -> DataFrame:
        matches = matches.filter("query_id <> vec_id") if exclude_self else matches
        top_k = top_k_per_group(matches, "query_id", [F.desc("score"), "vec_id"], k)
        return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")

    seed_queries = queries.withColumn("bar", F.lit(None).cast(dtype))
    seed_top_k = select_top_k(
        _search_blocks(
            seed_queries,
            vectors,
            n_query_blocks,
            range(n_seed_blocks),
            k + exclude_self,
        )
    )
    remaining_blocks = range(n_seed_blocks, n_vector_blocks)
    if not remaining_blocks:
        return seed_top_k
    seed_top_k = materialize(seed_top_k)
    thresholds = seed_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS bar"
    )
    bounded_queries = queries.join(thresholds, "vec_id", "left")
    candidates = _search_blocks(
        bounded_queries, vectors, n_query_blocks, remaining_blocks, k + exclude_self
    )
    return select_top_k(seed_top_k.drop("rank").union(candidates))


class ColumnBlock:
    """Vectors stored by dimension in descending norm order, with the remaining norms per step."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors.T[self._order], float)
        self._cuts = np.unique(
            np.linspace(0, len(self._order), _N_STEPS + 1).astype(int)
        )
        self._remaining = _remaining_norms(self._columns)[self._cuts]

    def best(
        self, query: np.ndarray, k: int, threshold: float = -math.inf
    ) -> tuple[np.ndarray, ...]:
        """Return the ranked ids and scores of the top ``k`` vectors that reach ``threshold``."""
        candidates = self.survivors(query, k, threshold)
        # Use the original dtype and dimension order, so that equal vectors tie across blocks.
        ids = self._ids[candidates]
        scores = (self._vectors[candidates] * query).sum(axis=1)
        top_k = np.lexsort((ids, -scores))[:k]
        top_k = top_k[~(scores[top_k] < threshold)]
        return ids[top_k], scores[top_k]

    def survivors(
        self, query: np.ndarray, k: int, threshold: float = -math.inf
    ) -> np.ndarray:
        """Return the indices of vectors that may reach ``threshold`` and rank in the top ``k``."""
        indices = np.arange(len(self._ids))
        if len(indices) <= k:
            return indices
        query = query[self._order].astype(float)
        query_norms = _remaining_norms(query)[self._cuts]
        slack = _TOLERANCE * query_norms[0] * self._remaining[0].max()
        active = slice(None)
        partial_scores = np.zeros(len(indices))
        threshold = threshold - slack
        for step in range(1, len(self._cuts)):
            dims = slice(self._cuts[step - 1], self._cuts[step])
            partial_scores += query[dims] @ self._columns[dims, active]
            # The minimum full score of any k vectors is a lower bound on the k-th best score.
            top_k = indices[np.argpartition(partial_scores, -k)[-k:]]
            threshold = max(threshold, (query @ self._columns[:, top_k]).min() - slack)
            is_candidate = ~(
                partial_scores + query_norms[step] * self._remaining[step, active]
                < threshold
            )
            n_candidates = np.count_nonzero(is_candidate)
            if n_candidates <= k:
                return indices[is_candidate]
            # Compaction adds a gather to every later step, so wait until most vectors are pruned.
            if n_candidates <= len(self._ids) // 4:
                active = indices = indices[is_candidate]
                partial_scores = partial_scores[is_candidate]
        return indices


def _search_blocks(
    queries: DataFrame,
    vectors: DataFrame,
    n_query_blocks: int,
    vector_blocks: range,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` per vector block, applying its ``bar`` threshold if set."""
    spark = vectors.sparkSession
    dtype = queries.schema["bar"].dataType.typeName()
    parallelism = spark.sparkContext.defaultParallelism
    query_blocks = range(
        max(n_query_blocks, math.ceil(parallelism / len(vector_blocks)))
    )
    n_partitions = min(
        get_shuffle_partitions(spark), 4 * len(query_blocks) * len(vector_blocks)
    )
    block_keys = ["query_block", "vector_block"]

    def search(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        n_dims = max(_n_dims(query_rows), _n_dims(vector_rows))
        block = ColumnBlock(
            vector_rows["vec_id"].to_numpy(), _to_matrix(vector_rows, n_dims)
        )
        query_ids = query_rows["vec_id"].to_numpy()
        thresholds = query_rows["bar"].to_pylist()
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, dtype))]
        for query_id, query, threshold in zip(
            query_ids, _to_matrix(query_rows, n_dims), thresholds
        ):
            ids, scores = block.best(
                query, k, -math.inf if threshold is None else threshold
            )
            matches.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(chunks) for chunks in zip(*matches)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    def replicate_and_group(
        df: DataFrame, block_col: str, blocks: range
    ) -> GroupedData:
        replicated = df.withColumn(
            block_col, F.explode(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1])))
        )
        return replicated.repartition(n_partitions, *block_keys).groupBy(*block_keys)

    bucketed_queries = queries.withColumn("query_block", _block_no(len(query_blocks)))
    selected_vectors = vectors.filter(
        F.col("vector_block").between(vector_blocks[0], vector_blocks[-1])
    )
    left = replicate_and_group(bucketed_queries, "vector_block", vector_blocks)
    right = replicate_and_group(selected_vectors, "query_block", query_blocks)
    return left.cogroup(right).applyInArrow(
        search, f"query_id long, vec_id long, score {dtype}"
    )


def _block_no(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _remaining_norms(by_dimension: np.ndarray) -> np.ndarray:
    """Return an array whose entry ``d`` is the L2 norm over dimensions ``d`` onward."""
    squares = np.concatenate(
        [np.square(by_dimension), np.zeros((1, *by_dimension.shape[1:]))]
    )
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


def _clean_vectors(df: DataFrame, dtype: str) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component.cast("double")) < math.inf, F.lit(False))

    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{dtype}>")
    )
    return deduplicate_by_key(
        typed.filter(F.forall("embedding", is_finite)), "vec_id", "embedding"
    )


def _n_blocks(df: DataFrame, block_values: int) -> int:
    n_rows, n_dims = df.select(F.count("*"), F.max(F.size("embedding"))).first()
    return max(1, math.ceil(n_rows * (n_dims or 1) / block_values))


def _n_dims(table: pa.Table) -> int:
    return int(
        table["embedding"].combine_chunks().value_lengths().to_numpy().max(initial=0)
    )


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    has_value = np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]
    components = vectors.flatten().to_numpy()
    matrix = np.zeros(has_value.shape, components.dtype)
    matrix[has_value] = components
    return matrix
