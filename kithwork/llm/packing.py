"""Best-fit packing of documents into training sequences, keeping related documents apart.

A document is split only if it is longer than a sequence (Ding et al., "Fewer truncations improve
language modeling", 2024). Pieces are packed by best-fit decreasing, considering only bins that
contain nothing from the same source or duplicate cluster.

Pieces are hash-partitioned into fixed-size shards, which are packed independently. This spreads a
source or cluster of any size across all shards, and only lengths are shuffled.

Edge cases: A null or empty text is one end-of-text token, and a long text is split into as many
pieces as needed. A null source never conflicts. Rows with a null id are dropped, and duplicate ids
resolve to the greatest text. Empty input returns no rows. Extra columns are ignored, regardless of
their names.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, tidy
from kithwork.llm.batches import map_texts
from kithwork.llm.corpus import deduplicate_by_key
from kithwork.llm.tokens import Tokenizer
from kithwork.session import get_shuffle_partitions

_PLACEMENT_SCHEMA = (
    "doc_id long, first_token int, n_tokens int, bin_id long, offset int"
)


class Bin(NamedTuple):
    """A bin, ordered by remaining capacity, with bitmasks of the sources and clusters it holds."""

    room: int
    number: int
    sources: int
    clusters: int


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each ``(size, source_bit, cluster_bit)`` piece."""
    bins: list[Bin] = []
    for size, source_bit, cluster_bit in pieces:
        for i in range(bisect_left(bins, (size,)), len(bins)):
            if not (bins[i].sources & source_bit or bins[i].clusters & cluster_bit):
                remaining, bin_number, sources, clusters = bins.pop(i)
                break
        else:
            remaining = capacity
            bin_number = len(bins)
            sources = 0
            clusters = 0
        insort(
            bins,
            Bin(
                remaining - size,
                bin_number,
                sources | source_bit,
                clusters | cluster_bit,
            ),
        )
        yield bin_number, capacity - remaining


@tidy
def pack_lengths(
    lengths: DataFrame, capacity: int = 2048, shard_pieces: int = 4096
) -> DataFrame:
    """Pack documents into bins, given their ``doc_id``, ``n_tokens``, ``source`` and ``cluster``.

    Returns one row per piece, with ``doc_id``, ``first_token``, ``n_tokens``, ``bin_id`` and its
    ``offset`` in the bin. A null source or cluster never conflicts, and a null or zero length
    produces no pieces. Ties are broken by ``doc_id`` for pieces and by creation order for bins.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    piece_starts = F.sequence(
        F.lit(0), F.col("n_tokens").cast("int") - 1, F.lit(capacity)
    )
    piece_size = F.least(
        F.col("n_tokens") - F.col("first_token"), F.lit(capacity)
    ).cast("int")
    pieces = MaterializedTable(
        lengths.filter("n_tokens > 0")
        .select(F.col("doc_id").cast("long"), "n_tokens", "source", "cluster")
        .withColumn("first_token", F.explode(piece_starts))
        .withColumn("n_tokens", piece_size),
        n=F.count("*"),
    )
    n_shards = max(1, math.ceil(pieces.measures["n"] / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        tie_breakers = [("doc_id", "ascending"), ("first_token", "ascending")]
        shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
        items = zip(
            shard["n_tokens"].to_pylist(),
            _bits(shard["source"]),
            _bits(shard["cluster"]),
        )
        bin_numbers, offsets = np.array(list(pack_best_fit(items, capacity))).T
        return (
            shard.select(["doc_id", "first_token", "n_tokens"])
            .append_column(
                "bin_id", pa.array(bin_numbers * n_shards + shard["shard"][0].as_py())
            )
            .append_column("offset", pa.array(offsets, pa.int32()))
        )

    shard_id = F.pmod(F.xxhash64("doc_id", "first_token"), F.lit(n_shards))
    return (
        pieces.rows.withColumn("shard", shard_id)
        .repartition(get_shuffle_partitions(lengths.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )


@tidy
def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    source: Column | str = "source",
    cluster: Column | str | None = None,
) -> DataFrame:
    """Count each document's tokens and pack the documents with ``pack_lengths``.

    Every text ends in an end-of-text token, so a null or empty text has exactly one token. If no
    ``cluster`` (such as a duplicate group id) is given, identical texts form the clusters. Pass a
    null literal as ``source`` to let documents from the same source share a bin.
    """
    cluster = F.xxhash64("text") if cluster is None else cluster
    texts = deduplicate_by_key(docs).select(
        "doc_id", source, cluster, F.make_valid_utf8("text")
    )
    texts = texts.toDF("doc_id", "source", "cluster", "text")
    normalized = texts.withColumns(
        {name: F.col(name).cast("string") for name in ("source", "cluster")}
    )
    lengths = map_texts(
        normalized, lambda batch: [tokenizer.count(batch)], "n_tokens int"
    )
    return pack_lengths(lengths, capacity)


def build_packed_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build each bin's ``tokens``, with the ``doc_ids`` and ``offsets`` for an attention mask."""
    texts = deduplicate_by_key(docs).select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    )
    piece = F.struct("first_token", "n_tokens", "bin_id", "offset")
    placements_by_doc = placements.groupBy("doc_id").agg(
        F.collect_list(piece).alias("plan")
    )
    with_placements = texts.join(placements_by_doc, "doc_id")
    piece_tokens = F.slice("tokens", F.col("first_token") + 1, F.col("n_tokens")).alias(
        "tokens"
    )
    return (
        map_texts(
            with_placements,
            lambda batch: [tokenizer.encode(batch)],
            "tokens array<int>",
        )
        .select("doc_id", "tokens", F.inline("plan"))
        .groupBy("bin_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "doc_id", piece_tokens))
            ).alias("pieces")
        )
        .select(
            "bin_id",
            F.flatten("pieces.tokens").alias("tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _bits(values: pa.ChunkedArray) -> Iterator[int]:
    """Encode each value as a one-hot bitmask, with 0 for null."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return (0 if code is None else 1 << code for code in codes)
