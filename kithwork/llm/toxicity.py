"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a small latent vector, and each pair of terms in a text contributes the
inner product of their vectors. The model can therefore learn interactions that a linear model
cannot, such as an insult and a group mention that are toxic together but not individually.

Most terms in a long text are noise that would outweigh the few informative ones, so Spark first
measures each term's association with the label. The model selects the most predictive terms and
the most frequent ones, which may matter only in interactions, and scales each by its association.

Edge cases: Each row is scored independently on its full text, so duplicate rows and null ids are
preserved. A null or empty text scores the same as a text with no known terms. Null labels are
skipped. Empty input returns no rows. Other columns pass through, except that ``score`` and
``predicted`` are overwritten.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable
from kithwork.llm.batches import map_texts, slice_batch
from kithwork.llm.corpus import bounded_sample, deduplicate_by_key
from kithwork.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from kithwork.llm.hashing import Words, distinct

THRESHOLD = 0.3

_IS_TERM_BYTE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
# Unicode spaces and general punctuation, which would otherwise be treated as letters.
_UNICODE_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_COMMON_SHARE = 8
_MIN_SCALE = 0.07
_STEM_BYTES = 6


@dataclass(frozen=True)
class Vocabulary:
    """A model's sorted term hashes and their feature scales."""

    terms: np.ndarray
    scales: np.ndarray

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean document-term matrix with one row per text."""
        hashes, offsets = _hash_terms(texts)
        present = np.zeros((len(texts), len(self.terms)), np.bool_)
        if len(self.terms):
            term_indices = np.searchsorted(self.terms[:-1], hashes)
            matches = np.flatnonzero(self.terms[term_indices] == hashes)
            present[
                np.searchsorted(offsets, matches, "right") - 1, term_indices[matches]
            ] = True
        return present


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. It takes a few hundred kilobytes regardless of training set size."""

    vocabulary: Vocabulary
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text gets the baseline."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            present = (
                self.vocabulary.presence(texts[chunk]) for chunk in slice_batch(texts)
            )
            scores = [
                self.machine.probability(rows * self.vocabulary.scales)
                for rows in present
            ]
            return pa.array(np.concatenate(scores))

        return probability(F.make_valid_utf8(text))

    def label(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0)."""
        scored = docs.withColumn("score", self.score(F.col("text")))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, without a shuffle."""
        return docs.filter(self.score(F.col("text")) < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    n_terms: int = 2048,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the documents for which ``labels`` has a ``doc_id`` and a non-null ``toxic``.

    Training uses at most ``max_examples`` documents, sampled by id hash, and takes ``n_terms`` bits
    of memory per example. An id with multiple labels is toxic if any of them is positive. With only
    one class, every text scores the smoothed base rate. With no examples, every text scores 0.09.
    """
    texts = deduplicate_by_key(
        docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    valid_labels = doc_labels.dropna().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = MaterializedTable(
        bounded_sample(valid_labels, F.xxhash64("doc_id"), max_examples),
        n_toxic=F.count_if("toxic"),
        n_clean=F.count_if(~F.col("toxic")),
    )
    examples = texts.join(F.broadcast(sample.rows), "doc_id")
    vocabulary = _build_vocabulary(examples.drop("doc_id"), n_terms, **sample.measures)

    def pack_features(batch: pa.Array) -> list[list[bytes]]:
        return [
            [row.tobytes() for row in np.packbits(vocabulary.presence(batch), axis=1)]
        ]

    rows = sorted(map_texts(examples, pack_features, "bits binary").collect())
    sample.discard()
    vocab_size = len(vocabulary.terms)
    bits = np.frombuffer(b"".join(row.bits for row in rows), np.uint8)
    bits = bits.reshape(len(rows), math.ceil(vocab_size / 8))

    def unpack_features(indices: np.ndarray) -> np.ndarray:
        return (
            np.unpackbits(bits[indices], axis=1, count=vocab_size) * vocabulary.scales
        )

    is_toxic = np.array([row.toxic for row in rows], np.bool_)
    return ToxicityModel(
        vocabulary, fit_factorization_machine(unpack_features, is_toxic, config)
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased words and their stems, with per-text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_SEPARATORS, " "
    )
    words = Words.of(normalized, _IS_TERM_BYTE)
    stems = words._replace(lengths=np.minimum(words.lengths, _STEM_BYTES))
    hashes = np.column_stack([words.hashes(), stems.hashes()])
    return hashes.ravel().view(np.int64), 2 * words.bounds


def _build_vocabulary(
    examples: DataFrame, n_terms: int, n_toxic: int, n_clean: int
) -> Vocabulary:
    def extract_distinct_terms(batch: pa.Array) -> list[list[np.ndarray]]:
        hashes, offsets = _hash_terms(batch)
        return [[distinct(terms) for terms in np.split(hashes, offsets[1:-1])]]

    counts = MaterializedTable(
        map_texts(examples, extract_distinct_terms, "terms array<long>")
        .select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.count_if("toxic").alias("n_toxic"))
        .filter("n > 1")
    )
    # Half the G-statistic: how unlikely the term's fraction of toxic texts is under the base rate.
    rate = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    n = F.col("n")
    positives = F.col("n_toxic")
    evidence = sum(
        F.when(observed > 0, observed * F.log(observed / (n * prior))).otherwise(0.0)
        for observed, prior in ((positives, rate), (n - positives, 1 - rate))
    )
    # Squared deviation of the smoothed rate from the base rate: 1 for a perfect toxicity predictor.
    scale = (((positives + 2 * rate) / (n + 2) - rate) / max(rate, 1 - rate)) ** 2
    term_stats = counts.rows.select(
        "term", "n", evidence.alias("evidence"), scale.alias("scale")
    )
    n_common = n_terms // _COMMON_SHARE
    common = term_stats.orderBy(F.desc("n"), "term").limit(n_common)
    predictive = term_stats.orderBy(F.desc("evidence"), "term").limit(
        n_terms - n_common
    )
    selected = sorted(set(common.union(predictive).collect()))
    counts.discard()
    scales = np.array([max(row.scale, _MIN_SCALE) for row in selected], np.float32)
    return Vocabulary(np.array([row.term for row in selected], np.int64), scales)
