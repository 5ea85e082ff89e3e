"""Language identification with a string kernel.

The kernel is the cosine similarity of two texts' character n-gram sets, blending all n-gram lengths
up to a maximum (Popescu and Ionescu, "The story of the characters, the DNA and the native
language", 2013). A one-vs-rest kernel ridge regression is fitted for each language. The Nystroem
method restricts the solutions to combinations of a few *landmark* texts, so each task reduces its
training texts to fixed-size partial sums.

Edge cases: Each row is labelled independently from its full text, so duplicate rows and null ids
are preserved. Text that is null, empty or has no letters is labelled ``und``. Empty input produces
no rows. Other columns pass through, except that ``lang_pred`` and ``score`` are overwritten.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable
from kithwork.llm.batches import map_texts, slice_batch
from kithwork.llm.corpus import sampling_hash_threshold
from kithwork.plans.ranking import top_k_per_group

UNDETERMINED = "und"

# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)
_TEXTS_PER_TASK = 1000
_TEXTS_PER_PRODUCT = 128


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``max_n`` into ``2**bits`` kernel features."""

    max_n: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a case-insensitive n-gram presence matrix with one row per text."""
        # Pad each text with spaces so that its trailing n-grams do not overlap the next text.
        padding = " " * max(self.max_n - 1, 1)
        padded = [padding + (text or "").lower() for text in texts.to_pylist()]
        code_points = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), np.uint32
        )
        row_offsets = np.repeat(
            np.arange(len(padded)) << self.bits, [len(text) for text in padded]
        )
        features = np.zeros(len(padded) << self.bits, np.bool_)
        hashes = np.zeros(len(row_offsets), np.uint32)
        for n in range(self.max_n):
            hashes = (
                (hashes ^ (hashes >> 15)) + code_points[n : n + len(hashes)]
            ) * _HASH_MULTIPLIER
            features[row_offsets + (hashes >> (32 - self.bits))] = True
        return features.reshape(len(padded), -1)

    def unpacked(self, packed: pa.Array) -> np.ndarray:
        """Unpack bit-packed ``presence`` rows into L2-normalized feature vectors."""
        bits = np.unpackbits(np.frombuffer(b"".join(packed.to_pylist()), np.uint8))
        features = bits.reshape(len(packed), 1 << self.bits).astype(np.float32)
        return features / np.sqrt(features.sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one column of ``weights`` per language.

    ``weights`` is the product of the landmark features and their coefficients. Kernel values are
    dot products of text and landmark features, so a single multiplication by ``weights`` replaces
    two multiplications through the kernel matrix.
    """

    spectrum: NgramHasher
    languages: tuple[str, ...]
    weights: np.ndarray

    def label(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the highest regression output clipped to [0, 1].

        Text that is null or has no letters gets ``und`` and 0, as does all text if the model has
        no languages. Ties are broken alphabetically by language.
        """

        @F.arrow_udf("lang string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            outputs = np.concatenate(
                [self._outputs(texts[chunk]) for chunk in slice_batch(texts)]
            )
            predictions = pa.array(self.languages).take(outputs.argmax(axis=1))
            scores = pa.array(outputs.max(axis=1).clip(0, 1), pa.float64())
            return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])

        prediction = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if self.languages:
            prediction = F.when(
                _has_letter(), predict(F.make_valid_utf8("text"))
            ).otherwise(prediction)
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def _outputs(self, texts: pa.Array) -> np.ndarray:
        features = self.spectrum.presence(texts).astype(np.float32)
        return features @ self.weights / np.sqrt(features.sum(axis=1, keepdims=True))


def fit_language_model(
    examples: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    n_landmarks: int = 256,
    max_per_language: int = 1000,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, skipping nulls and texts with no letters.

    At most ``max_per_language`` distinct texts are sampled by hash for each language. Landmarks are
    split evenly across languages, so there must be at least as many landmarks as languages.
    """

    def pack_features(texts: pa.Array) -> list[list[bytes]]:
        return [[row.tobytes() for row in np.packbits(hasher.presence(texts), axis=1)]]

    sampled_texts, languages = _sample_per_language(
        examples, max_per_language, n_landmarks
    )
    if not languages:
        return LanguageModel(hasher, (), np.zeros((1 << hasher.bits, 0), np.float32))
    n_tasks = math.ceil(len(languages) * max_per_language / _TEXTS_PER_TASK)
    sample = MaterializedTable(
        map_texts(
            sampled_texts.repartition(n_tasks, "draw"), pack_features, "features binary"
        )
    )
    round_robin = top_k_per_group(sample.rows, "lang", ["draw"], n_landmarks).orderBy(
        "place", "lang"
    )
    landmarks = pa.array([bytes(row.features) for row in round_robin.take(n_landmarks)])
    gram, moments = _normal_equations(sample.rows, hasher, landmarks, languages)
    sample.discard()

    basis = hasher.unpacked(landmarks)
    # Use least squares because landmarks with identical n-grams make the system singular.
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis @ basis.T), moments, rcond=1e-10
    )[0]
    return LanguageModel(hasher, languages, basis.T @ coefficients.astype(np.float32))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_per_language(
    examples: DataFrame, max_per_language: int, max_languages: int
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the texts with the lowest hashes in each language, and the sorted language names.

    Only about twice the sample size is shuffled.
    """
    hashed = examples.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang",
        F.make_valid_utf8("text").alias("text"),
        F.xxhash64("text").alias("draw"),
    )
    counts = dict(
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"{max_languages} landmarks are too few: every language needs one"
        )
    thresholds = [
        sampling_hash_threshold(max_per_language, count) for count in counts.values()
    ]
    threshold_map = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"), F.lit(thresholds)
    )
    candidates = hashed.filter(F.col("draw") <= threshold_map[F.col("lang")]).distinct()
    return top_k_per_group(candidates, "lang", ["draw"], max_per_language).drop(
        "place"
    ), tuple(sorted(counts))


def _normal_equations(
    sample: DataFrame,
    hasher: NgramHasher,
    landmarks: pa.Array,
    languages: tuple[str, ...],
) -> list[np.ndarray]:
    """Compute ``K'K`` and ``K'Y`` for the text-landmark kernel ``K`` and one-hot targets ``Y``."""
    n_landmarks = len(landmarks)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = hasher.unpacked(landmarks)
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_PRODUCT):
                chunk = batch.slice(start, _TEXTS_PER_PRODUCT)
                kernel = (hasher.unpacked(chunk["features"]) @ basis.T).astype(float)
                targets = np.equal.outer(chunk["lang"].to_pylist(), languages)
                sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch(
            [np.arange(sums.size), sums.ravel()], names=["cell", "value"]
        )

    partial_sums = sample.select("lang", "features").mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    cells = sorted(partial_sums.groupBy("cell").sum("value").collect())
    return np.hsplit(
        np.array([value for _, value in cells]).reshape(n_landmarks, -1), [n_landmarks]
    )
