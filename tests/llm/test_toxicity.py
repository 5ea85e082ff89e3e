"""Tests for supervised toxicity classification, including pairwise term interactions."""

import zlib
from itertools import combinations

import numpy as np
import pytest

from kithwork.llm import queries
from kithwork.llm.corpus import read
from kithwork.llm.factorization import (
    FactorizationMachine,
    Regularization,
    TrainingConfig,
    fit_factorization_machine,
)
from kithwork.llm.toxicity import fit_toxicity_model
from tests.llm.support import TextGenerator, documents, table
from tests.support import rows

# Synthetic terms: each is toxic only when paired with the group at the same index.
SLIGHTS = ["soggy", "rusty", "dusty"]
GROUPS = ["elves", "robots", "ghosts"]


def make_labels(spark, records):
    return table(spark, records, "doc_id long, toxic int")


def test_held_out_quality(spark, sample_data):
    result = queries.toxicity_scores(spark, sample_data)
    labels = read(spark, sample_data, "labels").select("doc_id", "toxic")
    scored = result.join(labels, "doc_id", "left").toPandas()
    assert len(scored) == 1000
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = scored[scored.held_out].dropna()
    toxic, non_toxic = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    assert np.greater.outer(toxic, non_toxic).mean() > 0.9
    assert (held_out.predicted == held_out.toxic).mean() > 0.92


def test_learns_interactions_when_no_single_term_is_predictive(spark):
    generator = TextGenerator(8)
    index_pairs = [
        (generator.randrange(3), generator.randrange(3)) for _ in range(1200)
    ]
    texts = [
        f"{SLIGHTS[s]} {generator.prose(10)} {GROUPS[g].upper()}!"
        for s, g in index_pairs
    ]
    labels = [(doc_id, int(s == g)) for doc_id, (s, g) in enumerate(index_pairs)]
    docs = documents(spark, texts)
    model = fit_toxicity_model(docs, make_labels(spark, labels[:900]))
    assert rows(model.label(docs).select("doc_id", "predicted"))[900:] == labels[900:]


def test_dropout_generalizes_to_features_never_seen_in_isolation():
    rng = np.random.default_rng(0)
    labels = np.arange(1000) % 10 == 0
    active_mask = rng.permuted(np.tile(np.arange(10) < 6, (1000, 1)), axis=1)
    features = (active_mask & labels[:, None]).astype(np.float32)

    def score_single_features(dropout):
        config = TrainingConfig(restraints=(Regularization(10.0, dropout),))
        model = fit_factorization_machine(
            lambda indices: features[indices], labels, config
        )
        assert model.probability(np.zeros((1, 10))) < 0.05
        return model.probability(np.eye(10)).mean()

    assert score_single_features(0.0) < 0.3 < score_single_features(0.5)


def test_edge_case_rows(spark):
    generator = TextGenerator(9)
    texts = [generator.prose(8) + " soggy" * (i % 5 == 0) for i in range(300)]
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    labels += [(None, 1), (1, None), (0, 0), (999, 1), (301, 0)]
    training = documents(spark, [*texts, (0, texts[0]), (None, "x"), (301, None)])
    model = fit_toxicity_model(training, make_labels(spark, labels), max_examples=200)

    long_text = generator.prose(60_000)
    edge_cases = [None, "", long_text, f"{long_text} «Soggy»", (None, "soggy"), (1, "")]
    docs = documents(spark, edge_cases).withColumnRenamed("best", "score")
    predicted = rows(model.label(docs).select("doc_id", "predicted"))
    assert predicted == [(None, 1), (0, 0), (1, 0), (1, 0), (2, 0), (3, 1)]
    filtered = model.drop_toxic(docs)
    assert (filtered.dtypes, rows(filtered.select("doc_id"))) == (
        docs.dtypes,
        [(0,), (1,), (1,), (2,)],
    )
    assert model.label(documents(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_keeps_all_documents_without_toxic_examples(spark, labels):
    docs = documents(spark, ["same words", "same words", None])
    assert (
        fit_toxicity_model(docs, make_labels(spark, labels)).drop_toxic(docs).count()
        == 3
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    bias, weights, factors, x = (
        rng.normal(0, 0.5, shape) for shape in (1, 6, (6, 3), 6)
    )
    interactions = sum(
        factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(range(6), 2)
    )
    expected = 1 / (1 + np.exp(-(bias + weights @ x + interactions)))
    model = FactorizationMachine(bias, weights, factors)
    assert model.probability(x[None]) == pytest.approx(expected)
