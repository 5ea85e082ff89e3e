"""Tests for language identification on unseen text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from kithwork.llm import queries
from kithwork.llm.corpus import read
from kithwork.llm.language import NgramHasher, fit_language_model
from tests.llm.support import TextGenerator, documents, table
from tests.support import rows

ALPHABETS = {"greek": "αβγδεζηθ", "north": "aeklmnst", "south": "aioklmpr"}


def generate_examples(generator, n_per_language):
    alphabets = [*ALPHABETS.items()] * n_per_language
    return [(generator.prose(30, letters=letters), lang) for lang, letters in alphabets]


def make_labelled_examples(spark, examples):
    return table(spark, examples, "text string, lang string")


def test_held_out_accuracy(spark, sample_data):
    result = queries.document_languages(spark, sample_data)
    labels = read(spark, sample_data, "documents").select("doc_id", "lang")
    actual = rows(result.join(labels, "doc_id"))
    assert len(actual) == 1000
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in actual
    )
    assert all(0 <= score <= 1 for *_, score, _ in actual)
    assert (
        np.mean([pred == lang for _, held_out, pred, _, lang in actual if held_out])
        > 0.97
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    generator = TextGenerator(5)
    examples = generate_examples(generator, 8)
    unseen = [text for text, _ in generate_examples(generator, 2)]
    model = fit_language_model(make_labelled_examples(spark, examples), ridge=0.5)

    presence = NgramHasher().presence(pa.array([text for text, _ in examples] + unseen))
    features = presence / np.sqrt(presence.sum(axis=1, keepdims=True))
    kernel = features @ features[:24].T
    targets = np.equal.outer([lang for _, lang in examples], list(ALPHABETS))
    outputs = kernel[24:] @ np.linalg.solve(kernel[:24] + 0.5 * np.eye(24), targets)
    scores = rows(model.label(documents(spark, unseen)).select("doc_id", "score"))
    assert [score for _, score in scores] == pytest.approx(
        outputs.max(axis=1), abs=1e-3
    )


def test_edge_case_rows(spark):
    generator = TextGenerator(6)
    examples = 2 * generate_examples(generator, 20) + [
        (None, "none"),
        ("123", "digits"),
        ("abc", None),
    ]
    model = fit_language_model(
        make_labelled_examples(spark, examples), n_landmarks=12, max_per_language=15
    )
    assert model.languages == tuple(ALPHABETS)

    greek = generator.prose(40, letters=ALPHABETS["greek"])
    texts = [
        None,
        "",
        "12 + 3!",
        greek.upper(),
        "1 " * 400_000 + greek,
        (None, greek),
        (3, greek),
    ]
    docs = documents(spark, texts).withColumnRenamed("best", "score")
    actual = rows(model.label(docs).select("doc_id", "lang_pred", "score"))
    assert [row[1] for row in actual] == [
        "greek",
        "und",
        "und",
        "und",
        "greek",
        "greek",
        "greek",
    ]
    assert [row[2] for row in actual[1:4]] == [0, 0, 0]
    assert actual[4][2] == pytest.approx(actual[5][2], abs=1e-5)
    assert model.label(documents(spark, [])).collect() == []


def test_predicts_undetermined_without_training_examples(spark):
    model = fit_language_model(make_labelled_examples(spark, []))
    assert rows(
        model.label(documents(spark, ["abc"])).select("lang_pred", "score")
    ) == [("und", 0)]


def test_rejects_fewer_landmarks_than_languages(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_language_model(
            make_labelled_examples(spark, generate_examples(TextGenerator(7), 1)),
            n_landmarks=2,
        )
