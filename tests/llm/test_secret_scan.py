"""Tests that the random forest distinguishes secrets from false positives in unseen data.

All credentials here are fake values from a seeded generator and grant no access.
"""

import string

import pytest

from kithwork.llm.forest import fit_forest
from kithwork.llm.secret_scan import (
    extract_candidates,
    find_common_words,
    fit_secret_model,
    redact,
    scan_for_secrets,
)
from tests.llm.support import TextGenerator, table, with_conflicting_columns
from tests.support import rows

WORDS = "window button render layout border shadow cursor margin footer header".split()
FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


def make_files(spark, records):
    return with_conflicting_columns(
        table(spark, records, "doc_id long, text string, source string"), "path"
    )


def token(generator, alphabet=string.ascii_letters + string.digits):
    return "".join(generator.choices(alphabet, k=generator.randint(20, 44)))


def generate_file(generator):
    """Return (text, path, is_secret) for a file containing one candidate secret."""
    hex_token = token(generator, "0123456789abcdef")
    name = "_".join(generator.choices(WORDS, k=4))
    line, path, is_secret = generator.choice(
        [
            (f'api_key = "{token(generator)}"', "app/main.py", True),
            (f"token: {hex_token}", "app/main.py", True),
            (f"password={token(generator)[:9]}!", None, True),
            (f'api_key = "{token(generator)}"', "tests/main.py", False),
            (f'api_key = "{name}"', "app/main.py", False),
            (f"commit {hex_token}", "app/main.py", False),
            (name, None, False),
        ]
    )
    return (
        f"{' '.join(generator.choices(WORDS, k=9))} {line} {generator.choice(WORDS)}",
        path,
        is_secret,
    )


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(12)
    records = [(doc_id, *generate_file(generator)) for doc_id in range(700)]
    docs = make_files(spark, records)
    labels = table(
        spark, [(row[0], row[3]) for row in records], "doc_id long, is_secret boolean"
    )
    edge_cases = table(
        spark,
        [(None, None, None, None, False), ("x", "", "", "", None)],
        FINDINGS_SCHEMA,
    )
    findings = (
        extract_candidates(docs)
        .join(labels, "doc_id")
        .unionByName(edge_cases, allowMissingColumns=True)
    )
    assert find_common_words(docs, 10) == set(WORDS)
    return fit_secret_model(findings, WORDS)


def test_held_out_accuracy(spark, model):
    generator = TextGenerator(13)
    records = [(doc_id, *generate_file(generator)) for doc_id in range(400)]
    predictions = rows(
        scan_for_secrets(make_files(spark, records), model).select(
            "doc_id", "is_secret"
        )
    )
    assert [doc_id for doc_id, _ in predictions] == list(range(400))
    assert (
        sum(is_secret == records[doc_id][3] for doc_id, is_secret in predictions) >= 392
    )


def test_redacts_edge_case_rows_at_correct_offsets(spark, model):
    generator = TextGenerator(14)
    secret = token(generator)
    checksum = token(generator, "0123456789abcdef")
    long_text = " ".join(WORDS * 9000)
    template = (
        f"é😀 commit {checksum}\n{long_text}\n"
        + "SERVICE_ACCOUNT_API_KEY={0} token: {0}"
    )
    edge_cases = [(1, None, None), (2, "", ""), (None, f"token: {secret}", "")]
    docs = make_files(spark, edge_cases + [(3, template.format(secret), None)] * 2)
    predictions = scan_for_secrets(docs, model)
    text = template.format(secret)
    actual = [
        (text[start : start + size], is_secret)
        for _, start, size, _, is_secret in rows(predictions)
    ]
    assert actual == [
        (checksum, False),
        ("SERVICE_ACCOUNT_API_KEY", False),
        *[(secret, True)] * 2,
    ]

    redacted = redact(docs, predictions)
    assert redacted.dtypes == docs.dtypes
    assert rows(redacted.select("text")) == [
        (None,),
        ("",),
        (template.format("[SECRET]"),),
    ]
    assert rows(scan_for_secrets(make_files(spark, []), model)) == []


def test_untrained_model_flags_every_candidate(spark):
    untrained = fit_secret_model(table(spark, [], FINDINGS_SCHEMA), [])
    predictions = scan_for_secrets(make_files(spark, [(1, "x" * 16, None)]), untrained)
    assert rows(predictions) == [(1, 0, 16, 0.5, True)]


def test_forest_learns_rule_regardless_of_partitioning(spark):
    examples = spark.range(600).selectExpr(
        "id", "id % 7 AS a", "nullif(id % 5, 0) AS b"
    )
    examples = examples.selectExpr("*", "a > 3 AND b IS NULL AS truth")
    forest = fit_forest(examples, ["a", "b"], "truth", n_trees=3)
    assert forest == fit_forest(examples.repartition(3), ["a", "b"], "truth", n_trees=3)
    assert set(rows(examples.select("truth", forest.probability()))) == {
        (False, 0),
        (True, 1),
    }
