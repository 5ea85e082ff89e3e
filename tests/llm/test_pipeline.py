"""Tests that each pipeline stage removes exactly the synthetic records intended for it."""

import pytest

import corpus_pipeline
from kithwork.files.scratch import materialize
from kithwork.llm.corpus import read
from tests.llm.support import TextGenerator, table, with_conflicting_columns
from tests.support import rows, list_scratch_folders

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "this footer stands under several of the made-up documents"


def write_corpus(spark, folder, docs, labels, items):
    table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    generator = TextGenerator(15)
    # "Soggy" is the synthetic toxic term in this corpus.
    texts = {i: generator.prose(80) + " soggy" * (i % 5 == 0) for i in range(200)}
    benchmark_text = generator.prose(20)
    texts |= {
        201: texts[1],
        202: f"{generator.prose(30)}\n{FOOTER}",
        203: f"own words\n{FOOTER}",
        204: generator.edited(texts[2], 1),
        206: f"{generator.prose(30_000)} {benchmark_text}",
        207: None,
        208: "",
    }
    docs = [
        (i, text, None, i % 3 and f"s{i % 7}" or None, -1) for i, text in texts.items()
    ]
    docs += [docs[3], (None, "without an id", None, None, None)]
    labels = [(i, int(i % 5 == 0)) for i in range(150)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), docs, labels, [(1, benchmark_text)]
    )


def test_each_stage_removes_expected_documents(spark, planted):
    docs = with_conflicting_columns(
        read(spark, planted, "documents"), "n_lines_removed", "rest"
    )
    removed = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, docs, planted))
        assert filtered.dtypes == docs.dtypes
        removed[name] = [
            doc_id
            for doc_id, in rows(
                docs.select("doc_id").subtract(filtered.select("doc_id"))
            )
        ]
        docs = filtered
    assert removed == {
        "toxicity": list(range(0, 200, 5)),
        "line_dedup": [None, 201],
        "near_duplicates": [204],
        "decontamination": [206],
    }
    changed = docs.where("n_chars <> -1").select("doc_id", "text", "n_chars")
    assert rows(changed) == [(203, "own words", 9)]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, planted)
    assert rows(packed.where("first_token = 0").select("doc_id")) == rows(
        docs.select("doc_id")
    )


def test_export_contains_all_retained_tokens(spark, planted, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    corpus_pipeline.export(spark, planted, f"{tmp_path}/out")
    docs, placements, sequences = (
        spark.read.parquet(f"{tmp_path}/out/{name}").toPandas()
        for name in ("documents", "placements", "sequences")
    )
    assert (
        set(docs.doc_id)
        == set(sequences.doc_ids.explode())
        == {*range(209)} - {200, 205, 206}
    )
    assert sequences.tokens.map(len).sum() == placements.n_tokens.sum()


def test_run_on_empty_tables_cleans_up_intermediate_output(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, [], [], [])
    scratch_before = list_scratch_folders(spark)
    result = corpus_pipeline.run(spark, folder)
    assert (result.columns[0], rows(result)) == ("doc_id", [])
    assert len(list_scratch_folders(spark) - scratch_before) == 1
