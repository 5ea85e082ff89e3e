"""Containment search matches a brute-force comparison of all benchmark items and documents."""

import pytest

from kithwork.llm import corpus, queries, sql
from kithwork.llm.decontamination import contained_items, drop_contaminated
from tests.llm.support import (
    TextGenerator,
    assert_matches_sql,
    documents,
    shingles,
    table,
    with_conflicting_columns,
)
from tests.support import rows


def make_benchmark_items(spark, records):
    return with_conflicting_columns(
        table(spark, records, "item_id long, text string"), "doc_id"
    )


def test_matches_sql(spark, sample_data):
    result = queries.benchmark_leaks(spark, sample_data)
    assert_matches_sql(result, sample_data, sql.BENCHMARK_LEAKS)


@pytest.mark.parametrize("percent", [50, 80])
def test_finds_partial_and_edited_items_without_broadcast(
    spark, no_broadcast, monkeypatch, percent
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_VALUES", -1)
    generator = TextGenerator(11)
    prefix = generator.prose(7)
    items = [
        f"{prefix} {generator.prose(n)}" for n in (1, 2, 7, 13, 14, 30, 61, 62, 300)
    ]
    texts = [f"{generator.prose(40_000)} {items[2]}", *[prefix] * 300]
    for item in items * 20:
        words = generator.edited(item, generator.randint(0, 2)).split()
        excerpt = words[: generator.randint(len(words) // 2, len(words))]
        texts.append(
            " ".join([*generator.words(20), *excerpt, *generator.words(5), *excerpt])
        )
    benchmark_shingles = [shingles(item.split()) for item in items]
    expected = [
        (
            doc_id,
            item_id,
            len(doc_set & item_set),
            len(item_set),
            len(doc_set & item_set) / len(item_set),
        )
        for doc_id, doc_set in enumerate(shingles(text.split()) for text in texts)
        for item_id, item_set in enumerate(benchmark_shingles)
        if 100 * len(doc_set & item_set) >= percent * len(item_set)
    ]
    docs = documents(spark, texts)
    benchmark = make_benchmark_items(spark, enumerate(items))
    assert rows(contained_items(docs, benchmark, min_percent=percent)) == expected


def test_handles_null_empty_and_duplicate_rows(spark):
    question = "How many moons does the third planet have?"
    items = make_benchmark_items(
        spark, [(None, question), (None, question), (1, None), (2, "?!"), (3, "Yes")]
    )
    leak = "quiz: HOW MANY moons\ndoes the (third) planet have"
    edge_cases = [
        None,
        "",
        "yes!",
        "yes or no",
        leak,
        (4, leak),
        (None, leak),
        (5, "?!"),
        (5, "?!"),
    ]
    docs = documents(spark, edge_cases)
    assert rows(contained_items(docs, items)) == [(2, 3, 1, 1, 1), (4, None, 4, 4, 1)]
    clean_docs = drop_contaminated(docs, items)
    assert (clean_docs.dtypes, rows(clean_docs.select("doc_id"))) == (
        docs.dtypes,
        [(0,), (1,), (3,), (5,)],
    )


def test_empty_tables(spark):
    assert (
        rows(
            contained_items(
                documents(spark, []), make_benchmark_items(spark, [(1, "a")])
            )
        )
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, ["a"]), make_benchmark_items(spark, [])
        ).count()
        == 1
    )
