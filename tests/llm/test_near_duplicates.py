"""Tests that the sketch-based similarity join exactly matches an all-pairs comparison."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithwork.llm import near_duplicates, queries, sql
from kithwork.llm.hashing import distinct, mix64, shingle_sets
from kithwork.llm.near_duplicates import (
    drop_duplicates,
    duplicate_groups,
    link_counts,
    similarity_join,
)
from kithwork.llm.parity_sketch import BAND_BITS, ParitySketcher
from tests.llm.support import TextGenerator, assert_matches_sql, documents, shingles
from tests.support import rows


def shingle_set(text):
    return frozenset(shingles((text or "").encode().lower().split()))


def is_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


@pytest.fixture(scope="module")
def texts():
    """Return edge cases and pairs straddling the similarity threshold and size band boundaries."""
    generator = TextGenerator(1)
    corpus = [
        None,
        "",
        " \t\n",
        None,
        "one",
        "ONE\n",
        "Äb cd",
        "äb cd",
        "a\u00a0b",
        "a b",
    ]
    corpus.append("x " * 900)
    for n_words in (8, 9, 13, 20, 36, 37, 68, 70, 132, 260, 30_000):
        words = generator.words(n_words)
        min_words = 4 + math.ceil((n_words - 4) * 4 / 5)
        corpus += [" ".join(words[:n]) for n in (min_words - 1, n_words, min_words)]
    revision = generator.prose(150)
    base = generator.prose(200)
    passage = generator.prose(100)
    for _ in range(12):
        corpus.append(revision := generator.edited(revision, 2))
    corpus += [generator.edited(base, generator.randint(1, 5)) for _ in range(120)]
    corpus += [
        f"{passage} {generator.prose(generator.randint(8, 40))}" for _ in range(60)
    ]
    generator.shuffle(corpus)
    return corpus


def brute_force_links(texts):
    first_ids = {
        shingle_set(text): doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    return sorted(
        (
            *sorted((first_ids[left], first_ids[right])),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(first_ids, 2)
        if is_similar(left, right)
    )


def test_finds_all_links_across_small_tiles(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", 8000)
    assert rows(similarity_join(documents(spark, texts)).links) == brute_force_links(
        texts
    )


def test_groups_with_many_exact_duplicates(spark, texts, no_broadcast):
    sets = [shingle_set(text) for text in texts]
    labels = [
        sets.index(doc_set) if doc_set else doc_id
        for doc_id, doc_set in enumerate(sets)
    ]
    for left, right, _ in brute_force_links(texts):
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    expected = [(len(doc_set), label) for doc_set, label in zip(sets, labels)]
    expected += [expected[texts.index("a b")]] * 5000
    result = duplicate_groups(documents(spark, texts + ["A  b"] * 5000))
    assert rows(result) == [(doc_id, *row) for doc_id, row in enumerate(expected)]


def test_spanning_join_covers_large_group_with_few_links(spark):
    generator = TextGenerator(2)
    base = generator.prose(300)
    docs = documents(spark, [generator.edited(base, 1) for _ in range(3000)])
    links = rows(similarity_join(docs, spanning=True).links)
    assert len({doc_id for link in links for doc_id in link[:2]}) == 3000
    assert len(links) < 10 * 3000


def test_link_counts_include_exact_duplicates_of_matches(spark):
    words = TextGenerator(3).words(124)
    short, middle, long = (" ".join(words[:n]) for n in (89, 104, 124))
    texts = [short, middle, long, middle.upper(), long, long, None, "", "", "alone"]
    sets = [shingle_set(text) for text in texts]
    n_links = [
        sum(is_similar(left, right) for right in sets) - bool(left) for left in sets
    ]
    assert n_links == [2, 5, 4, 5, 4, 4, 0, 0, 0, 0]
    expected = zip(range(10), map(len, sets), [0] * 6 + [6, 7, 8, 9], n_links)
    assert rows(link_counts(documents(spark, texts))) == list(expected)


def test_duplicate_rows_null_ids_and_extra_columns(spark):
    edge_cases = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (None, "b"),
        (3, None),
        (3, "c"),
        (4, ""),
    ]
    docs = documents(spark, edge_cases)
    deduplicated = drop_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert rows(deduplicated.select("doc_id", "text")) == [(1, "a"), (3, "c"), (4, "")]


def test_empty_table(spark):
    assert rows(duplicate_groups(documents(spark, []))) == []
    assert rows(link_counts(documents(spark, []))) == []


def test_matches_sql(spark, sample_data):
    result = queries.duplicate_groups(spark, sample_data)
    assert_matches_sql(result, sample_data, sql.DUPLICATE_GROUPS)


@given(
    st.lists(
        st.none() | st.text("aA \n\x0b\x1c\0é", max_size=60), min_size=2, max_size=5
    )
)
@settings(deadline=None)
def test_hashing_preserves_shingle_overlap(texts):
    hashed = shingle_sets(pa.array(texts, pa.string()), 5)
    unhashed = [*map(shingle_set, texts)]
    assert [*map(len, hashed)] == [*map(len, unhashed)]
    assert len(np.intersect1d(*hashed[:2])) == len(unhashed[0] & unhashed[1])


@given(st.integers(1, 600), st.data(), st.booleans())
@settings(deadline=None)
def test_similar_sets_share_blocking_key_and_satisfy_bounds(
    n_shared, data, is_contiguous
):
    n_different = data.draw(st.integers(0, n_shared // 4))
    n_left = data.draw(st.integers(0, n_different))
    elements = np.arange(1, n_shared + n_different + 1, dtype=np.uint64)
    elements = elements if is_contiguous else mix64(elements)
    sets = [distinct(elements[: n_shared + n_left]), distinct(elements[n_left:])]
    sketcher = ParitySketcher(80)
    band = (max(map(len, sets)) - 1).bit_length()

    assert (
        np.bitwise_count(np.bitwise_xor(*sketcher.sketches(sets, band))).sum()
        <= n_different
    )
    keys = [
        {key for key in sketcher.block_keys(s) if key & BAND_BITS == band} for s in sets
    ]
    assert keys[0] & keys[1]
    for i, j in ((0, 1), (1, 0)):
        assert (
            len(keys[i] - keys[j] - {band}) <= sketcher.tolerances(len(sets[i]))[band]
        )
