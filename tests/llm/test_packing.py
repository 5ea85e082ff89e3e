"""Tests that packing assigns each token exactly once, to the best-fitting conflict-free bin."""

import random
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kithwork.llm import queries
from kithwork.llm.packing import (
    pack_best_fit,
    pack_documents,
    pack_lengths,
    build_packed_sequences,
)
from kithwork.llm.tokens import Tokenizer
from tests.llm.support import TextGenerator, table, with_conflicting_columns
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LENGTHS_SCHEMA = "doc_id long, n_tokens int, source string, cluster long"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@given(st.lists(st.tuples(st.integers(1, 10), *[st.sampled_from([0, 1, 2, 4, 8])] * 2)))
def test_best_fit_matches_brute_force(chunks):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidates = [
            (-used, bin_id)
            for bin_id, contents in enumerate([*bins, []])
            if (used := sum(chunk[0] for chunk in contents)) + size <= 10
            and not any(source & chunk[1] or cluster & chunk[2] for chunk in contents)
        ]
        neg_used, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -neg_used))
    assert list(pack_best_fit(chunks, 10)) == expected


@given(st.lists(st.none() | st.text("ab1' .\n\t\x1c\u00a0\u2028é😀s")))
@settings(deadline=None)
def test_token_count_matches_encoded_length(tokenizer, texts):
    texts = pa.array(texts, pa.string())
    assert tokenizer.count(texts) == [len(tokens) for tokens in tokenizer.encode(texts)]


def test_whitespace_splitting_matches_reference_pattern(tokenizer):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = tokenizer.ranks
    reference = tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    lengths = [stride + delta for stride in (2, 2048, 4096) for delta in (-1, 0, 1, 2)]
    texts = [
        f"a{char * n}{suffix}"
        for char in " \n\xa0"
        for n in lengths
        for suffix in ("", "b", " b")
    ]
    actual = [tokens[:-1].tolist() for tokens in tokenizer.encode(pa.array(texts))]
    assert actual == [reference.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_long_whitespace_run_round_trips(tokenizer, blank):
    text = f"start{blank * 2_000_000}end"
    (tokens,) = tokenizer.encode(pa.array([text]))
    token_bytes = {rank: token for token, rank in tokenizer.ranks.items()}
    assert b"".join(token_bytes[rank] for rank in tokens[:-1].tolist()) == text.encode()
    assert tokenizer.count(pa.array([text])) == [len(tokens)]


def test_packs_skewed_source_and_cluster_across_shards(spark):
    rng = random.Random(3)
    docs = [
        (
            i,
            rng.randint(1, 130),
            rng.choice(["hot"] * 4 + [*"abcdefg", None]),
            i % 3 and i,
        )
        for i in range(6000)
    ]
    placements = pack_lengths(
        table(spark, docs, LENGTHS_SCHEMA), capacity=100, shard_pieces=500
    )
    bins, spans = defaultdict(list), defaultdict(list)
    for doc_id, first_token, size, bin_id, offset in rows(placements):
        bins[bin_id].append((offset, size, *docs[doc_id][2:]))
        spans[doc_id] += range(first_token, first_token + size)
    assert [spans[doc_id] for doc_id, *_ in docs] == [
        list(range(n)) for _, n, *_ in docs
    ]
    for contents in bins.values():
        offsets, sizes, sources, clusters = zip(*sorted(contents))
        assert offsets == (0, *accumulate(sizes[:-1])) and sum(sizes) <= 100
        assert (
            len(set(clusters))
            == len(contents)
            == len({*sources} - {None}) + sources.count(None)
        )
    assert sum(n for _, n, *_ in docs) / (100 * len(bins)) > 0.9


def test_chunks_from_same_cluster_use_separate_bins(spark):
    lengths = table(
        spark, [(1, 5), (2, 5), (3, 0), (4, None), (5, 105)], LENGTHS_SCHEMA
    ).drop("cluster")
    placements = rows(
        pack_lengths(with_conflicting_columns(lengths, "shard"), capacity=100)
    )
    assert placements == [
        (1, 0, 5, 1, 0),
        (2, 0, 5, 2, 0),
        (5, 0, 100, 0, 0),
        (5, 100, 5, 3, 0),
    ]


def test_edge_case_documents_round_trip(spark, tokenizer):
    generator = TextGenerator(10)
    texts = [
        None,
        "",
        "<|endoftext|>",
        "copy",
        "copy",
        generator.prose(20_000),
        *generator.words(30),
    ]
    records = [
        (doc_id, text, None)
        for doc_id, text in [*enumerate(texts), (3, "copy"), (None, "x")]
    ]
    docs = with_conflicting_columns(table(spark, records, DOCUMENTS_SCHEMA), "n_tokens")
    placements = pack_documents(docs, tokenizer, capacity=64)
    sequences = {
        row.bin_id: row
        for row in build_packed_sequences(docs, placements, tokenizer).collect()
    }

    rebuilt = defaultdict(list)
    for doc_id, _, size, bin_id, offset in rows(placements):
        rebuilt[doc_id] += sequences[bin_id].tokens[offset : offset + size]
    assert list(rebuilt.values()) == [
        ids.tolist() for ids in tokenizer.encode(pa.array(texts))
    ]
    assert rebuilt[0] == rebuilt[1] == [50256] and rebuilt[2].count(50256) == 1
    assert not any({3, 4} <= set(sequence.doc_ids) for sequence in sequences.values())
    assert rows(pack_documents(docs.limit(0), tokenizer)) == []


def test_sample_corpus_packing_efficiency(spark, sample_data):
    placements = queries.packed_documents(spark, sample_data).toPandas()
    assert placements.doc_id.nunique() == 1000
    assert placements.n_tokens.sum() / (2048 * placements.bin_id.nunique()) > 0.98
