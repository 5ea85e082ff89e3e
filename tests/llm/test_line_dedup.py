"""Tests for the suffix array and line deduplication against brute-force references."""

import random

import pytest

from kithwork.llm.line_dedup import drop_repeated_runs, repeated_runs
from kithwork.llm.suffix_array import earlier_repeats, suffix_array
from tests.llm.support import TextGenerator, documents, table
from tests.support import rows

LONG_LINE = "a line that is long enough to count as a repeat by itself"


def longest_previous_matches(sequences):
    """Return the length of the longest earlier match at each position of each sequence."""
    trie, lengths = {}, {}
    for doc_id, sequence in enumerate(sequences):
        for pos in range(len(sequence)):
            node, lengths[doc_id, pos] = trie, 0
            for symbol in sequence[pos:]:
                lengths[doc_id, pos] += symbol in node
                node = node.setdefault(symbol, {})
    return lengths


def brute_force_dedup(texts, min_lines, min_chars):
    doc_lines = [text.split("\n") for text in texts]
    non_blank = [
        [(i, line.strip()) for i, line in enumerate(doc) if line.strip()]
        for doc in doc_lines
    ]
    duplicates = set()
    for (doc_id, pos), length in longest_previous_matches(
        [[line for _, line in d] for d in non_blank]
    ).items():
        run = non_blank[doc_id][pos : pos + length]
        if length >= min_lines and sum(len(line) for _, line in run) >= min_chars:
            duplicates |= {(doc_id, i) for i in range(run[0][0], run[-1][0] + 1)}
    return [
        (
            doc_id,
            "\n".join(
                line for i, line in enumerate(lines) if (doc_id, i) not in duplicates
            ),
        )
        for doc_id, lines in enumerate(doc_lines)
    ]


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(3)
    generated = [
        rng.choices(range(rng.choice([2, 3])), k=rng.randint(1, 16)) for _ in range(40)
    ]
    return [*generated, generated[5], [0] * 19, [1, 0] * 8, [7]]


def make_sequences(spark, sequences):
    records = [(doc_id, 0, symbols) for doc_id, symbols in enumerate(sequences)]
    return table(spark, records, "doc_id long, start int, symbols array<long>")


def test_ranks_sort_suffixes_lexicographically(spark, sequences):
    ranked = suffix_array(make_sequences(spark, sequences)).orderBy(
        "ranks", "doc_id", "at"
    )
    suffixes = [
        (s[pos:], doc_id, pos)
        for doc_id, s in enumerate(sequences)
        for pos in range(len(s))
    ]
    assert [(row.doc_id, row.at) for row in ranked.collect()] == [
        s[1:] for s in sorted(suffixes)
    ]


def test_finds_longest_previous_match_at_every_position(spark, sequences):
    expected = [
        (*position, length)
        for position, length in longest_previous_matches(sequences).items()
        if length
    ]
    assert rows(earlier_repeats(make_sequences(spark, sequences))) == expected


def test_dedup_matches_brute_force_on_skewed_lines(spark, no_broadcast):
    generator = TextGenerator(4)
    pool = [
        "",
        "  ",
        "}",
        " }\r",
        "end",
        *(generator.prose(n) for n in (1, 2, 3, 9, 9)),
    ]
    texts = [
        "\n".join(
            generator.choice([*pool, generator.prose(5)])
            for _ in range(generator.randint(1, 7))
        )
        for _ in range(150)
    ]
    texts += [
        f"{generator.prose(3)}\n{LONG_LINE}\n{generator.choice(pool)}"
        for _ in range(4000)
    ]
    deduplicated = drop_repeated_runs(
        documents(spark, texts), min_lines=2, min_chars=15
    )
    assert rows(deduplicated.select("doc_id", "text")) == brute_force_dedup(
        texts, 2, 15
    )


def test_short_line_is_removed_only_within_longer_run(spark):
    texts = [f"{LONG_LINE}\n}}", "new\n}\nnewer", f"own\n{LONG_LINE}\n\n}}\ntail"]
    assert rows(repeated_runs(documents(spark, texts))) == [
        (2, 1, 3, 2, len(LONG_LINE) + 1)
    ]


def test_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(50_000)))
    edge_cases = [
        (1, LONG_LINE),
        (1, LONG_LINE),
        (None, LONG_LINE),
        (2, None),
        (3, ""),
        (4, "\n\n"),
        (5, LONG_LINE),
    ]
    docs = documents(spark, [*edge_cases, (6, f"{long_text}\n{LONG_LINE}")])
    deduplicated = drop_repeated_runs(docs)
    assert deduplicated.dtypes == [*docs.dtypes, ("n_lines_removed", "int")]
    assert rows(deduplicated.select("doc_id", "text", "n_lines_removed", "lines")) == [
        (1, LONG_LINE, 0, "extra"),
        (2, None, 0, "extra"),
        (3, "", 0, "extra"),
        (4, "\n\n", 0, "extra"),
        (5, "", 1, "extra"),
        (6, long_text, 1, "extra"),
    ]


def test_empty_table(spark):
    assert drop_repeated_runs(documents(spark, [])).isEmpty()
