"""Tests that prompt and completion reconstruct each conversation and loss masks cover responses.

The chat turns are synthetic.
"""

import random
from os.path import commonprefix

import pytest

from kithwork.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import table, with_conflicting_columns
from tests.support import rows


def make_turns(spark, records):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(
        table(spark, records, schema), "side", "part_no", "chosen"
    )


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_row", [512, 3])
def test_round_trip(spark, turns_per_row):
    rng = random.Random(5)

    def generate_turns():
        options = [
            ("user", "why?"),
            ("assistant", "so 😀"),
            ("assistant", ""),
            ("user", "so 😀"),
        ]
        return rng.choices(options, k=rng.randint(0, 6))

    def make_side_table(pairs, side):
        indexed = (
            (conv_id, enumerate(pair[side])) for conv_id, pair in enumerate(pairs)
        )
        return make_turns(
            spark,
            [(conv_id, i, *turn) for conv_id, turns in indexed for i, turn in turns],
        )

    prefixes = [generate_turns() for _ in range(200)]
    pairs = [
        (prefix + generate_turns(), prefix + generate_turns()) for prefix in prefixes
    ]
    tables = make_side_table(pairs, 0), make_side_table(pairs, 1)
    actual = sorted(format_preferences(*tables, turns_per_row=turns_per_row).collect())
    for conv_id, pair in enumerate(pairs):
        parts, prompt_turns = [
            row for row in actual if row.conv_id == conv_id
        ], commonprefix(pair)
        assert sum(row.n_prompt_turns for row in parts) == len(prompt_turns)
        assert "".join(row.prompt for row in parts) == render_turns(prompt_turns)
        for side, turns in zip(("chosen", "rejected"), pair):
            completion = turns[len(prompt_turns) :]
            assert "".join(row[side] for row in parts) == render_turns(completion)
            targets = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            assert targets == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


def test_edge_case_rows_and_statuses(spark):
    long_text = "z" * 1_000_000
    shared = [
        (1, None, None, None),
        (1, 5, "u", "b"),
        (1, 5, "u", "a"),
        (2, 0, "u", "same"),
    ]
    chosen = [(1, 9, "bot", long_text), (3, 0, "bot", "alone"), (4, 0, "bot", "]")]
    rejected = [(1, 7, "bot", None), (4, 0, "bot", "no"), (None, 0, "", "")]
    template = ChatTemplate("[", ":", "]", "", trained_role="bot")
    result = format_preferences(
        make_turns(spark, 2 * (shared + chosen)),
        make_turns(spark, rejected + shared),
        template,
    )
    assert rows(result.select("conv_id", "prompt", "chosen", "rejected", "status")) == [
        (1, "[unknown:][u:a][u:b]", f"[bot:{long_text}]", "[bot:]", "ok"),
        (2, "[u:same]", "", "", "identical"),
        (3, "", "[bot:alone]", "", "no_answer"),
        (4, "", "[bot:]]", "[bot:no]", "forged_marker"),
    ]


def test_empty_tables(spark):
    assert rows(format_preferences(make_turns(spark, []), make_turns(spark, []))) == []
