"""Text expressions match their Python equivalents on synthetic edge-case strings."""

import re

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithwork.functions import text
from tests.awkward_network import INVALID_NUMBERS
from tests.support import make_lines, rows

PADDING = "".join(map(chr, range(33)))
EDGE_CASE_STRINGS = st.lists(
    st.text(" \t\x00\x7f\xa0\x85,,+-.019aé\U0001f3d2", max_size=7), min_size=40
)
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, expression, strings):
    return [
        value
        for _, value in rows(make_lines(spark, strings).select("line_id", expression))
    ]


def integer(string):
    digits = string.strip(PADDING)
    if re.fullmatch("[+-]?[0-9]+", digits) and -(2**63) <= int(digits) < 2**63:
        return int(digits)
    return None


@few_examples
@given(EDGE_CASE_STRINGS)
def test_trim_whitespace(spark, strings):
    assert evaluate(spark, text.trim_whitespace("line"), strings) == [
        s.strip(PADDING) for s in strings
    ]


@few_examples
@given(EDGE_CASE_STRINGS)
@example(
    [
        *INVALID_NUMBERS,
        str(2**63 - 1),
        str(-(2**63)),
        "0" * 40 + "7",
        f"{PADDING}+7{PADDING}",
    ]
)
def test_to_integer(spark, strings):
    assert evaluate(spark, text.to_integer(F.col("line")), strings) == list(
        map(integer, strings)
    )


@few_examples
@given(EDGE_CASE_STRINGS)
def test_has_fields_and_get_field(spark, strings):
    line = F.col("line")
    fields = F.array(
        *(F.when(text.has_fields(line, n), text.get_field(line, n)) for n in (1, 2, 3))
    )
    assert evaluate(spark, fields, strings) == [
        (s.split(",") + [None] * 2)[:3] for s in strings
    ]


def test_words(spark):
    lines = ["a  b ", " a", "", "   ", "a\tb\xa0c"]
    expected = [["a", "", "b"], ["", "a"], [""], None, ["a\tb\xa0c"]]
    assert evaluate(spark, text.words(F.col("line")), lines) == expected


def test_concat_fields_writes_null_as_empty_field(spark):
    assert evaluate(
        spark, text.concat_fields(",", "line_id", F.lit(None), "line"), ["a"]
    ) == ["1,,a"]
