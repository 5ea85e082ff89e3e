"""Tests for record validation and rejection reasons. The malformed lines are synthetic."""

from kithwork.sources.feeds import PROFILES
from kithwork.sources.records import find_invalid_lines, parse_valid_records
from tests.support import make_lines, rows

VALID_LINES = {
    "1,a,b,3,Golf": (1, "a", "b", 3, "Golf"),
    " +007 , a ,,\t-3,": (7, " a ", "", -3, ""),
    "9223372036854775807,a,b,2147483647,Golf,extra": (
        2**63 - 1,
        "a",
        "b",
        2**31 - 1,
        "Golf",
    ),
}
INVALID_LINES = {
    "": ("blank", None),
    " \t": ("blank", None),
    "\xa0": ("short", None),
    "1,a,b,3": ("short", None),
    "1;a;b;3;Golf": ("short", None),
    ",,,,": ("bad_number", 1),
    "page_id,nickname,job_title,region_code,hobby": ("bad_number", 1),
    "9223372036854775808,a,b,3,Golf": ("bad_number", 1),
    "1,a,b,2147483648,Golf": ("bad_number", 4),
    '1,"a,b",c,3,Golf': ("bad_number", 4),
}


def test_each_line_is_parsed_or_rejected_with_reason(spark):
    lines = make_lines(spark, [*VALID_LINES, *INVALID_LINES])
    assert {
        row[2]: row[3:] for row in rows(parse_valid_records(lines, PROFILES))
    } == VALID_LINES
    assert {
        row[2]: row[3:] for row in rows(find_invalid_lines(lines, PROFILES))
    } == INVALID_LINES
