"""Check report output against hand-computed results for a small network."""

import pytest

from kithwork.reports.catalog import REPORTS
from kithwork.reports.running import Options, run_report
from kithwork.sources.records import MalformedInput
from kithwork.sources.text import TextFiles
from tests.small_network import write_feeds
from tests.support import rows, read_output_lines

CHESS_OPTIONS = Options(hobby="Chess")

EXPECTED_ORDERED = {
    "hobby_frequency": ["Chess\t3", "Golf\t3", "chess\t1"],
    "top_pages": [
        "1,ann,Nurse",
        "2,bob,Bus Conductor",
        "3,ann,Head of Sales",
        "99,UNKNOWN,UNKNOWN",
        "4,dee,Nurse",
        "5,eve,Nurse",
        "6,fay,Nurse",
        "10,gus,Nurse",
    ],
    "following_counts": [
        "ann\t2",
        "gus\t1",
        "bob\t2",
        "ann\t3",
        "dee\t3",
        "eve\t1",
        "fay\t2",
    ],
    "user_activity_summary": ["1\t3, 2", "10\t1, 1", "2\t1, 1", "3\t1, 1", "99\t1, 1"],
    "inactive_users": ["1,ann", "3,ann", "10,gus"],
    "inactive_users_floor": ["1,ann", "10,gus"],
    "one_way_followers": ["10\tgus", "3\tann", "6\tfay"],
    "one_way_followers_counted": ["10\tgus", "4\tdee", "6\tfay"],
    "word_count": ["\t2", "B\t1", "a\t2", "b\t1", "￮\t1", "\U0001f3d2\t1"],
}
EXPECTED_UNORDERED = {
    "profiles_by_hobby": ["Chess\tann Nurse", "Chess\tbob Bus Conductor"],
    "profiles_by_hobby_short": ["Chess\tann-Nurse", "Chess\tbob-Bus"],
    "above_average_owners": ["1,ann,Nurse\t5", "99,UNKNOWN,UNKNOWN\t3"],
}

# Synthetic malformed input: (report, feed, appended line, whether it fails in strict mode).
MALFORMED_CASES = [
    ("hobby_frequency", "profile_lines", "1,a,b,3,", False),
    ("top_pages", "profile_lines", "x,a,b", True),
    ("top_pages", "profile_lines", "x,a", False),
    ("top_pages", "activity_lines", "1,2,x,view,5", False),
    ("profiles_by_hobby", "profile_lines", "1,a,b,3,", True),
    ("profiles_by_hobby_short", "profile_lines", "", True),
    ("following_counts", "follow_lines", "1,x", True),
    ("following_counts", "follow_lines", "1,77", True),
    ("following_counts", "profile_lines", "x,a", True),
    ("following_counts", "follow_lines", "1", False),
    ("user_activity_summary", "activity_lines", "1,2,x,view,", True),
    ("user_activity_summary", "activity_lines", "1,2,x,view", False),
    ("above_average_owners", "profile_lines", "x,a,b", True),
    ("above_average_owners", "follow_lines", "1,2,x,4,d", False),
    ("inactive_users", "profile_lines", "x,a", True),
    ("inactive_users", "activity_lines", "1,2,3,view,", False),
    ("inactive_users_floor", "profile_lines", "x,a", True),
    ("one_way_followers", "profile_lines", "1,a,b,x,Golf", True),
    ("one_way_followers", "follow_lines", "1,2", True),
    ("one_way_followers_counted", "profile_lines", "1,a,b", True),
    ("one_way_followers_counted", "follow_lines", "1,2,x,4,d", True),
]


def assert_report_output(name, output_dir):
    if name in EXPECTED_ORDERED:
        assert read_output_lines(output_dir) == EXPECTED_ORDERED[name]
    else:
        assert sorted(read_output_lines(output_dir)) == EXPECTED_UNORDERED[name]


@pytest.mark.parametrize("name", REPORTS)
def test_report_output_content_and_order(spark, tmp_path, name):
    feeds = TextFiles(spark, write_feeds(tmp_path))
    output_dir = f"{tmp_path}/out"
    run_report(REPORTS[name], feeds, output_dir, Options(strict=True, hobby="Chess"))
    assert_report_output(name, output_dir)
    with pytest.raises(FileExistsError):
        run_report(REPORTS[name], feeds, output_dir)


@pytest.mark.parametrize(("name", "feed", "line", "is_fatal"), MALFORMED_CASES)
def test_malformed_lines_are_skipped_unless_strict(
    spark, tmp_path, name, feed, line, is_fatal
):
    feeds = TextFiles(spark, write_feeds(tmp_path, **{feed: line}))
    output_dir = f"{tmp_path}/out"
    if is_fatal:
        with pytest.raises(MalformedInput):
            run_report(REPORTS[name], feeds, output_dir, Options(strict=True))
    run_report(
        REPORTS[name], feeds, output_dir, Options(strict=not is_fatal, hobby="Chess")
    )
    assert_report_output(name, output_dir)


def test_reports_apply_options_and_use_latest_profile_record(spark, tmp_path):
    feeds = TextFiles(spark, write_feeds(tmp_path, profile_lines="001,anna,Doctor"))
    top_pages = run_report(
        REPORTS["top_pages"], feeds, f"{tmp_path}/top", Options(top=1)
    )
    assert rows(top_pages) == [(1, 1, "anna", "Doctor")]
    options = Options(now=124, idle_days=1)
    inactive_users = run_report(
        REPORTS["inactive_users"], feeds, f"{tmp_path}/idle", options
    )
    assert rows(inactive_users) == [(3, "ann")]


def test_intermediate_stages_can_be_persisted(spark, tmp_path):
    feeds = TextFiles(spark, write_feeds(tmp_path))
    for name in ("top_pages", "one_way_followers"):
        run_report(
            REPORTS[name],
            feeds,
            f"{tmp_path}/out/{name}",
            CHESS_OPTIONS,
            f"{tmp_path}/{name}",
        )

    (counts_dir,) = tmp_path.glob("top_pages/access_counts/*")
    assert sorted(read_output_lines(counts_dir)) == ["1\t3", "2\t2", "3\t1", "99\t1"]
    (one_way_dir,) = tmp_path.glob("one_way_followers/one_way_follows/*")
    assert rows(spark.read.parquet(str(one_way_dir))) == [
        (3, 1),
        (6, 1),
        (6, 2),
        (10, 10),
    ]
