"""Profile history (SCD Type 2) gains a version only when an export contains a change."""

from kithwork.ingest.history import extend_history, build_initial_history
from tests.support import make_lines, make_profiles, rows

EXPORT = [
    "1,a,,5,c",
    "1,a,,5,c",
    "2,new,b,7,c",
    "cut short",
    "1,z,,5,c",
    "1,a,,5,c",
    "1,a,,5,c",
]
EXPECTED_HISTORY = [
    (1, 1, "a", None, 5, "c", None, 1),
    (1, 2, "a", "", 5, "c", 1, 5),
    (1, 3, "z", "", 5, "c", 5, 6),
    (1, 4, "a", "", 5, "c", 6, None),
    (2, 1, "new", "b", 7, "c", 3, None),
    (3, 1, None, None, None, None, None, None),
]


def test_overlapping_and_repeated_exports_add_no_duplicate_versions(spark, tmp_path):
    existing_df = make_profiles(
        spark, [(1, "a", None, 5, "c"), (3, None, None, None, None)]
    )
    history = extend_history(
        build_initial_history(existing_df),
        make_lines(spark, EXPORT[:5]),
        f"{tmp_path}/0",
    )
    for version in (1, 2):
        history = extend_history(
            history, make_lines(spark, EXPORT), f"{tmp_path}/{version}"
        )
        assert rows(history) == EXPECTED_HISTORY
    assert rows(spark.read.parquet(f"{tmp_path}/1/quarantine").select("line")) == [
        ("cut short",)
    ]
