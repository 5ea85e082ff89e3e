"""Tests for reading and writing text files."""

import gzip

import pytest
from pyspark.sql import functions as F

from kithwork.session import using_settings
from kithwork.sources import text
from tests.support import rows, read_output_lines


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, no_broadcast):
    (tmp_path / "in" / "b").mkdir(parents=True)
    (tmp_path / "in" / "b" / "deep.txt").write_text(
        "".join(f"{n}\n" for n in range(4, 3000))
    )
    (tmp_path / "in" / "a.txt").write_bytes(b"1\r\n2\r3")
    (tmp_path / "in" / "c.txt").write_text("")
    (tmp_path / "z.txt.gz").write_bytes(gzip.compress(b"3000\n3001\n"))
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = text.read_numbered_lines(
            spark, [f"{tmp_path}/z.txt.gz", f"{tmp_path}/in"]
        )
    # Line numbers stay stable even though the restored config would split the files differently.
    result = rows(lines)
    assert [(line_no, line) for line_no, _, line in result] == [
        (n, str(n)) for n in range(1, 3002)
    ]
    assert result[0][1].endswith("/in/a.txt")


def test_output_is_sorted_across_part_files(spark, tmp_path):
    records = spark.range(1, 2000).withColumn("name", F.concat(F.lit("a\tb\n"), "id"))
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        text.write_key_value(records, "id", "name", f"{tmp_path}/out")
    keys = sorted(map(str, range(1, 2000)))
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "out") == [f"{key}\ta\tb {key}" for key in keys]
    expected = [(key, f"a\tb {key}", line_no) for line_no, key in enumerate(keys, 1)]
    assert rows(text.read_key_value(spark, f"{tmp_path}/out")) == expected


def test_line_without_tab_has_empty_value(spark, tmp_path):
    (tmp_path / "in.txt").write_text("key\n")
    assert rows(text.read_key_value(spark, f"{tmp_path}/in.txt")) == [("key", "", 1)]


def test_write_rejects_existing_directory_without_modifying_it(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        text.write_lines(spark.range(1), F.lit("new"), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_failed_write_leaves_no_output_and_can_be_retried(spark, tmp_path):
    with pytest.raises(Exception, match="broken"):
        text.write_lines(
            spark.range(1), F.raise_error("broken").cast("string"), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()
    text.write_lines(spark.range(1), F.lit("fine"), f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == ["fine"]
