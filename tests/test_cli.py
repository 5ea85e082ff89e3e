"""Tests for CLI command output and exit codes."""

import subprocess
import sys
from pathlib import Path

import pytest

from kithwork.cli import main
from tests.small_network import FEEDS, write_feeds
from tests.support import rows, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(command):
    return main(command.split())


def test_report_succeeds_then_fails_when_output_exists(tmp_path, capsys):
    profiles_path = write_feeds(tmp_path)["profile_lines"]
    command = (
        f"report hobby_frequency --profiles {profiles_path} --output {tmp_path}/out"
    )
    assert (run_cli(command), run_cli(command)) == (0, 1)
    assert "already exists" in capsys.readouterr().err
    assert read_output_lines(tmp_path / "out") == ["Chess\t3", "Golf\t3", "chess\t1"]


@pytest.mark.parametrize(
    "command",
    [
        "report word_count",
        "report word_count --text /no/such/file",
        "report word_count --text one --data other",
        "report nothing",
        "suite",
    ],
)
def test_invalid_arguments_exit_with_1(tmp_path, command):
    assert run_cli(f"{command} --output {tmp_path}/out") == 1


def test_process_exits_with_1_when_strict_load_fails(tmp_path):
    follows_path = write_feeds(tmp_path, follow_lines="damaged on purpose")[
        "follow_lines"
    ]
    command = f"load follows --input {follows_path} --output {tmp_path}/out"
    process = subprocess.run(
        [sys.executable, "-m", "kithwork", *command.split(), "--strict"],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1
    assert "damaged on purpose" in process.stderr
    assert run_cli(command) == 0


def test_report_suite_runs_on_generated_feeds(tmp_path):
    assert (
        run_cli(
            f"generate --users 50 --follows 300 --actions 200 --output {tmp_path}/in"
        )
        == 0
    )
    feed_args = " ".join(
        f"--{x} {tmp_path}/in/{x}" for x in ("profiles", "follows", "activity")
    )
    only_args = "--only following_counts top_pages"
    assert (
        run_cli(
            f"suite {feed_args} {only_args} --strict --top 3 --output {tmp_path}/out"
        )
        == 0
    )
    counts = [
        int(line.split("\t")[1])
        for line in read_output_lines(tmp_path / "out" / "following_counts")
    ]
    assert (len(counts), sum(counts)) == (50, 300)
    assert len(read_output_lines(tmp_path / "out" / "top_pages")) == 3


def test_load_then_merge(spark, tmp_path):
    follows_path = write_feeds(tmp_path)["follow_lines"]
    assert (
        run_cli(
            f"load follows --input {follows_path} --clean-files-only --output {tmp_path}/v1"
        )
        == 0
    )
    write_feeds(tmp_path, follow_lines="15,1,3,1,new")
    table_args = f"--table {tmp_path}/v1/table"
    assert (
        run_cli(
            f"merge follows {table_args} --input {follows_path} --output {tmp_path}/v2"
        )
        == 0
    )
    merged_df = spark.read.parquet(f"{tmp_path}/v2/table")
    assert rows(merged_df.groupBy("is_new").count()) == [(False, 14), (True, 1)]


def test_ingest_then_refresh(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    # The last two lines are intentionally malformed.
    (tmp_path / "inbox" / "log.txt").write_text(
        "1,2,3,view,5\n01,2,3,view,5\nbroken\nbroken\n"
    )
    assert run_cli(f"ingest {tmp_path}/inbox --output {tmp_path}/log") == 0
    quarantine_df = spark.read.parquet(f"{tmp_path}/log/quarantine")
    assert rows(quarantine_df.select("line", "reason")) == [("broken", "short")] * 2

    command = f"refresh --input {tmp_path}/inbox --output {tmp_path}/counts"
    assert (
        run_cli(command),
        run_cli(f"{command} --log {tmp_path}/log/table"),
        run_cli(command),
    ) == (1, 0, 0)
    assert rows(spark.read.parquet(f"{tmp_path}/counts/version-1/counts")) == [
        (3, 1, 2, 3)
    ]
    assert not (tmp_path / "counts" / "version-2").exists()


def test_scan_detects_feed_types(spark, tmp_path):
    paths = " ".join(write_feeds(tmp_path).values())
    assert run_cli(f"scan --input {paths} --output {tmp_path}/out") == 0
    line_counts = dict(
        rows(spark.read.parquet(f"{tmp_path}/out").select("kind", "n_lines"))
    )
    assert line_counts == dict(
        zip(["profile", "follow", "activity", "other"], map(len, FEEDS.values()))
    )


@pytest.mark.parametrize("name", ["last_activity", "page_access_counts"])
def test_query_writes_result_to_parquet(spark, small_data, tmp_path, name):
    assert run_cli(f"query {name} --data {small_data} --output {tmp_path}/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0
