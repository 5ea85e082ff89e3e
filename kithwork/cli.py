"""Social-network analytics on Spark. Every command exits with 0 on success and 1 on failure."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from kithwork import catalog
from kithwork.files.folders import publishing, raise_if_exists
from kithwork.files.parquet import read_table, write_table
from kithwork.ingest import inspection, loading, merging
from kithwork.ingest.page_counts import PageCountStore
from kithwork.reports.catalog import REPORTS
from kithwork.reports.running import Options, RawFeeds, run_report
from kithwork.reports.suite import FAILED, run_suite
from kithwork.session import start_session
from kithwork.sources import synthetic
from kithwork.sources.feeds import ACTIVITY, FEEDS, FOLLOWS, PROFILES
from kithwork.sources.tables import Tables
from kithwork.sources.text import (
    TextFiles,
    read_lines,
    read_numbered_lines,
    write_delimited,
)
from kithwork.streaming.activity import ActivityIngest
from kithwork.streaming.sources import stream_lines

Command = Callable[[SparkSession, Namespace], None]

_MERGES = {PROFILES.name: merging.upsert_profiles, FOLLOWS.name: merging.merge_follows}
_TEXT_OPTIONS = {
    "profiles": "profile_lines",
    "follows": "follow_lines",
    "activity": "activity_lines",
    "text": "text_lines",
}

logger = logging.getLogger(__name__)


class CommandFailed(Exception):
    """A command ran to its end, but not all of its work succeeded."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    try:
        args = build_parser().parse_args(argv)
    except SystemExit as stop:
        return 1 if stop.code else 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kithwork").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        args.command(start_session(f"kithwork {args.command.__name__}"), args)
    except (AnalysisException, CommandFailed, OSError, ValueError) as error:
        print(f"kithwork: {error}", file=sys.stderr)
        return 1
    except Exception:
        logger.exception("the command failed")
        return 1
    return 0


def report(spark: SparkSession, args: Namespace) -> None:
    """Write one report from raw text."""
    feeds = _get_raw_feeds(spark, args)
    run_report(
        REPORTS[args.name], feeds, args.output, _build_options(args), args.stages
    )


def suite(spark: SparkSession, args: Namespace) -> None:
    """Write several reports or all, skipping those that have finished before."""
    outcomes = run_suite(
        _get_raw_feeds(spark, args), args.output, args.only, _build_options(args)
    )
    outcomes.orderBy("report").show(len(REPORTS), truncate=False)
    n_failed = outcomes.filter(outcomes.status == FAILED).count()
    if n_failed:
        raise CommandFailed(f"{n_failed} of the reports failed")


def load(spark: SparkSession, args: Namespace) -> None:
    """Load raw text into a typed table and quarantine its invalid lines."""
    lines = read_numbered_lines(spark, args.input)
    feed = FEEDS[args.feed]
    if args.clean_files_only:
        verdicts = loading.load_clean_files(lines, feed, args.output)
        write_table(verdicts, f"{args.output}/verdicts")
    else:
        loading.load_feed(lines, feed, args.output, args.strict)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge raw text into a typed table, making a new version of it."""
    table = read_table(spark, args.table, FEEDS[args.feed].schema)
    _MERGES[args.feed](
        table, read_numbered_lines(spark, args.input), args.output, args.strict
    )


def scan(spark: SparkSession, args: Namespace) -> None:
    """Count the kinds of record in each text file."""
    write_table(
        inspection.count_kinds_per_file(read_lines(spark, args.input)), args.output
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Add new log files to the saved page access counts."""
    counts = PageCountStore(spark, args.output)
    if args.log:
        counts.start(read_table(spark, args.log, ACTIVITY.schema))
    counts.apply(read_lines(spark, args.input))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the log files that arrive in a folder into a typed table."""
    job = ActivityIngest(stream_lines(spark, args.folder), args.output)
    job.start(args.every).awaitTermination()


def generate(spark: SparkSession, args: Namespace) -> None:
    """Write a made-up network as raw text."""
    network = {
        PROFILES.name: synthetic.generate_profiles(spark, args.users, args.seed),
        FOLLOWS.name: synthetic.generate_follows(
            spark, args.users, args.follows, args.seed
        ),
        ACTIVITY.name: synthetic.generate_activity(
            spark, args.users, args.actions, args.seed
        ),
    }
    with publishing(spark, args.output) as draft:
        for name, rows in network.items():
            write_delimited(rows, f"{draft}/{name}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run any query on a data folder. One without files of its own is saved as Parquet."""
    chosen = catalog.get_all_queries()[args.name]
    if catalog.writes_output(chosen):
        chosen(spark, args.data, args.output)
    else:
        raise_if_exists(spark, args.output)
        write_table(chosen(spark, args.data), args.output)


def build_parser() -> ArgumentParser:
    """The parser of all commands. ``command`` in its result is the function to call."""
    parser = ArgumentParser(prog="kithwork", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, reads_text: bool = False) -> ArgumentParser:
        summary = command.__doc__
        sub = commands.add_parser(command.__name__, help=summary, description=summary)
        sub.set_defaults(command=command)
        sub.add_argument("--output", required=True, metavar="FOLDER")
        sub.add_argument(
            "--verbose", action="store_true", help="log each intermediate table"
        )
        if reads_text:
            sub.add_argument("--input", required=True, nargs="+", metavar="PATH")
        return sub

    sub = add(report)
    sub.add_argument("name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS))
    sub.add_argument(
        "--stages", metavar="FOLDER", help="keep intermediate results here"
    )
    _add_report_options(sub)

    sub = add(suite)
    sub.add_argument("--only", nargs="+", default=(), choices=REPORTS, metavar="NAME")
    _add_report_options(sub)

    sub = add(load, reads_text=True)
    sub.add_argument("feed", choices=FEEDS)
    policy = sub.add_mutually_exclusive_group()
    policy.add_argument("--strict", action="store_true", help="fail on an invalid line")
    policy.add_argument(
        "--clean-files-only", action="store_true", help="refuse faulty files"
    )

    sub = add(merge, reads_text=True)
    sub.add_argument("feed", choices=_MERGES)
    sub.add_argument(
        "--table", required=True, metavar="PATH", help="the current Parquet table"
    )
    sub.add_argument("--strict", action="store_true", help="fail on an invalid line")

    add(scan, reads_text=True)

    sub = add(refresh, reads_text=True)
    sub.add_argument(
        "--log", metavar="PATH", help="the Parquet log that the first run starts from"
    )

    sub = add(ingest)
    sub.add_argument("folder")
    sub.add_argument(
        "--every", metavar="INTERVAL", help='keep polling, for example "1 minute"'
    )

    sub = add(generate)
    sub.add_argument("--users", type=int, default=synthetic.N_USERS)
    sub.add_argument("--follows", type=int, default=synthetic.N_FOLLOWS)
    sub.add_argument("--actions", type=int, default=synthetic.N_ACTIONS)
    sub.add_argument("--seed", type=int, default=0)

    sub, names = add(query), catalog.get_all_queries()
    sub.add_argument("name", choices=names, metavar="NAME", help=", ".join(names))
    sub.add_argument("--data", required=True, metavar="FOLDER")
    return parser


def _add_report_options(parser: ArgumentParser) -> None:
    for option in _TEXT_OPTIONS:
        parser.add_argument(
            f"--{option}", nargs="+", metavar="PATH", help="text files or folders"
        )
    parser.add_argument(
        "--data", metavar="FOLDER", help="read a data folder's line tables instead"
    )
    parser.add_argument("--strict", action="store_true", help="fail on damaged lines")
    parser.add_argument("--hobby", default=Options.hobby)
    parser.add_argument(
        "--top", type=int, default=Options.top, help="how many pages to rank"
    )
    parser.add_argument("--now", type=int, default=Options.now, help="the present hour")
    parser.add_argument("--idle-days", type=int, default=Options.idle_days)


def _build_options(args: Namespace) -> Options:
    return Options(
        **{option.name: getattr(args, option.name) for option in fields(Options)}
    )


def _get_raw_feeds(spark: SparkSession, args: Namespace) -> RawFeeds:
    paths = {name: getattr(args, option) for option, name in _TEXT_OPTIONS.items()}
    if args.data and any(paths.values()):
        raise ValueError("give either --data or paths of text files, not both")
    return Tables(spark, args.data) if args.data else TextFiles(spark, paths)
