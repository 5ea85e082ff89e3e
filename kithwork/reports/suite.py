"""Run reports concurrently, skipping completed ones on reruns."""

import json
import logging
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame

from kithwork.files import folders
from kithwork.files.lineage import fingerprint
from kithwork.files.scratch import tidy
from kithwork.reports.catalog import REPORTS
from kithwork.reports.running import Options, RawFeeds, Report, run_report

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"

_OUTCOME_SCHEMA = "run_no int, report string, status string, n_lines bigint, seconds double, error string"

logger = logging.getLogger(__name__)


def run_suite(
    feeds: RawFeeds,
    output: str,
    report_names: Sequence[str] = (),
    options: Options = Options(),
    max_workers: int = 4,
) -> DataFrame:
    """Write the named reports (all by default) to ``<output>/<name>`` and return their outcomes.

    A report already completed with the same input files and options is skipped. If either has
    changed, the report fails and its output is left untouched. A failure does not stop the others.

    Each outcome is saved to ``<output>/outcomes/run-<N>/<name>.json``. Up to ``max_workers``
    reports run concurrently, so one report's small final stages overlap with another's scan.
    """
    spark = feeds.spark
    reports = [REPORTS[name] for name in dict.fromkeys(report_names or REPORTS)]
    run_no = (
        max(folders.list_child_numbers(spark, f"{output}/outcomes", "run-"), default=0)
        + 1
    )
    outcomes_dir = f"{output}/outcomes/run-{run_no}"

    @tidy
    def run_and_record_outcome(report: Report) -> None:
        outcome = _try_run_report(report, feeds, output, options)
        outcome_json = json.dumps({"run_no": run_no, "report": report.name, **outcome})
        folders.write_text_file(
            spark, f"{outcomes_dir}/{report.name}.json", outcome_json + "\n"
        )

    with ThreadPoolExecutor(max_workers) as pool:
        list(pool.map(run_and_record_outcome, reports))
    return spark.read.schema(_OUTCOME_SCHEMA).json(outcomes_dir)


def _try_run_report(
    report: Report, feeds: RawFeeds, output: str, options: Options
) -> dict[str, object]:
    start_time = time.monotonic()
    try:
        outcome = _run_unless_finished(
            report, feeds, f"{output}/{report.name}", options
        )
    except Exception as error:
        logger.exception("report %s failed", report.name)
        first_line = str(error).strip().partition("\n")[0]
        outcome = {"status": FAILED, "error": f"{type(error).__name__}: {first_line}"}
    return {**outcome, "seconds": time.monotonic() - start_time}


def _run_unless_finished(
    report: Report, feeds: RawFeeds, output: str, options: Options
) -> dict[str, object]:
    spark = feeds.spark
    # Ignore strict mode in the fingerprint: it affects whether a report succeeds, not its output.
    parameters = replace(options, strict=False)
    input_fingerprint = fingerprint(
        *map(feeds.read, report.reads), parameters=parameters
    )
    if folders.exists(spark, output):
        folders.validate_signature(spark, output, input_fingerprint)
        return {"status": SKIPPED, "n_lines": spark.read.text(output).count()}
    with folders.publishing(spark, output) as staging_dir:
        n_lines = run_report(report, feeds, staging_dir, options).count()
        folders.ensure_signature(spark, staging_dir, input_fingerprint)
    return {"status": SUCCEEDED, "n_lines": n_lines}
