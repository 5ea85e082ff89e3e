"""Report specification, run options and the report runner."""

from collections.abc import Callable
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.folders import raise_if_exists
from kithwork.files.scratch import materialize, scratch_path, tidy
from kithwork.files.stages import Stages
from kithwork.functions.clock import DAY, IDLE_DAYS, NOW
from kithwork.functions.text import concat_fields
from kithwork.operators.profiles import DEFAULT_HOBBY
from kithwork.sources.tables import Tables
from kithwork.sources.text import TextFiles, write_lines

RawFeeds = Tables | TextFiles


@dataclass(frozen=True)
class Options:
    """Report parameters. ``strict`` fails on malformed lines instead of skipping them."""

    strict: bool = False
    hobby: str = DEFAULT_HOBBY
    top: int = 10
    now: int = NOW
    idle_days: int = IDLE_DAYS

    @property
    def idle_hours(self) -> int:
        return self.idle_days * DAY

    @property
    def idle_cutoff(self) -> int:
        return self.now - self.idle_hours


@dataclass(frozen=True)
class Run:
    """Input feeds, options and stage checkpoints for a report run."""

    feeds: RawFeeds
    options: Options
    stages: Stages

    def if_strict(self, *checks: str) -> tuple[str, ...]:
        """Return the checks to enforce: all of ``checks`` in strict mode, otherwise none."""
        return checks if self.options.strict else ()


@dataclass(frozen=True)
class Report:
    """A report's build function, input feeds, output line template and sort order.

    ``order`` holds SQL expressions.
    """

    build: Callable[[Run], DataFrame]
    reads: tuple[str, ...]
    template: str
    order: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.build.__name__

    def line(self) -> Column:
        """Return an expression that fills in each ``{column}`` placeholder in the template."""
        parts: list[Column | str] = []
        for text, column, _, _ in Formatter().parse(self.template):
            parts += [F.lit(text), column] if column else [F.lit(text)]
        return concat_fields("", *parts)


@tidy
def run_report(
    report: Report,
    feeds: RawFeeds,
    output: str,
    options: Options = Options(),
    stage_folder: str | None = None,
) -> DataFrame:
    """Write a report to ``output`` and return its typed rows.

    Stages are checkpointed to scratch space unless ``stage_folder`` is given to retain them.
    Neither directory may already exist. Stages run sequentially, so the first failure aborts the
    run before any output is published.
    """
    spark = feeds.spark
    stage_folder = stage_folder or scratch_path(spark, "stages")
    raise_if_exists(spark, output)
    raise_if_exists(spark, stage_folder)
    report_df = materialize(
        report.build(Run(feeds, options, Stages(spark, stage_folder)))
    )
    write_lines(report_df, report.line(), output, [F.expr(key) for key in report.order])
    return report_df
