"""Reconcile KPI facts between a legacy system (baseline) and its replacement (candidate)."""

import argparse
import datetime
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.jobs import reconcile
from countercheck.jobs.scorecard import Scorecard
from countercheck.operators import attention, views
from countercheck.plans.catalog import REPORTS
from countercheck.scale.scratch import materialize
from countercheck.session import get_session
from countercheck.sources.exports import MissingColumnError
from countercheck.sources.tables import DAILY_FACT_TABLES, read_tables
from countercheck.streaming.catalog import STREAM_JOBS
from countercheck.streaming.io import StreamSink

_TABLES_HELP = "folder that holds the migration's tables as <name>.parquet"
_REPORT_OPTIONS = ("output", "ignore", "cutover", "statement")


class UsageError(ValueError):
    """Raised when the command-line arguments are invalid or incompatible."""


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    try:
        options.command(options)
    except (MissingColumnError, UsageError) as error:
        print(f"countercheck: {error}", file=sys.stderr)
        return 2
    return 0


def _run_reconcile(options: argparse.Namespace) -> None:
    """Reconcile three CSV exports, write the ten result folders, and show summary and red lists."""
    spark = get_session()
    exports = _exports_from_options(options)
    run_id = exports.fingerprint(spark) if options.restartable else None
    config = reconcile.RunConfig(
        options.output, options.ignore, options.single_file, run_id
    )
    result = reconcile.reconcile_exports(spark, exports, config)
    _show("Summary", result.summary.orderBy("status"))
    preview_df = materialize(
        attention.preview_red_lists(result.red_lists, options.show)
    )
    for folder, (status, section) in rules.RESULT_FOLDERS.items():
        if section in rules.RED_BANDS:
            red_list_df = preview_df.filter(
                (F.col("status") == status) & (F.col("band") == section)
            )
            _show(
                folder, red_list_df.orderBy("list_rank").select(*rules.RESULT_COLUMNS)
            )


def _run_absent_check(options: argparse.Namespace) -> None:
    """Show the first critical rows whose KPI is absent from the candidate. Writes no output."""
    df = reconcile.sample_absent_critical_rows(
        _exports_from_options(options).open(get_session()), options.show
    )
    _show("Critical rows absent from the new system", df)


def _run_sql(options: argparse.Namespace) -> None:
    """Run a SQL statement against the five views built from the three CSV exports."""
    inputs = _exports_from_options(options).read(get_session())
    try:
        result_df = views.query_views(*inputs, options.statement)
    except AnalysisException as error:
        hint = f"The views are {', '.join(rules.VIEWS)}."
        raise UsageError(f"{error.getMessage()}\n{hint}") from error
    _show_or_save("Result", result_df, options)


def _list_reports(_options: argparse.Namespace) -> None:
    """List the built-in reports."""
    for name, report in REPORTS.items():
        print(f"{name}\n    {inspect.getdoc(report).splitlines()[0]}")


def _run_report(options: argparse.Namespace) -> None:
    """Run a built-in report on a directory of tables."""
    report = REPORTS[options.name]
    kwargs = {name: vars(options)[name] for name in _REPORT_OPTIONS if name in options}
    parameters = inspect.signature(report).parameters
    if unsupported := kwargs.keys() - parameters:
        raise UsageError(f"{options.name} takes no --{min(unsupported)}")
    if "output" in parameters and not kwargs.get("output"):
        raise UsageError(f"{options.name} writes tables of its own and needs --output")
    _show_or_save(
        options.name, report(get_session(), options.tables, **kwargs), options
    )


def _run_scorecard(options: argparse.Namespace) -> None:
    """Build the daily scorecard, or incrementally update the days affected by later loads."""
    spark = get_session()
    inputs = read_tables(spark, options.tables, *DAILY_FACT_TABLES, "report_kpis")
    scorecard = Scorecard(spark, options.output)
    if options.since:
        scorecard.update(*inputs, since=options.since)
    else:
        scorecard.rebuild(*inputs)
    _show("Scorecard", scorecard.read().orderBy("kpi_day", "status"))


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive."""
    job = STREAM_JOBS[options.job]
    if job.standing and not options.tables:
        raise UsageError(
            f"{options.job} needs --tables with {' and '.join(job.standing)}"
        )
    sink = StreamSink(
        options.output, options.checkpoint, options.interval, options.state_partitions
    )
    job.start(get_session(), options.inbox, options.tables, sink).finish()


def _exports_from_options(options: argparse.Namespace) -> reconcile.ExportPaths:
    paths = options.baseline, options.candidate, options.reports
    return reconcile.ExportPaths(*paths, multiline=options.multiline)


def _parse_timestamp(text: str) -> datetime.datetime:
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)


def _show_or_save(title: str, df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        _show(title, df.limit(options.show))


def _show(title: str, df: DataFrame) -> None:
    """Print untruncated, tab-separated values. Padding would widen all rows to the longest name."""
    print(f"\n== {title} ==")
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="countercheck", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    def add_export_args(add: Callable[..., object]) -> None:
        for kind, header in rules.EXPORT_HEADERS.items():
            add(
                kind,
                help=f"CSV file or folder with the header {','.join(header.values())}",
            )
        add(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted values",
        )

    def add_result_args(add: Callable[..., object], default_rows: int) -> None:
        add(
            "--save",
            help="write all rows to this new Parquet folder instead of showing some",
        )
        add("--show", type=int, default=default_rows, help="rows shown")

    add = add_command("reconcile", _run_reconcile)
    add_export_args(add)
    add("output", help="folder for the ten result folders")
    add(
        "--ignore",
        type=float,
        default=rules.DEFAULT_IGNORE_THRESHOLD,
        help="largest shortfall not listed",
    )
    add("--single-file", action="store_true", help="write one CSV file per folder")
    add(
        "--restartable",
        action="store_true",
        help="keep and reuse work on unchanged inputs",
    )
    add(
        "--show",
        type=int,
        default=attention.PREVIEW_ROWS,
        help="rows shown per red list",
    )

    add = add_command("absent-check", _run_absent_check)
    add_export_args(add)
    add("--show", type=int, default=reconcile.ABSENT_CHECK_ROWS, help="rows shown")

    add = add_command("sql", _run_sql)
    add_export_args(add)
    add("statement", help=f"Spark SQL over {', '.join(rules.VIEWS)}")
    add_result_args(add, default_rows=attention.PREVIEW_ROWS)

    add_command("reports", _list_reports)

    add = add_command("report", _run_report)
    add("name", choices=REPORTS, metavar="name", help="see the reports command")
    add("tables", help=_TABLES_HELP)
    add_result_args(add, default_rows=20)
    omit_if_unset = {"default": argparse.SUPPRESS}
    add(
        "--output",
        help="folder for a report that writes tables of its own",
        **omit_if_unset,
    )
    add(
        "--ignore",
        type=float,
        help="largest shortfall that is not red",
        **omit_if_unset,
    )
    add(
        "--cutover",
        type=datetime.date.fromisoformat,
        help="day of the switch",
        **omit_if_unset,
    )
    add("--statement", help="Spark SQL over the views", **omit_if_unset)

    add = add_command("scorecard", _run_scorecard)
    add("tables", help=_TABLES_HELP)
    add("output", help="folder for the scorecard table")
    add(
        "--since",
        type=_parse_timestamp,
        help="take in the rows loaded from this time on (UTC)",
    )

    add = add_command("stream", _run_stream)
    add("job", choices=STREAM_JOBS)
    add("inbox", help="folder in which files arrive, in a subfolder per table")
    add("output", help="folder of the job's table")
    add("checkpoint", help="folder of the job's progress and state")
    add("--tables", help=_TABLES_HELP)
    add(
        "--interval",
        help='keep running, with a batch every interval such as "5 minutes"',
    )
    add(
        "--state-partitions",
        type=int,
        help="number of state stores, fixed at the first start",
    )
    return parser
