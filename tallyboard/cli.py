"""Command-line interface with one subcommand per job."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyboard import queries
from tallyboard.operators.ranking import YEAR_GROUP_MONTH, YEAR_MONTH
from tallyboard.plans import (
    archives,
    corrections,
    exports,
    late_records,
    preparation,
    refresh,
    reports,
    requests,
)
from tallyboard.plans.resume import ReportAttempt
from tallyboard.schemas import EDIT_SCHEMA, FILE_SCHEMA, RECORD_SCHEMA, InputError
from tallyboard.session import build_session
from tallyboard.sources.tables import read_dataset
from tallyboard.sources.workbooks import read_archive_folder
from tallyboard.streaming import edits, records, workbooks
from tallyboard.streaming.runner import read_stream

_MAX_DISPLAY_ROWS = 120

_OPTIONS = {
    "usage": {"help": "Parquet usage table"},
    "records": {"help": "Parquet log with one record per use"},
    "articles": {"help": "Parquet article master"},
    "edits": {"help": "Parquet table of corrections"},
    "requests": {"help": "Parquet table of report requests"},
    "archives": {"help": "folder of workbook archives"},
    "workbooks": {"help": "Parquet table of workbook files"},
    "data-dir": {"help": "folder of Parquet tables"},
    "output": {"help": "folder to write to, shared by all executors"},
    "store": {"help": "folder that keeps the job's tables and progress between runs"},
    "name": {"help": "name of the query"},
    "years": {"type": int, "nargs": "+", "help": "years to report on (default: all)"},
    "top-n": {"type": int, "help": "places per leaderboard"},
    "group-top-n": {"type": int, "help": "places per group and month"},
    "monthly-top-n": {"type": int, "help": "places per month"},
    "no-excel": {"action": "store_true", "help": "write no workbooks"},
    "no-charts": {"action": "store_true", "help": "draw no images"},
    "across-groups": {
        "action": "store_true",
        "help": "rank per month rather than per group and month",
    },
    "start": {
        "type": datetime.fromisoformat,
        "default": datetime.min,
        "help": "first time of receipt to merge",
    },
    "end": {"type": datetime.fromisoformat, "help": "time of receipt to stop before"},
    "interval": {
        "help": "keep running with a batch every so often, such as '5 minutes' (default: catch up and end)"
    },
}

Job = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: list[tuple[Job, Sequence[str]]] = []


def _command(*options: str) -> Callable[[Job], Job]:
    """Register a subcommand. ``[a]`` is optional, and ``a|b`` is a required, mutually exclusive group."""

    def register(job: Job) -> Job:
        _COMMANDS.append((job, options))
        return job

    return register


def _read_usage(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_dataset(spark, args.usage)


def _read_workbook_files(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_archive_folder(spark, args.archives)
        if args.archives
        else spark.read.parquet(args.workbooks)
    )


def _read_records_and_articles(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(args.records), spark.read.parquet(args.articles)


@_command(
    "usage|archives|workbooks",
    "top-n",
    "output",
    "[years]",
    "[no-excel]",
    "[no-charts]",
)
def group_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank each group's articles per month; write workbooks and heatmaps."""
    options = {"save_excel": not args.no_excel, "draw_charts": not args.no_charts}
    if args.usage:
        return reports.run_group_report(
            _read_usage(spark, args), args.years, args.top_n, args.output, **options
        )
    report = archives.run_archive_group_report(
        _read_workbook_files(spark, args),
        args.years,
        args.top_n,
        args.output,
        **options,
    )
    return report.leaderboard.statuses


@_command("usage|archives|workbooks", "top-n", "output", "[years]", "[no-charts]")
def monthly_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank all articles per month; write workbooks and line charts."""
    report_args = (args.years, args.top_n, args.output)
    if args.usage:
        return reports.run_monthly_report(
            _read_usage(spark, args), *report_args, draw_charts=not args.no_charts
        )
    report = archives.run_archive_monthly_report(
        _read_workbook_files(spark, args), *report_args, draw_charts=not args.no_charts
    )
    return report.leaderboard.statuses


@_command(
    "records",
    "articles",
    "group-top-n",
    "monthly-top-n",
    "output",
    "[years]",
    "[no-charts]",
)
def reports_from_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate the raw log and run the group and monthly reports."""
    report_args = (args.years, args.group_top_n, args.monthly_top_n, args.output)
    results = preparation.run_reports_from_records(
        *_read_records_and_articles(spark, args),
        *report_args,
        draw_charts=not args.no_charts,
    )
    return results.monthly.statuses


@_command("archives|workbooks", "group-top-n", "monthly-top-n", "output")
def refresh_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild both reports for the sites and years whose current workbook has changed since the last run."""
    state = refresh.refresh_reports(
        _read_workbook_files(spark, args),
        args.group_top_n,
        args.monthly_top_n,
        args.output,
    )
    return state.read(refresh.REPORTS).groupBy("run", "report", "status").count()


@_command("usage", "top-n", "output", "[years]", "[no-excel]")
def resume_report(spark: SparkSession, args: Namespace) -> None:
    """Run the group report for the years that earlier attempts have not finished."""
    attempt = ReportAttempt(
        _read_usage(spark, args), args.top_n, args.output, save_excel=not args.no_excel
    )
    print(f"attempt {attempt.number} finished the years {attempt.run(args.years)}")


@_command("requests", "usage", "output")
def serve_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a batch of report requests and write each requested leaderboard."""
    return requests.process_requests(
        spark.read.parquet(args.requests), _read_usage(spark, args), args.output
    )


@_command("records", "articles", "output")
def prepare_usage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate the raw log into a usage table."""
    prepared = preparation.prepare_monthly_usage(
        *_read_records_and_articles(spark, args), args.output
    )
    return prepared.set_aside.groupBy("reason").count()


@_command("usage", "output")
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a usage table into valid and quarantined rows."""
    return (
        preparation.validate_usage(_read_usage(spark, args), args.output)
        .set_aside.groupBy("faults")
        .count()
    )


@_command("archives|workbooks", "output")
def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load workbook archives into a usage table, and list the unreadable files."""
    return archives.ingest_workbooks(
        _read_workbook_files(spark, args), args.output
    ).unreadable


@_command("records", "articles", "output")
def export_usage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the raw log as workbook archives, and list the years too large for a sheet."""
    return exports.export_usage_workbooks(
        *_read_records_and_articles(spark, args), args.output
    ).too_large


@_command("usage", "store", "[top-n]", "[across-groups]")
def create_store(spark: SparkSession, args: Namespace) -> None:
    """Store a usage table, and optionally its leaderboard, as a merge target for corrections."""
    ranked_by = YEAR_MONTH if args.across_groups else YEAR_GROUP_MONTH
    corrections.create_usage_store(
        _read_usage(spark, args), args.store, n=args.top_n, ranked_by=ranked_by
    )


@_command("edits", "store")
def merge_edits(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections into a stored usage table and its leaderboard."""
    corrections.merge_edits(spark.read.parquet(args.edits), args.store)


@_command("records", "store", "[start]", "[end]")
def merge_records(spark: SparkSession, args: Namespace) -> None:
    """Add newly received records to stored monthly counts."""
    late_records.merge_received_records(
        spark.read.parquet(args.records), args.store, start=args.start, end=args.end
    )


@_command("records", "articles", "store", "[interval]")
def stream_usage(spark: SparkSession, args: Namespace) -> None:
    """Update the monthly usage table as records arrive."""
    records_stream = read_stream(spark, args.records, RECORD_SCHEMA)
    articles_df = spark.read.parquet(args.articles)
    records.start_monthly_usage(
        records_stream, articles_df, args.store, interval=args.interval
    ).awaitTermination()


@_command("records", "articles", "top-n", "store", "[interval]")
def stream_leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Update the group leaderboard as records arrive."""
    records_stream = read_stream(spark, args.records, RECORD_SCHEMA)
    articles_df = spark.read.parquet(args.articles)
    records.start_group_leaderboard(
        records_stream, articles_df, args.top_n, args.store, interval=args.interval
    ).awaitTermination()


@_command("records", "top-n", "store", "[interval]")
def stream_month_close(spark: SparkSession, args: Namespace) -> None:
    """Finalise each month's leaderboard a week after the month ends."""
    records_stream = read_stream(spark, args.records, RECORD_SCHEMA)
    records.start_month_close(
        records_stream, args.top_n, args.store, interval=args.interval
    ).awaitTermination()


@_command("edits", "store", "[interval]")
def stream_edits(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections into a stored usage table as they arrive."""
    edits_stream = read_stream(spark, args.edits, EDIT_SCHEMA)
    edits.start_corrections(
        edits_stream, args.store, interval=args.interval
    ).awaitTermination()


@_command("edits", "usage", "top-n", "store", "[interval]")
def stream_edited_leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Update the monthly leaderboard as corrections arrive, without modifying the usage table."""
    edits_stream = read_stream(spark, args.edits, EDIT_SCHEMA)
    usage_df = _read_usage(spark, args)
    edits.start_edited_leaderboard(
        edits_stream, usage_df, args.top_n, args.store, interval=args.interval
    ).awaitTermination()


@_command("workbooks", "store", "[interval]")
def stream_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Update the archives' usage table as workbooks arrive."""
    workbooks_stream = read_stream(spark, args.workbooks, FILE_SCHEMA)
    workbooks.start_workbook_ingest(
        workbooks_stream, args.store, interval=args.interval
    ).awaitTermination()


@_command("name", "data-dir", "[output]")
def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a built-in query; show its first rows, or write the full result to a new Parquet folder."""
    builtin_queries = get_builtin_queries()
    if args.name not in builtin_queries:
        raise InputError(
            f"no query is called {args.name}; there are {', '.join(sorted(builtin_queries))}"
        )
    result_df = builtin_queries[args.name](spark, args.data_dir)
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output)
    return None


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in ``tallyboard.queries``, keyed by name."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{m.name}")
        for m in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyboard", description="Product-usage reports on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in _COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            if "|" in option:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for name in option.split("|"):
                    exclusive_group.add_argument(f"--{name}", **_OPTIONS[name])
            else:
                name = option.strip("[]")
                subparser.add_argument(
                    f"--{name}", required=name == option, **_OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 2 for invalid or missing input."""
    args = _build_parser().parse_args(argv)
    try:
        result_df = args.job(build_session(), args)
    except (InputError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"tallyboard: {error}", file=sys.stderr)
        return 2
    if result_df is not None:
        result_df.orderBy(*result_df.columns).show(_MAX_DISPLAY_ROWS, truncate=80)
    return 0
