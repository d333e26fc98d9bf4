"""Command-line interface with one subcommand per job. Set the master and other configs in Spark."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetide.definitions import (
    CHART_MUNICIPALITIES,
    FEED_HEADERS,
    SECOND_WAVE_START,
    WINDOW_DAYS,
)
from casetide.jobs import charts, inbox, release, report
from casetide.jobs.refresh import IncrementalStatisticsStore
from casetide.jobs.stores import CorrectedCountsStore, StatisticsStore
from casetide.plans.catalog import get_date_parameters, discover_queries
from casetide.sources.feed import read_feed, read_feed_as_table, read_feed_stream
from casetide.sources.inbox import read_inbox
from casetide.sources.published import write_csv
from casetide.sources.tables import (
    case_reports,
    municipalities,
    fill_null_names,
    write_table,
)
from casetide.streaming import digest, ledger, live_tables, monitors, publishing
from casetide.streaming.runner import read_report_stream

Command = Callable[[SparkSession, Namespace], None]

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

STORE_READERS = {
    "statistics": live_tables.read_statistics,
    "corrected-counts": lambda spark, path: CorrectedCountsStore(spark, path).read(),
    "refreshed-statistics": lambda spark, path: IncrementalStatisticsStore(
        spark, path
    ).read(),
    "change-log": lambda spark, path: IncrementalStatisticsStore(
        spark, path
    ).log.read(),
    "closed-windows": publishing.read_rolling_report,
    "deduplicated-daily": live_tables.read_deduplicated_daily,
    "latest-status": live_tables.read_latest_status,
    "late-reports": monitors.read_late_reports,
    "alerts": monitors.read_incidence_alerts,
    "ledger": ledger.read_ledger,
    "loaded-reports": ledger.read_loaded_reports,
}

OPTIONS = {
    "input": {"required": True, "help": "feed CSV: a file, a folder or a glob"},
    "multiline": {"action": "store_true", "help": "quoted names may hold line breaks"},
    "same-layout": {
        "action": "store_true",
        "help": "all files have one header; saves a pass",
    },
    "header": {
        "type": lambda text: text.split(","),
        "default": list(FEED_HEADERS.values()),
        "help": "the header line of the arriving files",
    },
    "reports": {
        "required": True,
        "help": "folder in which Parquet files of reports arrive",
    },
    "inbox": {"required": True, "help": "folder of delivered CSV files"},
    "statistics": {"required": True, "help": "the statistics CSV"},
    "register": {"required": True, "help": "Parquet table of municipalities"},
    "corrections": {"required": True, "help": "Parquet table of corrections"},
    "tables": {"required": True, "help": "folder of Parquet tables"},
    "name": {"required": True, "help": "name of the query"},
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": [],
        "help": "the query's cut-off date or range, if it has one",
    },
    "output": {"required": True, "help": "folder to write"},
    "store": {"required": True, "help": "folder of the stored table"},
    "kind": {
        "required": True,
        "choices": STORE_READERS,
        "help": "what the store holds",
    },
    "change": {
        "required": True,
        "help": "name of this update; a name takes effect only once",
    },
    "run-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "date that names the run",
    },
    "includes": {
        "nargs": "+",
        "default": [],
        "help": "names of upserts still to come whose reports the archive holds already",
    },
    "progress": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "available-now": {
        "action": "store_true",
        "help": "stop after the files that are there",
    },
    "lateness-days": {"type": int, "default": 0, "help": "days to keep a window open"},
    "days": {"type": int, "default": WINDOW_DAYS, "help": "length of a window"},
    "period": {"type": int, "default": 1, "help": "days from one window to the next"},
    "municipalities": {
        "nargs": "+",
        "default": CHART_MUNICIPALITIES,
        "help": "names to chart",
    },
    "since": {
        "type": date.fromisoformat,
        "default": SECOND_WAVE_START,
        "help": "first chart date",
    },
    "first": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first window date",
    },
    "last": {"type": date.fromisoformat, "required": True, "help": "last window date"},
}
FEED_OPTIONS = ("input", "multiline", "same-layout")
CHART_OPTIONS = ("statistics", "output", "municipalities", "since", "multiline")
LIVE_OPTIONS = ("output", "progress", "available-now")

COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name that accepts the given ``OPTIONS``."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@command(*FEED_OPTIONS, "output", "days", "period")
def rolling_report(spark: SparkSession, args: Namespace) -> None:
    """Write a feed's sliding-window statistics as the 12-column CSV."""
    report.export_statistics(
        _read_feed_from_args(spark, args), args.output, args.days, args.period
    )


@command(*FEED_OPTIONS, "output")
def daily_export(spark: SparkSession, args: Namespace) -> None:
    """Write a feed's daily counts as the 6-column CSV."""
    report.export_daily_counts(_read_feed_from_args(spark, args), args.output)


@command(*FEED_OPTIONS, "output")
def load_reports(spark: SparkSession, args: Namespace) -> None:
    """Load a feed into the Parquet reports table used by the queries and streaming jobs."""
    reports_df = read_feed_as_table(spark, args.input, args.multiline, args.same_layout)
    write_table(reports_df, args.output)


@command("statistics", "output", "multiline")
def load_statistics(spark: SparkSession, args: Namespace) -> None:
    """Load a statistics CSV into a typed Parquet table."""
    charts.load_statistics(spark, args.statistics, args.output, args.multiline)


@command(*CHART_OPTIONS)
def wave_report(spark: SparkSession, args: Namespace) -> None:
    """Write chart series to CSV, including a standard deviation band and log-scaled values."""
    write_csv(charts.wave_report(spark, *_get_chart_args(args)), args.output)


@command(*CHART_OPTIONS)
def wave_report_long(spark: SparkSession, args: Namespace) -> None:
    """Write chart data to CSV in long format, with separate rows for cases and their mean."""
    write_csv(charts.wave_report_long(spark, *_get_chart_args(args)), args.output)


@command("input", "same-layout", *CHART_OPTIONS)
def feed_to_wave_report(spark: SparkSession, args: Namespace) -> None:
    """Write a feed's statistics CSV, then derive the chart series CSV from it."""
    series_df = charts.feed_to_wave_report(
        spark, args.input, *_get_chart_args(args), args.same_layout
    )
    write_csv(series_df, args.output)


@command("inbox", "output")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the delivered files that pass validation and list the rejected ones."""
    inbox.ingest(read_inbox(spark, args.inbox), args.output)


@command("inbox", "output")
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """List all unreadable files and invalid lines in the deliveries."""
    inbox.quarantine(read_inbox(spark, args.inbox), args.output)


@command("inbox", "output")
def inbox_report(spark: SparkSession, args: Namespace) -> None:
    """Write sliding-window statistics for the valid lines in the latest deliveries."""
    inbox.inbox_report(read_inbox(spark, args.inbox), args.output)


@command(*FEED_OPTIONS, "store", "change")
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert new reports into the stored statistics, replacing the affected windows."""
    StatisticsStore(spark, args.store).upsert(
        args.change, _read_feed_from_args(spark, args)
    )


@command(*FEED_OPTIONS, "store", "change", "first", "last", "includes")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the stored statistics for a range of window dates from the full feed."""
    store = StatisticsStore(spark, args.store)
    store.backfill(
        args.change,
        _read_feed_from_args(spark, args),
        args.first,
        args.last,
        args.includes,
    )


@command(*FEED_OPTIONS, "store")
def load_counts(spark: SparkSession, args: Namespace) -> None:
    """Store a feed's daily counts so that corrections can be applied later."""
    CorrectedCountsStore(spark, args.store).load(_read_feed_from_args(spark, args))


@command("corrections", "store", "change")
def correct(spark: SparkSession, args: Namespace) -> None:
    """Merge restatements and withdrawals into the stored daily counts."""
    corrections_df = fill_null_names(spark.read.parquet(args.corrections))
    CorrectedCountsStore(spark, args.store).correct(args.change, corrections_df)


@command(*FEED_OPTIONS, "corrections", "store", "run-date")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Load one run's reports and corrections, and log every changed window."""
    corrections_df = fill_null_names(spark.read.parquet(args.corrections))
    IncrementalStatisticsStore(spark, args.store).refresh(
        args.run_date, _read_feed_from_args(spark, args), corrections_df
    )


@command("statistics", "output", "multiline")
def audit_export(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a statistics CSV with its own daily counts, and list missing and incorrect rows."""
    release.audit_export(spark, args.statistics, args.output, args.multiline)


@command("tables", "output")
def weekly_release(spark: SparkSession, args: Namespace) -> None:
    """Write weekly counts as open data, with small counts suppressed."""
    tables = case_reports(spark, args.tables), municipalities(spark, args.tables)
    release.release_weekly_counts(*tables, args.output)


@command("kind", "store", "output")
def export_store(spark: SparkSession, args: Namespace) -> None:
    """Export the current snapshot of a stored or streaming table as plain Parquet for other tools."""
    write_table(STORE_READERS[args.kind](spark, args.store), args.output)


@command("input", "header", "multiline", "days", "lateness-days", *LIVE_OPTIONS)
def stream_rolling_report(spark: SparkSession, args: Namespace) -> None:
    """Publish each window of a streaming feed once, when it closes."""
    feed_df = read_feed_stream(spark, args.input, args.header, args.multiline)
    window_options = {"days": args.days, "lateness_days": args.lateness_days}
    _run_streaming_query(
        publishing.start_rolling_report, feed_df, args, **window_options
    )


@command("reports", *LIVE_OPTIONS)
def stream_weekly_province_totals(spark: SparkSession, args: Namespace) -> None:
    """Publish final weekly totals per province, seven days after each week ends."""
    reports_df = read_report_stream(spark, args.reports)
    _run_streaming_query(publishing.start_weekly_province_totals, reports_df, args)


@command("reports", *LIVE_OPTIONS)
def stream_weekly_digest(spark: SparkSession, args: Namespace) -> None:
    """Stream closed windows into a second query that publishes each week's peak mean."""
    stream_args = args.output, args.progress, args.available_now
    means_query = digest.start_window_means(
        read_report_stream(spark, args.reports), *stream_args
    )
    if args.available_now:
        means_query.awaitTermination()
    peaks_query = digest.start_weekly_peaks(spark, *stream_args)
    # Poll both queries so that a failure in either one terminates the job.
    while not peaks_query.awaitTermination(1):
        means_query.awaitTermination(1)


@command("reports", *LIVE_OPTIONS)
def stream_statistics_upsert(spark: SparkSession, args: Namespace) -> None:
    """Maintain streaming window statistics, updating them as late reports arrive."""
    _run_streaming_query(
        live_tables.start_statistics_upsert,
        read_report_stream(spark, args.reports),
        args,
    )


@command("reports", *LIVE_OPTIONS)
def stream_deduplicated_daily(spark: SparkSession, args: Namespace) -> None:
    """Maintain streaming daily counts, deduplicating resent reports."""
    _run_streaming_query(
        live_tables.start_deduplicated_daily,
        read_report_stream(spark, args.reports),
        args,
    )


@command("reports", *LIVE_OPTIONS)
def stream_latest_status(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming table with the latest status of each municipality."""
    _run_streaming_query(
        live_tables.start_latest_status, read_report_stream(spark, args.reports), args
    )


@command("reports", *LIVE_OPTIONS)
def stream_late_reports(spark: SparkSession, args: Namespace) -> None:
    """Capture reports that arrive too late for some of their windows."""
    _run_streaming_query(
        monitors.start_late_reports, read_report_stream(spark, args.reports), args
    )


@command("reports", "register", *LIVE_OPTIONS)
def stream_incidence_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert when a municipality's 7-day incidence reaches the alert threshold."""
    reports_df = read_report_stream(spark, args.reports)
    register_df = spark.read.parquet(args.register)
    _run_streaming_query(
        monitors.start_incidence_alerts, reports_df, args, register=register_df
    )


@command("inbox", *LIVE_OPTIONS)
def stream_feed_ledger(spark: SparkSession, args: Namespace) -> None:
    """Monitor an inbox, load the valid files and record every validation result in a ledger."""
    paths = args.inbox, args.output, args.progress
    ledger.start_inbox_ledger(spark, *paths, args.available_now).awaitTermination()


@command("name", "tables", "dates", "output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables and write the result as Parquet."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(
            f"no query {args.name!r}; choose from {', '.join(sorted(queries))}"
        )
    query_fn = queries[args.name]
    date_params = get_date_parameters(query_fn)
    if args.dates and len(args.dates) != len(date_params):
        raise SystemExit(
            f"the dates that {args.name} takes: {', '.join(date_params) or 'none'}"
        )
    write_table(query_fn(spark, args.tables, *args.dates), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = ArgumentParser(prog="casetide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    args.run(_get_spark_session(), args)


def _get_spark_session() -> SparkSession:
    spark = SparkSession.builder.getOrCreate()
    sc = spark.sparkContext
    # In local mode, the default 200 shuffle partitions would write 200 state stores per micro-batch.
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


def _read_feed_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_feed(spark, args.input, args.multiline, args.same_layout)


def _get_chart_args(args: Namespace) -> tuple:
    return args.statistics, args.municipalities, args.since, args.multiline


def _run_streaming_query(
    start: Callable, stream_df: DataFrame, args: Namespace, **options
) -> None:
    streaming_query = start(
        stream_df,
        args.output,
        args.progress,
        available_now=args.available_now,
        **options,
    )
    streaming_query.awaitTermination()
