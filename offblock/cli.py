"""Command-line interface: ``python -m offblock <command>`` or ``spark-submit offblock/__main__.py <command>``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from offblock import plans
from offblock.config import (
    DEFAULT_HUB,
    DEFAULT_WINDOW,
    POLL_INTERVAL,
    SNAPSHOT_INTERVAL,
    WINDOWS,
    PaginationConfig,
    SnapshotSchedule,
    to_naive_utc,
    utc_now,
)
from offblock.jobs import etl, exports, extract, load, snapshots, summaries, views
from offblock.jobs.warehouse import Warehouse, init_warehouse
from offblock.operators import screens
from offblock.operators.base import enrich_flights
from offblock.operators.kpis import REPORT_SORT_ORDERS, sort_kpi_report, unified_kpis
from offblock.session import build_session
from offblock.sources.feed import LiveFeed, PollingConfig, RecordedFeed
from offblock.sources.inputs import read_path, stream_path
from offblock.streaming import ingest
from offblock.streaming.snapshots import Schedule, keep_snapshots, run_warehouse

ACCESS_KEY_ENV_VAR = "FLIGHT_FEED_ACCESS_KEY"

Arguments = argparse.Namespace


def _parse_timestamp(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_str_list(text: str) -> tuple[str, ...]:
    return tuple(item.strip() for item in text.split(","))


def _parse_int_list(text: str) -> tuple[int, ...]:
    return tuple(map(int, _parse_str_list(text)))


def _parse_sql_parameter(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the flight and KPI tables"},
    "--pages": {"required": True, "help": "Parquet path of landed feed responses"},
    "--records": {"required": True, "help": "Parquet path of raw feed records"},
    "--flights": {"required": True, "help": "Parquet path of flights"},
    "--kpi-metrics": {"required": True, "help": "Parquet path of KPI snapshots"},
    "--data": {"required": True, "help": "folder of input tables"},
    "--output": {"required": True, "help": "where to write the result"},
    "--url": {
        "required": True,
        "help": f"the feed's endpoint; the key is read from {ACCESS_KEY_ENV_VAR}",
    },
    "--recording": {
        "help": "Parquet path of landed responses that stand in for the feed"
    },
    "--dates": {
        "type": _parse_str_list,
        "default": (),
        "help": "flight dates to ask for, comma-separated (default: current)",
    },
    "--directions": {
        "type": _parse_int_list,
        "default": PaginationConfig.directions,
        "help": "0: departures, 1: arrivals, or 0,1",
    },
    "--hub": {
        "default": DEFAULT_HUB,
        "help": "the hub's airport code (default: %(default)s)",
    },
    "--as-of": {
        "type": _parse_timestamp,
        "help": "calculation time, ISO 8601 (default: now)",
    },
    "--start": {
        "type": _parse_timestamp,
        "required": True,
        "help": "first calculation time",
    },
    "--end": {
        "type": _parse_timestamp,
        "required": True,
        "help": "last calculation time",
    },
    "--stored-before": {
        "type": _parse_timestamp,
        "help": "leave out flights stored from this time on (default: none)",
    },
    "--every": {
        "type": _parse_seconds,
        "metavar": "SECONDS",
        "help": "interval (default: %(default)s)",
    },
    "--once": {"action": "store_true", "help": "make one pass, then stop"},
    "--files-per-batch": {
        "type": int,
        "help": "most files in one cycle (default: all that have landed)",
    },
    "--window": {"choices": WINDOWS, "default": DEFAULT_WINDOW},
    "--airline": {"help": "an airline code (default: all)"},
    "--text": {"help": "what the search page looks for"},
    "--sort": {
        "choices": screens.SCORECARD_SORT_COLUMNS,
        "default": "position",
        "help": "order of the rankings page",
    },
    "--order": {"choices": REPORT_SORT_ORDERS, "default": "metric"},
    "--page-size": {"type": int, "default": PaginationConfig.page_size},
    "--max-attempts": {"type": int, "default": PaginationConfig.max_attempts},
    "--max-pages": {
        "type": int,
        "help": "pages per direction; a poll cut off is reported (default: all)",
    },
    "--param": {
        "type": _parse_sql_parameter,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "binds :NAME",
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "rows to print (default: %(default)s)",
    },
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of printing"
    },
    "statement": {"help": f"Spark SQL over {views.BASE_VIEW} and {views.KPI_VIEW}"},
    "page": {"choices": screens.PAGE_BUILDERS},
    "name": {
        "choices": plans.catalog(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}


def run_init(spark: SparkSession, args: Arguments) -> None:
    """Create the warehouse and import existing flights and snapshots."""
    flights = read_path(spark, args.flights, "flights")
    kpi_metrics = read_path(spark, args.kpi_metrics, "kpi_metrics")
    print(
        init_warehouse(
            Warehouse(spark, args.warehouse), flights, kpi_metrics, args.as_of, args.hub
        )
    )


def run_extract(spark: SparkSession, args: Arguments) -> None:
    """Extract deduplicated raw records from landed pages into a new Parquet directory."""
    records, report = extract.extract_feed(
        _read_pages(spark, args), _build_pagination_config(args)
    )
    records.write.parquet(args.output)
    print(report)


def run_load_pages(spark: SparkSession, args: Arguments) -> None:
    """Append new flights from landed pages."""
    print(
        load.extract_and_load(
            Warehouse(spark, args.warehouse),
            _read_pages(spark, args),
            args.hub,
            _build_pagination_config(args),
        )
    )


def run_load_records(spark: SparkSession, args: Arguments) -> None:
    """Append new flights from raw records."""
    print(
        load.load_records(
            Warehouse(spark, args.warehouse), _read_records(spark, args), args.hub
        )
    )


def run_upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert the latest record for each flight into the flight table."""
    print(
        load.upsert_latest_state(
            Warehouse(spark, args.warehouse), _read_records(spark, args), args.hub
        )
    )


def run_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Append a snapshot of the current KPIs to the history table."""
    print(
        snapshots.snapshot_kpis(Warehouse(spark, args.warehouse), args.as_of, args.hub)
    )


def run_etl(spark: SparkSession, args: Arguments) -> None:
    """Poll the feed once or read landed pages, load the flights, publish the views and take a snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    if (
        sum(source is not None for source in (args.url, args.recording, args.pages))
        != 1
    ):
        raise ValueError("give one of --url, --recording and --pages")
    if args.pages and args.dates:
        raise ValueError("landed pages can't be asked for --dates")
    if args.pages:
        print(
            etl.run_etl(
                warehouse,
                _read_pages(spark, args),
                args.as_of,
                args.hub,
                _build_pagination_config(args),
            )
        )
        return
    feed = (
        _build_live_feed(spark, args)
        if args.url
        else RecordedFeed(read_path(spark, args.recording, "feed_pages"), args.hub)
    )
    print(etl.run_live_etl(warehouse, feed, args.as_of, _build_polling_config(args)))


def run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill historical rankings using point-in-time data."""
    table = snapshots.ranking_history_table(spark, args.output)
    schedule = SnapshotSchedule(args.start, args.end, args.every)
    print(
        f"{snapshots.backfill_rankings(_read_flights(spark, args), table, schedule, args.hub)} rows written"
    )


def run_rollup(spark: SparkSession, args: Arguments) -> None:
    """Refresh the daily punctuality rollup from the flight table."""
    flights = Warehouse(spark, args.warehouse).flights
    table = summaries.rollup_table(spark, args.output)
    print(
        f"{summaries.refresh_rollup(flights, table, args.stored_before, args.hub)} rows written"
    )


def run_shrink_history(spark: SparkSession, args: Arguments) -> None:
    """Write a compacted KPI history with one row per interval in which a value was unchanged."""
    history = Warehouse(spark, args.warehouse).kpi_metrics.read()
    print(
        f"{snapshots.compact_history(history, snapshots.compact_history_table(spark, args.output))} rows written"
    )


def run_export(spark: SparkSession, args: Arguments) -> None:
    """Export a window's leaderboard as a single CSV file."""
    exports.export_leaderboard(
        _read_flights(spark, args), args.output, args.as_of, args.window, args.hub
    )


def run_compact(spark: SparkSession, args: Arguments) -> None:
    """Copy the warehouse to a new directory, compacting small files and dropping superseded rows."""
    for path, row_count in (
        Warehouse(spark, args.warehouse).copy_to(args.output).items()
    ):
        print(f"{path}: {row_count} rows")


def run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Continuously ingest raw records from a landing directory."""
    records = stream_path(spark, args.records, "feed_records", args.files_per_batch)
    trigger_interval = None if args.once else args.every
    ingest.ingest_records(
        records, Warehouse(spark, args.warehouse), args.hub, trigger_interval
    ).awaitTermination()


def run_poll(spark: SparkSession, args: Arguments) -> None:
    """Continuously poll the remote feed and load its flights."""
    feed = _build_live_feed(spark, args, streaming=True)
    trigger_interval = None if args.once else args.every
    ingest.ingest_polls(
        feed,
        Warehouse(spark, args.warehouse),
        _build_polling_config(args),
        trigger_interval,
    ).awaitTermination()


def run_keep_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Take KPI snapshots on a schedule until stopped. With --records, also ingest records continuously."""
    warehouse = Warehouse(spark, args.warehouse)
    now = utc_now()
    schedule = Schedule(
        args.start or now - (now - datetime.min) % args.every, args.end, args.every
    )
    if args.records:
        run_warehouse(
            stream_path(spark, args.records, "feed_records"),
            warehouse,
            schedule,
            args.hub,
        )
    else:
        keep_snapshots(warehouse, schedule, args.hub)


def run_kpis(spark: SparkSession, args: Arguments) -> None:
    """Preview the unified KPIs."""
    flights = Warehouse(spark, args.warehouse).recent_flights(args.as_of)
    kpis = unified_kpis(enrich_flights(flights, args.hub), args.as_of)
    sort_kpi_report(kpis, args.order, first=args.rows).show(args.rows, truncate=False)


def run_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Print the tables of one dashboard page."""
    selection = screens.DashboardSelection(
        args.as_of, args.window, args.airline, args.hub, args.text, args.sort
    )
    flights = Warehouse(spark, args.warehouse).recent_flights(
        args.as_of, window=args.window
    )
    for title, table in screens.PAGE_BUILDERS[args.page](
        enrich_flights(flights, args.hub), selection
    ).items():
        print(title)
        table.show(args.rows, truncate=False)


def run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against the published views."""
    Warehouse(spark, args.warehouse).publish_views(args.as_of, args.hub)
    _save_or_show(views.query_views(spark, args.statement, **dict(args.param)), args)


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query against a directory of input tables."""
    query = plans.catalog()[args.name]
    query_kwargs = {
        name: vars(args)[name]
        for name in ("as_of", "hub")
        if name in inspect.signature(query).parameters
    }
    _save_or_show(query(spark, args.data, **query_kwargs), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace exposes the subcommand's handler as ``run``."""
    parser = argparse.ArgumentParser(
        prog="offblock", description="Airline punctuality analytics for a hub airport."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Arguments], None],
        options: str,
        **defaults: object,
    ) -> None:
        """Register a subcommand. Options in square brackets are made optional."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            flag = option.strip("[]")
            subparser.add_argument(
                flag, **_OPTIONS[flag] | ({} if flag == option else {"required": False})
            )
        subparser.set_defaults(run=handler, as_of=utc_now(), **defaults)

    paging_options = "--page-size --max-attempts --max-pages --directions"
    add_command("init", run_init, "--warehouse --flights --kpi-metrics --hub --as-of")
    add_command("extract", run_extract, f"--pages --output {paging_options}")
    add_command(
        "load-pages", run_load_pages, f"--warehouse --pages --hub {paging_options}"
    )
    add_command("load-records", run_load_records, "--warehouse --records --hub")
    add_command("upsert", run_upsert, "--warehouse --records --hub")
    add_command("snapshot", run_snapshot, "--warehouse --hub --as-of")
    add_command(
        "etl",
        run_etl,
        f"--warehouse [--url] [--recording] [--pages] --dates --hub --as-of {paging_options}",
    )
    add_command(
        "backfill",
        run_backfill,
        "--warehouse --output --start --end --every --hub",
        every=timedelta(days=1),
    )
    add_command("rollup", run_rollup, "--warehouse --output --stored-before --hub")
    add_command("shrink-history", run_shrink_history, "--warehouse --output")
    add_command("export", run_export, "--warehouse --output --window --hub --as-of")
    add_command("compact", run_compact, "--warehouse --output")
    add_command(
        "ingest",
        run_ingest,
        "--warehouse --records --hub --every --once --files-per-batch",
        every=POLL_INTERVAL,
    )
    add_command(
        "poll",
        run_poll,
        f"--warehouse --url --hub --dates --every --once {paging_options}",
        every=POLL_INTERVAL,
    )
    add_command(
        "keep-snapshots",
        run_keep_snapshots,
        "--warehouse [--records] [--start] [--end] --every --hub",
        every=SNAPSHOT_INTERVAL,
    )
    add_command("kpis", run_kpis, "--warehouse --order --rows --hub --as-of")
    add_command(
        "dashboard",
        run_dashboard,
        "page --warehouse --window --airline --text --sort --rows --hub --as-of",
    )
    add_command(
        "sql", run_sql, "statement --warehouse --param --rows --save --hub --as-of"
    )
    add_command("query", run_query, "name --data --rows --save --hub --as-of")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid input prints an error message and exits with status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("offblock").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileNotFoundError, IsADirectoryError) as error:
        raise SystemExit(f"offblock: {error}") from error


def _read_pages(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_path(spark, args.pages, "feed_pages")


def _read_records(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_path(spark, args.records, "feed_records")


def _read_flights(spark: SparkSession, args: Arguments) -> DataFrame:
    return Warehouse(spark, args.warehouse).read_flights()


def _build_pagination_config(args: Arguments) -> PaginationConfig:
    return PaginationConfig(
        args.page_size, args.max_attempts, args.max_pages or None, args.directions
    )


def _build_polling_config(args: Arguments) -> PollingConfig:
    return PollingConfig((args.hub,), args.dates, _build_pagination_config(args))


def _build_live_feed(
    spark: SparkSession, args: Arguments, streaming: bool = False
) -> LiveFeed:
    return LiveFeed(spark, args.url, os.environ.get(ACCESS_KEY_ENV_VAR, ""), streaming)


def _save_or_show(df: DataFrame, args: Arguments) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)
