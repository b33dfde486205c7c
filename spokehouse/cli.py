"""Ingest bike-share feeds, build the warehouse, and run data quality checks and reports.

Timestamps are ISO 8601 and default to UTC. The exit status is 0 on success, 1 if the job
failed, 2 for a usage error, and 3 if the job completed but a poll or a check failed.
"""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.clock import as_utc
from spokehouse.models.staging import stage_snapshots
from spokehouse.plans import build, gates, history, incremental, ingest, quality
from spokehouse.plans.warehouse import LAYOUTS, Warehouse, open_sources
from spokehouse.queries.catalog import all_queries
from spokehouse.session import build_session, local_session, materialize
from spokehouse.sources import fetch
from spokehouse.sources.raw import RawFolder, Sources
from spokehouse.sources.schemas import OPTIONAL_TABLES
from spokehouse.sources.table import MissingTableError
from spokehouse.streaming import hourly, landing, monitoring
from spokehouse.streaming.runner import Stream

log = logging.getLogger(__name__)

EXIT_CHECK_FAILED = 3
POLL_MINUTES = 20

FEEDS = {"stations": ingest.STATION_FEED, "weather": ingest.WEATHER_FEED}
STREAMS = {
    "station_ingest": partial(landing.ingest_polls, feed=ingest.STATION_FEED),
    "weather_ingest": partial(landing.ingest_polls, feed=ingest.WEATHER_FEED),
    "reading_dedup": landing.deduplicate_readings,
    "reading_upsert": landing.upsert_readings,
    "docked_hourly": hourly.docked_hourly,
    "moved_hourly": hourly.moved_hourly,
    "rides_with_weather": hourly.rides_with_weather,
    "station_status": monitoring.station_status,
    "status_changes": monitoring.status_changes,
    "feed_silence": monitoring.feed_silence,
}


def run_fetch(spark: SparkSession, args: Namespace) -> int:
    """Poll every listed network once and append the responses to the raw folder."""
    networks = fetch.read_networks(spark, args.networks)
    requests = {"station_polls": fetch.build_station_requests(networks)}
    if args.weather_url:
        requests["weather_polls"] = fetch.build_weather_requests(
            networks, args.weather_url
        )
    reports = []
    status = F.nvl2("error", F.lit("failed"), F.lit("ok")).alias("status")
    for name, feed_requests in requests.items():
        polls = materialize(fetch.fetch_polls(feed_requests, args.tries), name)
        _open_raw_folder(spark, args).append(name, polls.drop("error"))
        reports.append(
            polls.select(F.lit(name).alias("feed"), "network_id", status, "error")
        )
    return _report_exit_status(reduce(DataFrame.union, reports), "failed")


def run_import(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap raw tables from historical snapshots and weather; refresh tickets and depots."""
    warehouse = _open_warehouse(spark, args)
    raw_folder = _open_raw_folder(spark, args)
    for name in build.SOURCES:
        if raw_folder.has(name) or not warehouse.has(name):
            ingest.import_history(warehouse, name, raw_folder.read(name))
    for name in filter(raw_folder.has, OPTIONAL_TABLES):
        warehouse[name].replace(raw_folder.read(name))


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest pending polls or batches into the warehouse's raw tables."""
    warehouse = _open_warehouse(spark, args)
    raw_folder = _open_raw_folder(spark, args)
    if args.feed == "batches":
        ingest.ingest_batches(warehouse, raw_folder.read("station_batches", args.since))
    else:
        feed = FEEDS[args.feed]
        report = ingest.ingest_polls(
            warehouse, feed, raw_folder.read(feed.polls, args.since)
        )
        print(json.dumps(asdict(report)))


def run_cycle(spark: SparkSession, args: Namespace) -> None:
    """Ingest pending station polls, then rebuild the current-status table."""
    polls = _open_raw_folder(spark, args).read("station_polls", args.since)
    print(
        json.dumps(asdict(build.run_polling_cycle(_open_warehouse(spark, args), polls)))
    )


def run_build(spark: SparkSession, args: Namespace) -> None:
    """Refresh the hourly and dashboard tables."""
    stores = _open_warehouse(spark, args), _resolve_sources(spark, args)
    build.Build(*stores, args.as_of, args.full_refresh, args.exact_rides).run(
        args.select
    )


def run_gated_build(spark: SparkSession, args: Namespace) -> int:
    """Rebuild and test all models, blocking downstream updates for networks that fail a test."""
    report = gates.build_with_gates(
        _open_warehouse(spark, args), _resolve_sources(spark, args), args.as_of
    )
    return _report_exit_status(report, "failed")


def run_tests(spark: SparkSession, args: Namespace) -> int:
    """Run the declared data tests and store their report."""
    warehouse = _open_warehouse(spark, args)
    docked_table = warehouse["bikes_docked_hourly"]
    docked_hourly = docked_table.read() if docked_table.exists() else None
    models = quality.get_models_to_test(_resolve_sources(spark, args), docked_hourly)
    if args.store_failures:
        warehouse.publish("failed_check_rows", quality.failed_check_rows(models))
    return _report_exit_status(
        warehouse.publish("test_report", quality.run_checks(models)), "fail"
    )


def run_freshness(spark: SparkSession, args: Namespace) -> int:
    """Check source freshness for each network and store the report."""
    report = quality.source_freshness(_resolve_sources(spark, args), args.as_of)
    return _report_exit_status(
        _open_warehouse(spark, args).publish("freshness_report", report), "error"
    )


def run_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Record new and changed stations in the SCD Type 2 history."""
    history.snapshot_stations(
        _open_warehouse(spark, args), _resolve_sources(spark, args), args.run_time
    )


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the complete station history from all snapshots."""
    snapshots = stage_snapshots(_resolve_sources(spark, args).read("station_snapshot"))
    history.backfill_station_history(_open_warehouse(spark, args), snapshots)


def run_repair(spark: SparkSession, args: Namespace) -> None:
    """Repair hourly station aggregates for late-arriving snapshots outside the lookback window."""
    table = _open_warehouse(spark, args)["bikes_docked_hourly"]
    snapshots = _resolve_sources(spark, args).read("station_snapshot")
    changes = incremental.repair_docked_hours(table, snapshots, args.loaded_since)
    changes.groupBy("change_kind").count().show()


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until all available data is processed, or indefinitely."""
    interval = timedelta(minutes=args.every) if args.every else None
    STREAMS[args.job](
        Stream(
            args.job,
            _open_raw_folder(spark, args),
            _open_warehouse(spark, args),
            interval,
        )
    )


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one query on a raw folder or a warehouse, and print or save its result."""
    query = all_queries()[args.name]
    options = {"as_of": args.as_of, "warehouse": args.warehouse}
    options["train_until"] = args.train_until or as_utc(args.as_of.date()) - timedelta(
        weeks=1
    )
    query_params = inspect.signature(query).parameters
    query_kwargs = {
        name: value for name, value in options.items() if name in query_params
    }
    if "as_of" in query_kwargs:
        log.info("Reporting as of %s", args.as_of.isoformat(timespec="seconds"))
    _write_output(query(spark, args.data, **query_kwargs), args)


def run_show(spark: SparkSession, args: Namespace) -> None:
    """Print or export a stored table in its serving sort order."""
    _write_output(_open_warehouse(spark, args)[args.table].serve(), args)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the stored tables and the staging views."""
    build.register_views(_open_warehouse(spark, args))
    _write_output(spark.sql(args.statement), args)


def run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List paths no longer referenced by any table. Run between jobs; nothing is deleted."""
    for path in _open_warehouse(spark, args).superseded_paths():
        print(path)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _open_raw_folder(spark: SparkSession, args: Namespace) -> RawFolder:
    return RawFolder(spark, args.raw, args.raw_format)


def _resolve_sources(spark: SparkSession, args: Namespace) -> Sources:
    return (
        open_sources(spark, args.raw, args.raw_format)
        if args.raw
        else _open_warehouse(spark, args)
    )


def _report_exit_status(report: DataFrame, failure_status: str) -> int:
    """Print a report's status counts and any failing rows, and return the exit status."""
    counts = dict(report.groupBy("status").count().collect())
    print(json.dumps(counts, sort_keys=True))
    if failure_status not in counts:
        return 0
    report.where(F.col("status") == failure_status).show(truncate=False)
    return EXIT_CHECK_FAILED


def _write_output(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.save(
            args.output, args.output_format, mode="error", header=True, timeZone="UTC"
        )
    else:
        df.show(args.rows, truncate=40)


def timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def model(pattern: str) -> str:
    build.select_models([pattern])
    return pattern


def _shared_options() -> dict[str, ArgumentParser]:
    groups = {
        name: ArgumentParser(add_help=False)
        for name in ("warehouse", "inbox", "sources", "as_of", "since", "output")
    }
    groups["warehouse"].add_argument(
        "--warehouse", required=True, help="folder of stored tables"
    )
    groups["inbox"].add_argument("--raw", required=True, help="folder of raw files")
    groups["sources"].add_argument(
        "--raw", help="raw tables to read instead of the warehouse's"
    )
    for name in ("inbox", "sources"):
        formats = ["parquet", "orc", "json"]
        groups[name].add_argument("--raw-format", choices=formats, default="parquet")
    groups["as_of"].add_argument(
        "--as-of",
        type=timestamp,
        default=datetime.now(UTC),
        help="report time; by default now",
    )
    groups["since"].add_argument(
        "--since", type=timestamp, help="skip what was delivered earlier"
    )
    groups["output"].add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    groups["output"].add_argument(
        "--output", help="new folder to write the whole result to"
    )
    groups["output"].add_argument(
        "--output-format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )
    return groups


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spokehouse", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="tune for one machine; not under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = _shared_options()

    def add_command(name: str, run: Callable, *option_groups: str) -> Callable:
        parents = [shared[group] for group in option_groups]
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        sub.set_defaults(run=run)
        return sub.add_argument

    add_arg = add_command("fetch", run_fetch, "inbox")
    add_arg(
        "--networks",
        required=True,
        help="CSV: network_id, stations_url, latitude, longitude",
    )
    add_arg(
        "--weather-url", help="address of the weather service; without it, no weather"
    )
    add_arg(
        "--tries", type=int, default=5, help="how often to ask before giving a poll up"
    )

    add_command("import", run_import, "inbox", "warehouse")
    add_arg = add_command("ingest", run_ingest, "inbox", "warehouse", "since")
    add_arg("feed", choices=[*FEEDS, "batches"])
    add_command("cycle", run_cycle, "inbox", "warehouse", "since")

    add_arg = add_command("build", run_build, "warehouse", "sources", "as_of")
    select_help = f"any of {', '.join(build.PUBLISHED)}; +name adds its inputs, name+ its dependants"
    add_arg(
        "--select", type=model, nargs="+", default=[], metavar="MODEL", help=select_help
    )
    add_arg("--full-refresh", action="store_true", help="ignore what is stored")
    add_arg(
        "--exact-rides",
        action="store_true",
        help="avoid the undercount at the lookback's edge",
    )

    add_command("gated-build", run_gated_build, "warehouse", "sources", "as_of")
    add_arg = add_command("test", run_tests, "warehouse", "sources")
    add_arg("--store-failures", action="store_true", help="also store the failing rows")
    add_command("freshness", run_freshness, "warehouse", "sources", "as_of")

    add_arg = add_command("snapshot", run_snapshot, "warehouse", "sources")
    time_help = "by default now; give several to catch up on missed runs"
    add_arg(
        "--run-time",
        type=timestamp,
        nargs="+",
        default=[datetime.now(UTC)],
        help=time_help,
    )
    add_command("backfill", run_backfill, "warehouse", "sources")
    add_arg = add_command("repair", run_repair, "warehouse", "sources")
    add_arg(
        "--loaded-since", type=timestamp, required=True, help="time of the last repair"
    )

    add_arg = add_command("stream", run_stream, "inbox", "warehouse")
    add_arg("job", choices=STREAMS)
    every_help = (
        f"keep running, with a batch every so many minutes; {POLL_MINUTES} if not said"
    )
    add_arg(
        "--every",
        type=float,
        nargs="?",
        const=POLL_MINUTES,
        metavar="MINUTES",
        help=every_help,
    )

    add_arg = add_command("query", run_query, "as_of", "output")
    add_arg("name", choices=all_queries(), metavar="name", help="one of %(choices)s")
    add_arg(
        "--data", required=True, help="folder of raw Parquet tables, or a warehouse"
    )
    add_arg(
        "--warehouse",
        help="where to keep the outlooks, targets, profiles or log it stores",
    )
    add_arg(
        "--train-until",
        type=timestamp,
        help="start of a backtest; by default a week ago",
    )
    add_arg = add_command("show", run_show, "warehouse", "output")
    add_arg("table", choices=LAYOUTS, metavar="table", help="one of %(choices)s")
    add_arg = add_command("sql", run_sql, "warehouse", "output")
    add_arg("statement")
    add_command("superseded", run_superseded, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status, creating a session if ``spark`` is omitted."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    spark = spark or (local_session(args.cores) if args.cores else build_session())
    try:
        return args.run(spark, args) or 0
    except (MissingTableError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
