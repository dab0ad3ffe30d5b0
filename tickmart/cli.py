"""CLI for the market-data jobs: collect data, build the warehouse, maintain live tables and run queries."""

import argparse
import inspect
import logging
import os
import signal
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from importlib import import_module
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tickmart.ingest.assets import parse_asset_lines, read_asset_lines
from tickmart.ingest.collector import CollectorSettings, run_collector
from tickmart.ingest.raw_store import BATCH_INTERVAL_SECONDS, RawStore
from tickmart.marts.dashboard import build_panels, what_if
from tickmart.marts.staging import deduplicate_trades
from tickmart.plans.backfill import archive_frames, backfill_trades
from tickmart.plans.catalog import register_raw_tables, register_warehouse
from tickmart.plans.compaction import compact_trades
from tickmart.plans.reconciliation import audit, ticks_as_of_last_load, repair
from tickmart.plans.retention import RETENTION_DAYS, RetainedTicks
from tickmart.plans.warehouse import Sources, Warehouse, query_live
from tickmart.session import get_session
from tickmart.sources.dataset import (
    DEFAULT_BATCH_BYTES,
    validate_append_only_source,
    read_files,
    stream_files,
)
from tickmart.sources.sinks import run_streams_until_stopped
from tickmart.sources.table import Table
from tickmart.streaming.advisor import LiveAdvisor
from tickmart.streaming.alerts import TICKS_PER_RANGE, PriceAlerts, TargetBreaches
from tickmart.streaming.dedup import UniqueTrades
from tickmart.streaming.feed_health import FeedHealth
from tickmart.streaming.live_table import REFRESH_SECONDS
from tickmart.streaming.windows import LiveBars, SlidingActivity, TradeBursts

QUERY_PACKAGES = (
    "ingest",
    "marts",
    "plans",
    "quality",
    "analytics",
    "streaming",
    "learning",
)

# Job name -> (job class, streaming inputs, static inputs).
LIVE_JOBS = {
    "bars": (LiveBars, ["trades"], []),
    "activity": (SlidingActivity, ["trades"], []),
    "bursts": (TradeBursts, ["trades"], []),
    "unique-trades": (UniqueTrades, ["trades"], []),
    "alerts": (PriceAlerts, ["trades"], []),
    "advisor": (LiveAdvisor, ["trades", "targets", "recommendations"], []),
    "breaches": (TargetBreaches, ["frames"], ["targets"]),
    "feed-health": (FeedHealth, ["frames"], []),
}
LIVE_INPUTS = {
    "trades": "raw_trades",
    "targets": "raw_price_targets",
    "recommendations": "raw_recommendations",
    "frames": "feed_frames",
}

_MISSING_SOURCES_MESSAGE = "give --data, or --raw with --assets"


class UsageError(Exception):
    """Raised when command-line options are missing or invalid."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("tickmart").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except UsageError as error:
        parser.error(str(error))


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules by name. Each takes a session and a dataset path."""
    modules = [
        import_module(f"tickmart.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _collect(options: argparse.Namespace) -> None:
    """Load analyst data for watched stocks, then ingest trades for watched symbols until stopped."""
    try:
        settings = CollectorSettings(
            raw_root=options.raw,
            frames_path=options.frames,
            target_responses_path=options.target_responses,
            rating_responses_path=options.rating_responses,
            symbols=options.symbols,
            watchlists_path=options.watchlists,
            batch_interval=float(options.interval or BATCH_INTERVAL_SECONDS),
            file_format=options.format or "parquet",
            batch_bytes=int(options.batch_bytes or DEFAULT_BATCH_BYTES),
            batch_ticks=int(options.batch_size) if options.batch_size else None,
        )
    except ValueError as error:
        raise UsageError(error) from error
    run_collector(get_session(), settings, None if options.once else _stop_on_signal())


def _refresh(options: argparse.Namespace) -> int:
    """Run the daily build. The exit status is 1 if a quality check fails."""
    spark = get_session()
    sources = _resolve_sources(spark, options)
    if sources is None:
        raise UsageError(_MISSING_SOURCES_MESSAGE)
    warehouse = Warehouse(spark, options.warehouse, options.full_refresh)
    report = warehouse.refresh_with_retry(sources, options.retries, options.retry_delay)
    report.to_frame(spark).show(truncate=False)
    _update_catalog(spark, options)
    return 0 if report.succeeded else 1


def _reconcile(options: argparse.Namespace) -> int:
    """List days with mismatches between raw trades, the fact table and bars. The exit status is 1 if any remain."""
    spark = get_session()
    sources = _resolve_sources(spark, options)
    if sources is None:
        raise UsageError(_MISSING_SOURCES_MESSAGE)
    warehouse = Warehouse(spark, options.warehouse)
    findings = audit(warehouse, ticks_as_of_last_load(warehouse, sources.raw_trades))
    _write_or_show(findings.faulty_days(), options)
    if options.repair:
        repair(warehouse, findings)
        findings = audit(
            warehouse, ticks_as_of_last_load(warehouse, sources.raw_trades)
        )
    return 0 if findings.faulty_days().isEmpty() else 1


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query against an existing warehouse or directly against the raw tables."""
    spark = get_session()
    sources = _resolve_sources(spark, options)
    _update_catalog(spark, options)
    if options.warehouse:
        Warehouse(spark, options.warehouse).register_views(sources)
        _write_or_show(spark.sql(options.text), options)
    elif sources is not None:
        _write_or_show(query_live(sources, options.text), options)
    else:
        raise UsageError("give --warehouse, --data, or --raw with --assets")


def _what_if(options: argparse.Namespace) -> None:
    """Rank the assets in an existing warehouse for a budget and a target three-month return."""
    advice = Warehouse(get_session(), options.warehouse).read("mart_investment_advisor")
    _write_or_show(
        what_if(advice, options.budget, options.target_profit).orderBy("gain_rank"),
        options,
    )


def _dashboard(options: argparse.Namespace) -> None:
    """Show totals and hourly series for the given symbols and time range from an existing warehouse."""
    mart = Warehouse(get_session(), options.warehouse).tables["mart_ohlcv"]
    panels = build_panels(
        mart,
        [symbol.strip() for symbol in options.symbols.split(",")],
        options.start,
        options.end,
    )
    _write_or_show(
        panels.orderBy(panels["panel"].desc(), "symbol", "window_start"), options
    )


def _live(options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from raw rows or frames until stopped."""
    job_class, streaming_inputs, static_inputs = LIVE_JOBS[options.job]
    paths = vars(options)
    if missing := [
        f"--{name}" for name in streaming_inputs + static_inputs if not paths[name]
    ]:
        raise UsageError(f"{options.job} needs {', '.join(missing)}")
    spark = get_session()
    if job_class is PriceAlerts:
        job, batch_bytes = (
            PriceAlerts(spark, options.table, range_ticks=options.range_ticks),
            None,
        )
    else:
        job, batch_bytes = job_class(spark, options.table), options.batch_bytes
    for name in streaming_inputs:
        validate_append_only_source(
            spark, paths[name], f"{options.table}/_sources/{name}"
        )
    inputs = [
        stream_files(spark, paths[name], LIVE_INPUTS[name], batch_bytes=batch_bytes)
        for name in streaming_inputs
    ]
    inputs += [
        read_files(spark, paths[name], LIVE_INPUTS[name]) for name in static_inputs
    ]
    run_streams_until_stopped(
        [partial(job.start, *inputs)],
        options.interval,
        None if options.once else _stop_on_signal(),
    )


def _archive(options: argparse.Namespace) -> None:
    """Add landed frames to a JSON Lines archive partitioned by day."""
    archive_frames(
        read_files(get_session(), options.frames, "feed_frames"), options.archive
    )


def _backfill(options: argparse.Namespace) -> None:
    """Rebuild a trades table from the archive, in full or for selected days."""
    backfill_trades(get_session(), options.archive, options.table, options.day)


def _compact(options: argparse.Namespace) -> None:
    """Compact raw trades into large files sorted by symbol and time, in the raw store or a separate table."""
    if options.raw:
        RawStore(get_session(), options.raw).compact()
    elif options.input and options.table:
        compact_trades(
            read_files(get_session(), options.input, "raw_trades"), options.table
        )
    else:
        raise UsageError("give --raw, or --input with --table")


def _retain(options: argparse.Namespace) -> None:
    """Add a run's trades to a live table with bars and last prices, and archive expired days."""
    ticks = read_files(get_session(), options.input, "raw_trades")
    RetainedTicks(ticks.sparkSession, options.root, options.keep_days).add(
        ticks, options.number
    )


def _unused(options: argparse.Namespace) -> None:
    """List the paths in a table's directory that are not part of its published state."""
    for path in Table(get_session(), options.table).unused_paths():
        print(path)


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a dataset."""
    queries = discover_queries()
    if options.name not in queries:
        raise UsageError(f"unknown query {options.name}; see the list command")
    _write_or_show(queries[options.name](get_session(), options.data), options)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(function)}")


def _resolve_sources(
    spark: SparkSession, options: argparse.Namespace
) -> Sources | None:
    if options.data:
        sources = Sources.of_dataset(spark, options.data)
    elif options.raw and options.assets:
        assets = parse_asset_lines(read_asset_lines(spark, options.assets))
        sources = Sources.of_store(RawStore(spark, options.raw), assets)
    else:
        return None
    if options.trades:
        sources = sources._replace(raw_trades=Table(spark, options.trades).read())
    return (
        sources._replace(raw_trades=deduplicate_trades(sources.raw_trades))
        if options.drop_copies
        else sources
    )


def _update_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.catalog and options.raw:
        register_raw_tables(RawStore(spark, options.raw))
    if options.catalog and options.warehouse:
        register_warehouse(Warehouse(spark, options.warehouse))


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _stop_on_signal() -> Event:
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        run: Callable,
        *parents: argparse.ArgumentParser,
        **required_options: str,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "--data", help="dataset folder with the raw tables and the assets"
    )
    source_args.add_argument("--raw", help="folder of the collector's raw tables")
    source_args.add_argument("--assets", help="CSV asset list that goes with --raw")
    source_args.add_argument(
        "--trades", help="backfilled or compacted table to take the trades from instead"
    )
    source_args.add_argument(
        "--drop-copies",
        action="store_true",
        help="keep only the first row of each trade id",
    )
    source_args.add_argument(
        "--catalog",
        action="store_true",
        help="name the tables in the databases raw and analytics",
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder for the whole result as Parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    once_args = argparse.ArgumentParser(add_help=False)
    once_args.add_argument(
        "--once", action="store_true", help="catch up with what has landed, then exit"
    )

    collect = add_command("collect", _collect, once_args)
    for option, help_text in {
        "raw": "folder for the raw tables",
        "frames": "folder in which feed frames land",
        "target-responses": "landed price-target responses",
        "rating-responses": "landed recommendation responses",
        "symbols": "comma-separated symbols to watch, or * for all",
        "watchlists": "table of watchlists whose symbols to watch",
        "interval": "seconds between batches, 2 by default",
        "batch-bytes": "most bytes of landed files in a batch",
        "batch-size": "cut batches of this many ticks, in order of arrival",
        "format": "file format of the landed data, parquet by default",
    }.items():
        env_var = f"TICKMART_{option.upper().replace('-', '_')}"
        collect.add_argument(
            f"--{option}",
            default=os.environ.get(env_var),
            help=f"{help_text} (${env_var})",
        )

    refresh = add_command(
        "refresh", _refresh, source_args, warehouse="folder of the analytics tables"
    )
    refresh.add_argument(
        "--full-refresh",
        action="store_true",
        help="reload the fact instead of appending to it",
    )
    refresh.add_argument(
        "--retries", type=int, default=1, help="new attempts after a crash"
    )
    refresh.add_argument(
        "--retry-delay", type=float, default=300, help="seconds before a new attempt"
    )

    reconcile = add_command(
        "reconcile",
        _reconcile,
        source_args,
        output_args,
        warehouse="folder of the analytics tables",
    )
    reconcile.add_argument(
        "--repair",
        action="store_true",
        help="then mend the fact and the bars where they differ",
    )

    sql = add_command("sql", _sql, source_args, output_args)
    sql.add_argument("text")
    sql.add_argument("--warehouse", help="folder of the analytics tables")

    what_if_parser = add_command(
        "what-if", _what_if, output_args, warehouse="folder of the analytics tables"
    )
    what_if_parser.add_argument("--budget", type=float, required=True)
    what_if_parser.add_argument(
        "--target-profit", type=float, required=True, help="in percent"
    )

    filters = {
        "symbols": "comma-separated symbols",
        "start": "first instant, in UTC",
        "end": "instant after the last",
    }
    add_command(
        "dashboard",
        _dashboard,
        output_args,
        warehouse="folder of the analytics tables",
        **filters,
    )

    live = add_command("live", _live, once_args, table="folder of the live table")
    live.add_argument("job", choices=LIVE_JOBS)
    for option, table in LIVE_INPUTS.items():
        live.add_argument(f"--{option}", help=f"folder with rows like those of {table}")
    live.add_argument(
        "--interval",
        type=float,
        default=REFRESH_SECONDS,
        help="seconds between batches",
    )
    live.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="most bytes of files in a batch",
    )
    live.add_argument(
        "--range-ticks",
        type=int,
        default=TICKS_PER_RANGE,
        help="instead, for alerts: ticks per commit",
    )

    add_command(
        "archive", _archive, frames="landed frames", archive="folder of the archive"
    )
    backfill = add_command(
        "backfill",
        _backfill,
        archive="folder of the archive",
        table="folder of the trades table",
    )
    backfill.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="replace only this day; repeatable",
    )
    compact = add_command("compact", _compact)
    compact.add_argument(
        "--raw",
        help="folder of the collector's raw tables, whose readers then use the large files",
    )
    compact.add_argument("--input", help="any other raw trades")
    compact.add_argument(
        "--table", help="folder of the compacted table that goes with --input"
    )
    retain = add_command(
        "retain",
        _retain,
        input="the run's raw trades",
        root="folder of the live table and its archive",
    )
    retain.add_argument(
        "--number",
        type=int,
        required=True,
        help="ascending number of the run; a repeat adds nothing",
    )
    retain.add_argument("--keep-days", type=int, default=RETENTION_DAYS)
    add_command("unused", _unused, table="folder of a table")
    add_command("query", _query, output_args, data="dataset folder").add_argument(
        "name"
    )
    add_command("list", _list)
    return parser
