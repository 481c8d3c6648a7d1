"""The command line, one command per job, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.alignment import union_aligned
from flagfall.plans.archive import archive_trips
from flagfall.plans.compaction import compact_raw
from flagfall.plans.corrections import MergeConflictError, apply_corrections
from flagfall.plans.extract import FIRST_MONTH, extract_plan
from flagfall.plans.monthly import run_monthly
from flagfall.plans.raw_load import load_raw, next_load_timestamp
from flagfall.plans.rollback import roll_back_load
from flagfall.plans.staging import bootstrap_warehouse, backfill_months, preview_rebuild
from flagfall.plans.transform import report_on_staging, run_transform
from flagfall.quality.not_null import DataTestError, require_not_null
from flagfall.registry import get_registered_queries
from flagfall.reports.views import VIEWS, define_views, read_period
from flagfall.schema import RAW_SCHEMA, TRIP_SCHEMA
from flagfall.session import build_session
from flagfall.sources.landing import LandingFolder
from flagfall.sources.warehouse import FINAL, RAW, STAGING, Warehouse
from flagfall.streaming import aggregates, daily_close, ingest, spells
from flagfall.streaming.follow import stream_landing_files
from flagfall.streaming.runner import drain, file_stream

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# The streaming jobs that read raw rows.
STREAMS = {
    "staging": ingest.upsert_staging,
    "distinct": ingest.keep_distinct_trips,
    "refunds": ingest.match_refunds,
    "reports": aggregates.keep_reports,
    "quality": aggregates.monitor_quality,
    "demand": aggregates.keep_zone_demand,
    "spells": spells.track_busy_spells,
    "close": daily_close.close_days,
}
# The tables that gain partitions with every batch.
LEDGER_TABLES = (
    (RAW, "distinct_trips"),
    (STAGING, "charge_ledger"),
    (STAGING, "refund_ledger"),
    (STAGING, "summary_ledger"),
    (STAGING, "late_trips"),
    (FINAL, "daily_postings"),
)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _read_landed_trips(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layouts = LandingFolder(spark, args.landing).layouts()
    if not layouts:
        raise FileNotFoundError(f"{args.landing} holds no Parquet file")
    return union_aligned(layouts, TRIP_SCHEMA)


def plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the monthly files that are due and say which must still be fetched."""
    listing = LandingFolder(spark, args.landing).listing()
    return extract_plan(listing, args.first_month, args.run_date).orderBy("file_month")


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load, stage, test and define the views, or finish a run that stopped."""
    landing = LandingFolder(spark, args.landing)
    return run_monthly(
        _get_warehouse(spark, args),
        landing,
        args.load_time,
        args.run_id,
        reload=args.reload,
    )


def migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a warehouse from a raw table that was exported as Parquet, keeping its stamps."""
    bootstrap_warehouse(_get_warehouse(spark, args), spark.read.parquet(args.source))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the landed files' unseen trips to raw, and do nothing else."""
    load_raw(
        _get_warehouse(spark, args),
        LandingFolder(spark, args.landing).layouts(),
        args.load_time,
        evolve=args.evolve,
    )


def transform(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update staging from raw, test it and define the views."""
    return run_transform(_get_warehouse(spark, args), full_refresh=args.full_refresh)


def preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the staging rows that a full refresh would add or remove, and change nothing."""
    return preview_rebuild(_get_warehouse(spark, args))


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the not-null tests on staging and fail if any does."""
    require_not_null(_get_warehouse(spark, args).staging.read())


def correct(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the landed trips into staging and count the rows set aside so far."""
    landed = _read_landed_trips(spark, args)
    set_aside = apply_corrections(
        _get_warehouse(spark, args),
        landed,
        args.load_time,
        fail_on_conflict=args.strict,
    )
    return set_aside.read().groupBy("reason").count()


def backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild chosen pickup months of staging from the landed files."""
    report = backfill_months(
        _get_warehouse(spark, args),
        _read_landed_trips(spark, args),
        args.months,
        args.load_time,
    )
    return report.orderBy("pickup_month")


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite raw without its exact copies."""
    compact_raw(_get_warehouse(spark, args))


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the trips picked up before a cutoff to the archives of raw and staging."""
    archive_trips(_get_warehouse(spark, args), args.cutoff)


def rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take one load out of raw and staging, and bring back the trips that it replaced."""
    roll_back_load(_get_warehouse(spark, args), args.stamp)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Let a streaming job handle the files of raw rows that have arrived since it last ran."""
    job = STREAMS[args.job]
    raw = file_stream(
        spark,
        args.source,
        RAW_SCHEMA,
        args.state_partitions or aggregates.STATE_PARTITIONS.get(job),
    )
    drain(job(_get_warehouse(spark, args), raw))


def follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Carry the landed files that this command has not yet seen into raw and staging, whatever their layouts."""
    warehouse = _get_warehouse(spark, args)
    landing = LandingFolder(spark, args.landing)
    drain(
        stream_landing_files(
            warehouse, landing, lambda _: next_load_timestamp(warehouse, args.load_time)
        )
    )
    return report_on_staging(warehouse)


def fold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join the many batches of the tables that streams and summaries only append to."""
    warehouse = _get_warehouse(spark, args)
    for layer, name in LEDGER_TABLES:
        warehouse.table(layer, name).fold()


def split(spark: SparkSession, args: argparse.Namespace) -> None:
    """From now on store staging's days apart, so that a corrected trip rewrites its day and not its month."""
    _get_warehouse(spark, args).split_staging_by_day()


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of replaced and dropped rows, one per line, for a retention job."""
    for table in _get_warehouse(spark, args).register_tables():
        for folder in table.unused_folders():
            print(folder)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read one of the standing reports, over all days or a period."""
    return read_period(
        _get_warehouse(spark, args), args.view, args.first_day, args.last_day
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query over the warehouse. The final layer's views and tables need no namespace."""
    warehouse = _get_warehouse(spark, args)
    warehouse.register_tables()
    define_views(warehouse)
    warehouse.use(FINAL)
    return spark.sql(args.statement)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of tables."""
    return get_registered_queries()[args.query](spark, args.tables)


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="folder of the stored layers"
    )
    stored.add_argument(
        "--name",
        default="trips",
        help="prefix of the layers' namespaces (default: %(default)s)",
    )
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing", required=True, help="folder of monthly Parquet files"
    )
    loading = argparse.ArgumentParser(add_help=False, parents=[stored, landing])
    loading.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="stamp for the rows (default: now in UTC)",
    )
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--source", required=True, help="Parquet files with the raw table's columns"
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    result.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="N",
        help="otherwise print N rows (default: 50)",
    )

    parser = argparse.ArgumentParser(
        prog="flagfall", description="Layered taxi trip analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            parents=shared,
        )
        added.set_defaults(command=command)
        return added

    planning = add(plan, landing, result)
    planning.add_argument(
        "--first-month", type=_month, default=FIRST_MONTH, metavar="YYYY-MM"
    )
    planning.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        metavar="YYYY-MM-DD",
    )
    running = add(run, loading, result)
    running.add_argument(
        "--run-id", help="repeating a run under its id loads nothing twice"
    )
    running.add_argument(
        "--reload",
        action="store_true",
        help="also read the files that earlier runs loaded",
    )
    add(migrate, stored, source)
    add(load, loading).add_argument(
        "--evolve", action="store_true", help="add the files' new columns to raw"
    )
    add(transform, stored, result).add_argument(
        "--full-refresh", action="store_true", help="rebuild staging"
    )
    add(preview, stored, result)
    add(check, stored)
    add(correct, loading, result).add_argument(
        "--strict", action="store_true", help="refuse conflicting rows"
    )
    add(backfill, loading, result).add_argument(
        "months", type=_month, nargs="+", metavar="YYYY-MM"
    )
    add(compact, stored)
    add(archive, stored).add_argument(
        "cutoff", type=datetime.fromisoformat, metavar="YYYY-MM-DD"
    )
    add(rollback, stored).add_argument(
        "stamp", type=datetime.fromisoformat, help="the load's time"
    )
    streaming = add(stream, stored, source)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="most tasks for a new checkpoint's state",
    )
    add(follow, loading, result)
    add(fold, stored)
    add(split, stored)
    add(unused, stored)
    reporting = add(report, stored, result)
    reporting.add_argument("view", choices=VIEWS)
    for end in ("--first-day", "--last-day"):
        reporting.add_argument(end, type=date.fromisoformat, metavar="YYYY-MM-DD")
    add(sql, stored, result).add_argument("statement")
    querying = add(query, result)
    querying.add_argument(
        "query",
        choices=sorted(get_registered_queries()),
        metavar="QUERY",
        help="one of %(choices)s",
    )
    querying.add_argument(
        "--tables",
        required=True,
        help="folder that holds raw_trips.parquet and the other tables",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    try:
        rows = args.command(spark or build_session(), args)
    except (DataTestError, MergeConflictError, FileNotFoundError) as error:
        print(f"flagfall: {error}", file=sys.stderr)
        return 1
    if rows is not None and args.output:
        rows.write.parquet(args.output)
    elif rows is not None:
        rows.show(args.show, truncate=False)
    return 0
