"""Load, check and publish a municipal population warehouse."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from censario.catalogue import JOBS, get_job_description
from censario.model import tables
from censario.model.feeds import FEEDS, Feed
from censario.model.vocabulary import CALENDAR_YEARS
from censario.plans.dashboard.sheets import publish_sheets
from censario.plans.exchange.export import sync_warehouse_to_database
from censario.plans.loading import corrections
from censario.plans.loading.by_download import parse_and_quarantine_downloads
from censario.plans.loading.facts import reprocess_quarantine
from censario.plans.loading.runner import LoadFailedError, run_loads
from censario.plans.loading.screening import KnownKeys
from censario.plans.loading.setup import validate_municipalities
from censario.plans.loading.variants import merge_variants
from censario.plans.quality.audit import describe_constraint_violations
from censario.plans.quality.comparison import diff_warehouses
from censario.session import build_session
from censario.sources import remote
from censario.sources.csv_feed import split_downloads, split_files
from censario.sources.extracts import publish_parquet
from censario.sources.inputs import InputReader
from censario.sources.jdbc import Database
from censario.sources.service import StatisticsService
from censario.sources.warehouse import Warehouse
from censario.streaming.current_table import STATE_BUCKETS
from censario.streaming.job import LandingZone
from censario.streaming.loading import ContinuousLoadJob

log = logging.getLogger("censario")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is _list_jobs:
        return _list_jobs()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(), args)
    except (LoadFailedError, PySparkException, OSError, ValueError) as error:
        log.error("%s", f"{error}: {error.__cause__}" if error.__cause__ else error)
        return 1


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Initialize the warehouse if needed and load the feeds into it."""
    inputs = InputReader(spark, args.inputs)
    warehouse = Warehouse(spark, args.warehouse, args.schema)
    validate_municipalities(
        warehouse, inputs.read(replace(tables.MUNICIPALITIES, is_external=True))
    )
    municipalities = inputs.read(tables.GAZETTEER)

    def read_feed(feed: Feed) -> DataFrame:
        if args.service:
            labels = feed.breakdown.service_codes if feed.breakdown else ()
            service = StatisticsService(
                args.service, labels_per_request=args.labels_per_request
            )
            raw_records = split_downloads(
                remote.download_dataset(service, feed.dataset, municipalities, labels)
            )
        elif args.csv:
            raw_records = split_files(spark, f"{args.csv}/{feed.dataset}", feed.dataset)
        else:
            return inputs.lines(feed)
        return parse_and_quarantine_downloads(
            warehouse, feed, raw_records, strict=args.strict
        )

    run_loads(
        warehouse,
        municipalities,
        read_feed,
        feeds=_select_feeds(args.feeds),
        years=range(args.first_year, args.last_year + 1),
        strict=args.strict,
        years_per_commit=args.years_per_commit,
    )
    return 0


def _follow(spark: SparkSession, args: argparse.Namespace) -> int:
    """Stream a feed from a landing zone into an initialized warehouse."""
    warehouse = Warehouse(spark, args.warehouse, args.schema)
    landing_zone = LandingZone(spark, args.inbox)
    (feed,) = _select_feeds([args.feed])
    landing_zone.check(feed.table)
    stream_dir = f"{warehouse.location}/streams/{feed.name}"
    job = ContinuousLoadJob(warehouse, stream_dir, feed, n_buckets=args.buckets)
    if args.every:
        job.start(landing_zone, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(landing_zone)
    return 0


def _release(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reprocess quarantined records whose year and municipality now exist in the warehouse."""
    warehouse = Warehouse(spark, args.warehouse, args.schema)
    known_keys = KnownKeys.stored_in(warehouse)
    warehouse.create(*tables.STAR_SCHEMA)
    for feed in _select_feeds(args.feeds):
        reprocess_quarantine(warehouse, feed, known_keys)
    return 0


def _correct(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply corrections that a regular load skips: backfill labels, merge revisions or reload a year."""
    warehouse, (feed,) = Warehouse(spark, args.warehouse, args.schema), _select_feeds(
        [args.feed]
    )
    feed_df = InputReader(spark, args.inputs).lines(feed)
    known_keys = KnownKeys.stored_in(warehouse)
    warehouse.create(feed.fact)
    if args.backfill:
        log.info("%d rows added", corrections.backfill_labels(warehouse, feed, feed_df))
    elif args.merge:
        log.info(
            "%d rows changed",
            corrections.merge_revisions(warehouse, feed, feed_df, known_keys),
        )
    else:
        corrections.reload_year(warehouse, feed, feed_df, known_keys, args.reload)
    return 0


def _merge_labels(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge spelling variants of age bands and birthplaces, along with their fact rows."""
    warehouse = Warehouse(spark, args.warehouse, args.schema)
    for fact in (tables.POPULATION_BY_AGE, tables.POPULATION_BY_BIRTHPLACE):
        warehouse.create(fact, fact.breakdown)
        merge_variants(warehouse, fact)
    return 0


def _compare(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the fact rows that differ between two warehouses, and fail if there are any."""
    diff_df = diff_warehouses(
        Warehouse(spark, args.warehouse).read, InputReader(spark, args.other).read
    )
    return _log_differences(publish_parquet(diff_df, args.output, "differences"))


def _log_differences(diff_df: DataFrame) -> int:
    counts = sorted(diff_df.groupBy("fact_table", "status").count().collect())
    for fact, status, n_keys in counts:
        log.error("%s: %d keys are %s", fact, n_keys, status)
    return 1 if counts else 0


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate the warehouse's constraints, and fail if any is violated."""
    warehouse = Warehouse(spark, args.warehouse)
    violations = describe_constraint_violations(
        {table: warehouse.read(table) for table in tables.STAR_SCHEMA}
    )
    for violation in violations:
        log.error(violation)
    return 1 if violations else 0


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the data for the dashboard's seven sheets."""
    warehouse = Warehouse(spark, args.warehouse)
    publish_sheets(warehouse, args.output, args.focus, args.peers, args.hide_years)
    return 0


def _mirror(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append missing warehouse rows to a SQL database, and fail if any differences remain."""
    properties = (
        json.loads(Path(args.properties).read_text()) if args.properties else {}
    )
    warehouse = Warehouse(spark, args.warehouse)
    database = Database(spark, args.url, properties)
    for name, n_rows in sync_warehouse_to_database(warehouse, database).items():
        log.info("%s: %d rows added", name, n_rows)
    return _log_differences(diff_warehouses(warehouse.read, database.read))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a registered job on a warehouse, an input directory or both, without modifying them."""
    if not (input_dirs := [path for path in (args.warehouse, args.inputs) if path]):
        raise ValueError("give --warehouse, --inputs or both")
    result = JOBS[args.job](spark, input_dirs)
    if args.output:
        publish_parquet(result, args.output, args.job)
    else:
        result.show(truncate=False)
    return 0


def _list_jobs() -> int:
    """List the jobs that can be run by name."""
    for name, job in JOBS.items():
        print(f"{name:<31} {get_job_description(job)}")
    return 0


def _select_feeds(names: Sequence[str]) -> list[Feed]:
    return [feed for feed in FEEDS if feed.name in names]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="censario", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    path_help = {
        "inputs": "the folder of input tables, each named NAME.parquet",
        "warehouse": "the warehouse's location",
        "inbox": "the folder in which Parquet files land, one subfolder per feed",
        "other": "the location of a restored or migrated warehouse",
        "output": "the folder to write to",
    }

    def add_command(name: str, handler, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, help=path_help[option])
        return subparser

    feed_names = [feed.name for feed in FEEDS]
    load = add_command("load", _load, "inputs", "warehouse")
    source_group = load.add_mutually_exclusive_group()
    source_group.add_argument(
        "--service", help="fetch the feeds from the service at this base address"
    )
    source_group.add_argument(
        "--csv", help="read the feeds from CSV files, one subfolder per dataset"
    )
    load.add_argument(
        "--first-year", type=int, default=CALENDAR_YEARS[0], help="of the calendar"
    )
    load.add_argument(
        "--last-year", type=int, default=CALENDAR_YEARS[-1], help="of the calendar"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail a feed that has invalid lines"
    )
    load.add_argument(
        "--years-per-commit", type=int, help="write a backfill in instalments"
    )
    load.add_argument(
        "--labels-per-request", type=int, help="divide requests by label as well"
    )

    follow = add_command("follow", _follow, "inbox", "warehouse")
    follow.add_argument(
        "feed", choices=[feed.name for feed in FEEDS if not feed.breakdown]
    )
    follow.add_argument(
        "--every", help='keep running, with a batch this often, e.g. "5 minutes"'
    )
    follow.add_argument(
        "--buckets", type=int, default=STATE_BUCKETS, help="of the state, per year"
    )

    correct = add_command("correct", _correct, "inputs", "warehouse")
    correct.add_argument("feed", choices=feed_names)
    mode_group = correct.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--backfill", action="store_true", help="add labels that came late"
    )
    mode_group.add_argument(
        "--merge", action="store_true", help="store the newest figures"
    )
    mode_group.add_argument(
        "--reload", type=int, metavar="YEAR", help="replace this year"
    )
    merge_labels = add_command("merge-labels", _merge_labels, "warehouse")

    release = add_command("release", _release, "warehouse")
    for write_parser in (load, release):
        write_parser.add_argument(
            "--feeds", nargs="*", choices=feed_names, default=feed_names, metavar="FEED"
        )
    for write_parser in (load, follow, release, correct, merge_labels):
        write_parser.add_argument(
            "--schema", help="also declare the tables in this catalog schema"
        )

    add_command("audit", _audit, "warehouse")
    add_command("compare", _compare, "warehouse", "other", "output")

    dashboard = add_command("dashboard", _dashboard, "warehouse", "output")
    dashboard.add_argument(
        "--focus", required=True, help="the municipality in the headlines"
    )
    dashboard.add_argument(
        "--peers", nargs="*", default=[], help="those shown beside it"
    )
    dashboard.add_argument(
        "--hide-years", nargs="*", type=int, default=[], help="on growth sheet"
    )

    mirror = add_command("mirror", _mirror, "warehouse")
    mirror.add_argument("--url", required=True, help="the database's JDBC address")
    mirror.add_argument(
        "--properties", help="a JSON file with the user, password and the like"
    )

    run = add_command("run", _run_job)
    for option in ("warehouse", "inputs"):
        run.add_argument(f"--{option}", help=path_help[option])
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )

    add_command("jobs", _list_jobs)
    return parser
