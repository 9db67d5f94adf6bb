"""Command-line interface for the full pipeline, single stages, SQL exports, jobs and streams."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from haulsight.jobs import JOBS, TOPICS, get_job_summary, writes_tables
from haulsight.maintenance.compaction import compact
from haulsight.maintenance.releases import current_figures, publish_version
from haulsight.plans.analyse import analyse
from haulsight.plans.export import export_dashboard, export_query
from haulsight.plans.extra_columns import transform_with_extras
from haulsight.plans.ingest import ingest, ingest_snapshots, staged_sources
from haulsight.plans.run import run_stages
from haulsight.plans.transform import count_month_folders, transform
from haulsight.plans.validate import ValidationFailed, validate
from haulsight.session import build_session, temporary_steps
from haulsight.sources.csv_records import Notation
from haulsight.sources.tables import read_sources, discover_sources
from haulsight.sources.versions import Versions
from haulsight.sources.warehouse import MissingTableError, Warehouse
from haulsight.streaming import duty, incidents, register, speeding, trips
from haulsight.streaming.files import watch_raw_folder
from haulsight.streaming.runner import StreamJob, read_feed

STREAMS = {
    "land_trips": trips.LANDING_STREAM,
    "quality_monitor": trips.QUALITY_MONITOR_STREAM,
    "score_trips": trips.SCORING_STREAM,
    "factor_ranking": trips.LIVE_RANKING_STREAM,
    "speeding_windows": speeding.WINDOWS_STREAM,
    "speeding_alerts": speeding.ALERTS_STREAM,
    "match_incidents": incidents.MATCHING_STREAM,
    "incident_totals": incidents.SEVERITY_TOTALS_STREAM,
    "driver_sessions": duty.SESSIONS_STREAM,
    "current_drivers": register.CURRENT_DRIVERS_STREAM,
}

OPTIONS = {
    "--raw": {
        "required": True,
        "help": "folder of CSV files, or of numbered deliveries of them",
    },
    "--data": {
        "required": True,
        "help": "folder of Parquet tables, or the output of a load",
    },
    "--inbox": {
        "required": True,
        "help": "folder with a subfolder of Parquet files per feed",
    },
    "--output": {"required": True, "help": "folder of the stored tables"},
    "--text-ids": {"action": "store_true", "help": "ids are text, such as T-0042"},
    "--date-format": {"help": "Spark pattern of the dates, if it is not yyyy-MM-dd"},
    "--multi-line": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--text-dates": {
        "action": "store_true",
        "help": "leave dates to 'transform --extras'",
    },
    "--extras": {
        "action": "store_true",
        "help": "keep extra columns and infer their types",
    },
    "--strict": {"action": "store_true", "help": "stop if a check fails"},
    "--fresh": {
        "action": "store_true",
        "help": "start over and don't resume a stopped run",
    },
    "--snapshots": {
        "action": "store_true",
        "help": "load only each source's newest file",
    },
    "--every": {
        "help": "keep running with this trigger, such as '1 minute'; else catch up once"
    },
    "--name": {"default": "query", "help": "folder of the export"},
    "--show": {"type": int, "default": 70, "help": "number of result rows to print"},
    "query": {"help": "Spark SQL over the stored tables"},
    "job": {
        "choices": JOBS,
        "metavar": "job",
        "help": "one of those that 'jobs' lists",
    },
    "stream": {"choices": STREAMS},
}
RAW_INPUT_OPTIONS = ("--raw", "--text-ids", "--date-format", "--multi-line")
COMMANDS = {
    "run": (
        "ingest, validate, transform and analyse",
        *RAW_INPUT_OPTIONS,
        "--strict",
        "--fresh",
        "--show",
    ),
    "ingest": (
        "stage CSV files",
        *RAW_INPUT_OPTIONS,
        "--text-dates",
        "--snapshots",
        "--show",
    ),
    "validate": ("check the staged tables", "--strict", "--show"),
    "transform": ("build the analytical table", "--extras", "--show"),
    "analyse": ("rank the risk factors and store the report", "--show"),
    "export": ("write the dashboard's CSV files", "--show"),
    "sql": ("export a query's result as CSV", "query", "--name", "--show"),
    "job": (
        "run one job and store its tables or its result",
        "job",
        "--data",
        "--show",
    ),
    "follow": (
        "run a stream over arriving messages",
        "stream",
        "--inbox",
        "--data",
        "--every",
    ),
    "compact": ("merge the small files of the landed trips", "--show"),
    "publish": ("make a data folder's sources the current version", "--data", "--show"),
    "take-back": ("make the version before it current again", "--show"),
    "watch": ("stage CSV files as they arrive", "--raw", "--every"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "haulsight", description="Find what drives incidents."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")
    for name, (summary, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary)
        for option in ("--output", *options):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _parse_raw_options(args: argparse.Namespace) -> tuple[str, Notation]:
    dialect_args = {
        name: value for name, value in vars(args).items() if name in Notation._fields
    }
    return args.raw, Notation(**dialect_args)


def run_batch(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a batch command and return the DataFrame to display."""
    spark = warehouse.spark
    match args.command:
        case "run":
            return run_stages(
                warehouse,
                *_parse_raw_options(args),
                strict=args.strict,
                resume=not args.fresh,
            )
        case "ingest":
            return (ingest_snapshots if args.snapshots else ingest)(
                warehouse, *_parse_raw_options(args)
            )
        case "validate":
            return validate(
                warehouse, discover_sources(spark, warehouse.root), args.strict
            )
        case "transform" if args.extras:
            return transform_with_extras(warehouse)
        case "transform":
            return count_month_folders(transform(warehouse, staged_sources(warehouse)))
        case "analyse":
            return analyse(warehouse)
        case "export":
            return export_dashboard(warehouse)
        case "sql":
            return export_query(warehouse, args.query, args.name)
        case "compact":
            compact(trips.get_landed_table(warehouse))
            return count_month_folders(trips.landed_trips(warehouse))
        case "publish":
            publish_version(warehouse, read_sources(spark, args.data))
            return current_figures(warehouse)
        case "take-back":
            Versions(warehouse).take_back()
            return current_figures(warehouse)
    job = JOBS[args.job]
    if writes_tables(job):
        return job(spark, args.data, output_dir=warehouse.root)
    return warehouse.replace(args.job, job(spark, args.data))


def prepare_stream(warehouse: Warehouse, args: argparse.Namespace) -> StreamJob:
    """Build the streaming job for a `watch` or `follow` command without starting it."""
    if args.command == "watch":
        return watch_raw_folder(warehouse, args.raw)
    spark = warehouse.spark
    stream = STREAMS[args.stream]
    feeds = [read_feed(spark, f"{args.inbox}/{feed}", feed) for feed in stream.feeds]
    return stream.prepare(warehouse, feeds, args.data)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for topic, jobs in TOPICS.items():
            print(
                topic,
                *(f"  {job.__name__:30}{get_job_summary(job)}" for job in jobs),
                "",
                sep="\n",
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("haulsight").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.output)
    try:
        if args.command not in ("follow", "watch"):
            with temporary_steps(warehouse.spark):
                run_batch(warehouse, args).show(args.show, truncate=60)
        elif args.every:
            prepare_stream(warehouse, args).start(
                processingTime=args.every
            ).awaitTermination()
        else:
            prepare_stream(warehouse, args).catch_up()
    except (FileNotFoundError, MissingTableError, ValidationFailed) as error:
        print(f"haulsight: {error}", file=sys.stderr)
        return 1
    return 0
