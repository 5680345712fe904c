"""Batch subcommands: loads, publishing, backfills and the daily job."""

import datetime as dt
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtrail import schemas
from playtrail.cli.options import (
    DATA_DIR_OPTION,
    SESSION_GAP_OPTION,
    PLATFORMS_OPTION,
    TARGET_OPTIONS,
    TOPIC_OPTIONS,
    WAREHOUSE_OPTION,
    Option,
    key_value_option,
    target_from_args,
    topic_from_args,
)
from playtrail.errors import ConstraintError, InputError
from playtrail.functions.clock import DateRange, start_of_day, add_seconds, utc_date
from playtrail.ingest import catalog, chunks, events, platforms, summaries
from playtrail.ingest.publish import publish_csv
from playtrail.jobs import discover_dataset_jobs, with_settings
from playtrail.models.scoring import SAVED_MODELS
from playtrail.operators.sessions import SESSION_GAP_SEC
from playtrail.plans.daily import refresh_daily_metrics
from playtrail.plans.movies import enrich_movie_metadata, stored_catalog
from playtrail.plans.sessions import build_sessions_table, upsert_sessions
from playtrail.schemas import (
    EVENTS,
    MOVIE_LINKS,
    MOVIE_METADATA,
    MOVIES,
    SESSIONS_STAGING,
)
from playtrail.sources.csv_files import find_files
from playtrail.sources.database import Database
from playtrail.sources.dataset import read_input
from playtrail.sources.topics import FolderTopic
from playtrail.sources.warehouse import Warehouse

_SUMMARY_TABLES = {table.name: table for table in summaries.SUMMARY_TABLES}
_CSV_OPTION = Option(
    "--csv", "a plain or gzip CSV file, or a glob pattern", required=True
)
_SHARED_TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}
_DATE_OPTIONS = (
    Option("--first-day", "the first date, as YYYY-MM-DD", type=dt.date.fromisoformat),
    Option("--last-day", "the last date, as YYYY-MM-DD", type=dt.date.fromisoformat),
)
_OUTPUT_OPTION = Option("--output", "a new folder for the result, as Parquet")
_MAX_DISPLAY_ROWS = 100


def _show(report: DataFrame) -> None:
    """Print the first rows. Catalog and event loads also write their full report to the target."""
    report.orderBy(report.columns[0]).show(_MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _date_range_from_args(args: Namespace) -> DateRange | None:
    return (
        DateRange.of(args.first_day, args.last_day)
        if args.first_day or args.last_day
        else None
    )


def _read_events(
    warehouse: Warehouse, dates: DateRange | None, gap_sec: int
) -> DataFrame:
    """Read the events table, pruning partitions too old to affect the sessions in `dates`."""
    warehouse.require(EVENTS)
    if not dates:
        return warehouse.read(EVENTS)
    first_date = utc_date(add_seconds(start_of_day(dates.first), -gap_sec))
    return warehouse.read(EVENTS, col("event_date") >= first_date)


def load_catalog(spark: SparkSession, args: Namespace) -> None:
    """Load movies.csv, links.csv, tags.csv and ratings.csv."""
    _show(catalog.load_catalog(spark, args.data_dir, target_from_args(spark, args)))


def load_dataset(spark: SparkSession, args: Namespace) -> None:
    """Load event files in all-or-nothing chunks, then the two summary files."""
    data_dir = args.data_dir
    target = target_from_args(spark, args)
    _show(
        chunks.load_event_dataset(
            spark, data_dir, target, args.chunk_rows, args.skip_events
        )
    )


def load_events(spark: SparkSession, args: Namespace) -> None:
    """Load event files with row-level validation, quarantining invalid and duplicate rows."""
    load = events.append_event_files if args.append else events.load_events_quarantined
    _show(load(spark, args.data_dir, target_from_args(spark, args)))


def load_summary(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a summary table from an input file, if the file passes validation."""
    paths = find_files(spark, args.csv)
    table = _SUMMARY_TABLES[args.table]
    report = summaries.load_summary_files(
        spark, paths, table, target_from_args(spark, args)
    )
    _show(report)
    if report.filter("is_valid").isEmpty():
        raise ConstraintError(
            f"{table.name} is unchanged, because no delivery is valid"
        )


def load_platforms(spark: SparkSession, args: Namespace) -> None:
    """Normalize a dataset's platform events to the standard event schema."""
    raw_events = read_input(spark, args.data_dir, "platform_events")
    platforms.load_platform_events(
        raw_events, target_from_args(spark, args), args.platforms
    )


def replay_platforms(spark: SparkSession, args: Namespace) -> None:
    """Reprocess rejected platform events, loading those that --platforms now maps."""
    target = target_from_args(spark, args)
    platforms.replay_rejected_events(target, args.platforms)
    _show(target.read(platforms.REPLAY_REPORT))


def load_metadata(spark: SparkSession, args: Namespace) -> None:
    """Enrich the loaded movies with a dataset's fetched metadata."""
    warehouse = Warehouse(spark, args.warehouse)
    fetches = read_input(spark, args.data_dir, "metadata_fetches")
    enriched = enrich_movie_metadata(
        warehouse.read(MOVIES), warehouse.read(MOVIE_LINKS), fetches
    )
    warehouse.replace(MOVIE_METADATA, enriched)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the rows of CSV files as JSON messages keyed by user."""
    publish_csv(spark, args.csv, topic_from_args(args))


def close_topic(spark: SparkSession, args: Namespace) -> None:
    """Mark a folder topic as closed so that its consumers flush their open sessions."""
    FolderTopic(args.topic).close(spark)


def backfill_sessions(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the sessions table from the loaded events, in full or for a date range."""
    warehouse = Warehouse(spark, args.warehouse)
    dates = _date_range_from_args(args)
    events_df = _read_events(warehouse, dates, args.gap_sec)
    catalog_df = stored_catalog(warehouse)
    build_sessions_table(events_df, catalog_df, warehouse, args.gap_sec, dates)


def promote_staging(spark: SparkSession, args: Namespace) -> None:
    """Upsert staged sessions from --target into the sessions table in --warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    staged = target_from_args(spark, args).read(SESSIONS_STAGING)
    upsert_sessions(staged, stored_catalog(warehouse), warehouse)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Recompute genre trend, ranking and retention for a date range (default: yesterday)."""
    warehouse = Warehouse(spark, args.warehouse)
    dates = DateRange.of(args.first_day, args.last_day)
    events_df = _read_events(warehouse, dates, SESSION_GAP_SEC)
    _show(refresh_daily_metrics(events_df, stored_catalog(warehouse), warehouse, dates))


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a --warehouse table, or a date range of a daily table, to the --target database."""
    table = _SHARED_TABLES[args.table]
    database = target_from_args(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    if not isinstance(database, Database):
        raise InputError("--target must be a JDBC URL")
    warehouse.require(table)
    if dates := _date_range_from_args(args):
        database.replace_dates(table, warehouse.read(table), dates)
    else:
        database.replace(table, warehouse.read(table))


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a dataset's event log with a model that a named job has saved in --warehouse."""
    events_df = read_input(spark, args.data_dir, "viewing_events")
    _write_or_show(
        SAVED_MODELS[args.model].score(events_df, Warehouse(spark, args.warehouse)),
        args,
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a named job on a dataset and preview the result, or write it in full to --output."""
    settings = dict(args.set)
    if args.warehouse:
        settings["target"] = args.warehouse
    _write_or_show(
        with_settings(discover_dataset_jobs()[args.job], settings)(
            spark, args.data_dir
        ),
        args,
    )


COMMANDS = {
    load_catalog: [DATA_DIR_OPTION, *TARGET_OPTIONS],
    load_dataset: [
        DATA_DIR_OPTION,
        *TARGET_OPTIONS,
        Option(
            "--chunk-rows",
            "rows that fail together",
            type=int,
            default=chunks.CHUNK_ROWS,
        ),
        Option("--skip-events", "load the summary files only", action="store_true"),
    ],
    load_events: [
        DATA_DIR_OPTION,
        *TARGET_OPTIONS,
        Option(
            "--append",
            "add new events instead of replacing the table",
            action="store_true",
        ),
    ],
    load_summary: [
        Option("table", "the table to replace", choices=_SUMMARY_TABLES),
        _CSV_OPTION,
        *TARGET_OPTIONS,
    ],
    load_platforms: [DATA_DIR_OPTION, *TARGET_OPTIONS, PLATFORMS_OPTION],
    replay_platforms: [*TARGET_OPTIONS, PLATFORMS_OPTION],
    load_metadata: [DATA_DIR_OPTION, WAREHOUSE_OPTION],
    publish: [_CSV_OPTION, *TOPIC_OPTIONS],
    close_topic: [Option("--topic", "the folder", required=True)],
    backfill_sessions: [WAREHOUSE_OPTION, SESSION_GAP_OPTION, *_DATE_OPTIONS],
    promote_staging: [*TARGET_OPTIONS, WAREHOUSE_OPTION],
    daily: [WAREHOUSE_OPTION, *_DATE_OPTIONS],
    export: [
        Option(
            "table",
            "the table to copy",
            choices=sorted(_SHARED_TABLES),
            metavar="TABLE",
        ),
        WAREHOUSE_OPTION,
        *TARGET_OPTIONS,
        *_DATE_OPTIONS,
    ],
    score: [
        Option("model", "what to score", choices=SAVED_MODELS),
        DATA_DIR_OPTION,
        WAREHOUSE_OPTION,
        _OUTPUT_OPTION,
    ],
    run: [
        Option(
            "job",
            "a name from --list-jobs",
            choices=sorted(discover_dataset_jobs()),
            metavar="JOB",
        ),
        DATA_DIR_OPTION,
        _OUTPUT_OPTION,
        Option(
            "--warehouse", "where to keep the tables and models that the job stores"
        ),
        key_value_option(
            "--set", "one of the settings that --list-jobs shows for the job"
        ),
    ],
}
