"""Bulk-load a batch of event files in atomic chunks, followed by its summary files.

The result is equivalent to committing the chunks sequentially under a unique constraint on
`event_id`. It is computed in parallel, since only chunks that share an ID depend on each other.
"""

import logging
from functools import partial
from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from playtrail.errors import InputError
from playtrail.functions.numbers import floor_div
from playtrail.ingest.events import (
    build_file_report,
    read_event_files,
    define_report_table,
    find_duplicate_id_rows,
)
from playtrail.ingest.summaries import (
    SUMMARY_TABLES,
    load_deliveries,
    read_summary_files,
)
from playtrail.operators.graph import connected_components
from playtrail.operators.grouping import first_per_key, union_by_name
from playtrail.operators.joins import lookup
from playtrail.schemas import EVENTS, Table
from playtrail.session import run_concurrently, create_small_dataframe
from playtrail.sources.csv_files import CsvFiles, find_csv
from playtrail.sources.database import Target
from playtrail.sources.scratch import materialize

log = logging.getLogger(__name__)

CHUNK_ROWS = 100_000
CHUNK = ("source_file", "chunk_no")

FAILED_CHUNKS = Table(
    "failed_event_chunks",
    {
        "source_file": "string",
        "chunk_no": "bigint",
        "row_count": "bigint",
        "row_id": "bigint",
        "reason": "string",
    },
    key=CHUNK,
)

CHUNK_REPORT = define_report_table(
    "event_chunk_report", "chunks", "failed_chunks", "rows_loaded"
)


def with_chunk_no(df: DataFrame, chunk_rows: int) -> DataFrame:
    """Add a 1-based `chunk_no` within each file, derived from the file's 1-based `row_id`."""
    if chunk_rows < 1:
        raise InputError("a chunk must hold at least one row")
    return df.withColumn("chunk_no", floor_div(col("row_id") - 1, chunk_rows) + 1)


def failed_chunks(events: DataFrame) -> DataFrame:
    """Return the chunks that fail to load, each with a `reason` and the offending `row_id`.

    A chunk fails if it contains an invalid row, a duplicate ID, or an ID loaded by an earlier
    chunk. IDs in failed chunks do not block later chunks.
    """
    duplicates = find_duplicate_id_rows(events)
    chunk_event_ids = duplicates.groupBy(*CHUNK, "event_id").agg(
        count("*").alias("copies"), F.max("row_id").alias("row_id")
    )
    chunk_event_ids = materialize(chunk_event_ids, "shared-ids")
    in_chunk_dupes = chunk_event_ids.where(col("copies") > 1).withColumn(
        "reason", lit("event_id twice in chunk")
    )
    errors = union_by_name([events.where(isnotnull("reason")), in_chunk_dupes]).select(
        *CHUNK, "row_id", "reason"
    )
    invalid_chunks = first_per_key(errors, CHUNK, ["row_id"])

    blocked = _find_conflicting_chunks(
        lookup(chunk_event_ids, invalid_chunks, CHUNK, "left_anti")
    )
    return union_by_name(
        [invalid_chunks, blocked.withColumn("reason", lit("event_id already loaded"))]
    )


def _find_conflicting_chunks(chunk_event_ids: DataFrame) -> DataFrame:
    """Return the otherwise valid chunks that contain an ID loaded by an earlier chunk.

    A chunk with the first occurrence of all its IDs always loads and blocks every other chunk
    containing them. This usually resolves all conflicts. Any remaining chunks form dependency chains.
    """
    chunk_event_ids = chunk_event_ids.select(
        struct(*CHUNK).alias("chunk"), "event_id", "row_id"
    )
    first_chunks = chunk_event_ids.groupBy("event_id").agg(
        F.min("chunk").alias("first")
    )
    occurrences = materialize(
        lookup(chunk_event_ids, first_chunks, ["event_id"]), "chunk-claims"
    )
    duplicates = occurrences.where(col("chunk") != col("first"))
    dependents = duplicates.select(
        col("chunk").alias("first"), lit(True).alias("may_fail")
    ).distinct()
    conflict_row_id = F.min(when(isnull("may_fail"), col("row_id"))).alias("row_id")
    outcomes = materialize(
        lookup(duplicates, dependents, ["first"]).groupBy("chunk").agg(conflict_row_id),
        "fates",
    )
    blocked = outcomes.where(isnotnull("row_id"))
    unresolved = outcomes.where(isnull("row_id"))
    if not unresolved.isEmpty():
        unresolved_ids = lookup(
            occurrences.drop("first"),
            unresolved.select("chunk"),
            ["chunk"],
            "left_semi",
        )
        blocked = blocked.unionByName(_resolve_conflict_chains(unresolved_ids))
    return blocked.select("chunk.*", "row_id")


def _resolve_conflict_chains(chunk_event_ids: DataFrame) -> DataFrame:
    """Find the blocked chunks in each connected component with a single pass in load order.

    IDs shared by the same set of chunks collapse into one conflict group (`contest`), so the pass
    reads a few rows per chunk instead of every event. Finding the components takes a logarithmic
    number of steps, even for long chains.
    """
    hash_parts = (bit_xor(xxhash64(lit(seed), "chunk")) for seed in (1, 2))
    conflict_groups = chunk_event_ids.groupBy("event_id").agg(
        concat_ws(":", *hash_parts).alias("contest"), F.min("chunk").alias("first")
    )
    memberships = lookup(chunk_event_ids, conflict_groups, ["event_id"]).groupBy(
        col("chunk").alias("node"), "contest", "first"
    )
    memberships = materialize(
        memberships.agg(F.min("row_id").alias("row_id")), "contests"
    )
    edges = memberships.select("node", "first").toDF("source", "target")

    def resolve_component(component_pdf: pd.DataFrame) -> pd.DataFrame:
        loaded_groups, blocked = set(), []
        sorted_rows = component_pdf.sort_values([*CHUNK, "row_id"]).itertuples()
        for chunk, rows in groupby(sorted_rows, attrgetter(*CHUNK)):
            row_id_by_group = {row.contest: row.row_id for row in rows}
            if conflicts := loaded_groups.intersection(row_id_by_group):
                blocked.append(
                    (*chunk, min(row_id_by_group[group] for group in conflicts))
                )
            else:
                loaded_groups.update(row_id_by_group)
        return pd.DataFrame(blocked, columns=[*CHUNK, "row_id"])

    return (
        connected_components(memberships, edges)
        .select("component", "node.*", "contest", "row_id")
        .groupBy("component")
        .applyInPandas(
            resolve_component, "source_file string, chunk_no bigint, row_id bigint"
        )
        .select(struct(*CHUNK).alias("chunk"), "row_id")
    )


def load_event_chunks(batch: CsvFiles, target: Target, chunk_rows: int) -> DataFrame:
    """Overwrite the event table with the valid chunks and record failed chunks with their reason.

    Stores and returns the rows read, chunks, failed chunks and rows loaded per file and in total.
    """
    events = with_chunk_no(batch.rows, chunk_rows)
    chunk_sizes = events.groupBy(*CHUNK).agg(count("*").alias("row_count"))
    chunks = materialize(lookup(chunk_sizes, failed_chunks(events), CHUNK), "chunks")
    has_failed = isnotnull("reason")

    failed_df = chunks.where(has_failed)
    target.replace(FAILED_CHUNKS, failed_df)
    target.replace(EVENTS, lookup(events, failed_df, CHUNK, "left_anti"))
    if failed_count := target.count(FAILED_CHUNKS):
        log.warning(
            "%d chunks were not loaded; see %s", failed_count, FAILED_CHUNKS.name
        )

    counts = chunks.select(
        "source_file",
        lit(1).alias("chunks"),
        has_failed.cast("int").alias("failed_chunks"),
        when(~has_failed, col("row_count")).alias("rows_loaded"),
    )
    return target.store(CHUNK_REPORT, build_file_report(batch, counts))


def load_event_dataset(
    spark: SparkSession,
    data_dir: str,
    target: Target,
    chunk_rows: int = CHUNK_ROWS,
    skip_events: bool = False,
) -> DataFrame:
    """Load a directory's event files in chunks, then its heatmap and engagement files.

    Nothing is written if a file is missing or an event file has the wrong header. A summary file
    may have multiple versions, such as dated ones, which are loaded in filename order.
    Returns the report from `load_event_chunks`, or an empty report if `skip_events` is set.
    """

    def load_events() -> DataFrame:
        if skip_events:
            return create_small_dataframe(spark, CHUNK_REPORT.columns)
        return load_event_chunks(read_event_files(spark, data_dir), target, chunk_rows)

    # Validate the summaries concurrently with the event load, but write them only after it succeeds.
    read_tasks = [
        partial(
            read_summary_files,
            spark,
            find_csv(spark, data_dir, f"{table.name}*"),
            table,
        )
        for table in SUMMARY_TABLES
    ]
    report, *summaries = run_concurrently(spark, [load_events, *read_tasks])
    run_concurrently(
        spark, (partial(load_deliveries, summary, target) for summary in summaries)
    )
    return report
