"""Load the catalog: movies, their external IDs, and user tags and ratings.

Each input row gets the first matching outcome: `invalid` if a required value is missing or invalid,
`orphan` if it references no loaded movie, duplicate if an earlier row has the same key, else loaded.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)

from playtrail.functions.cells import blank_to_null, parse_cell
from playtrail.functions.clock import from_epoch
from playtrail.functions.payloads import encode_typed_payload
from playtrail.operators.grouping import first_per_key, union_by_name
from playtrail.operators.joins import lookup
from playtrail.schemas import MOVIE_LINKS, MOVIES, RATINGS, TAGS, Table
from playtrail.session import run_concurrently, create_small_dataframe
from playtrail.sources.csv_files import find_csv, read_csv
from playtrail.sources.database import Target
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize
from playtrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Placeholder that the catalog uses for an empty genre list.
NO_GENRES = "(no genres listed)"

CATALOG_REJECTS = Table(
    "catalog_rejects",
    {
        "table_name": "string",
        "row_id": "bigint",
        "outcome": "string",
        "reason": "string",
        "raw_row": "string",
    },
    key=("table_name", "row_id"),
)

CATALOG_REPORT = Table(
    "catalog_load_report",
    {
        "table_name": "string",
        "rows_read": "bigint",
        "invalid_rows": "bigint",
        "orphan_rows": "bigint",
        "duplicate_rows": "bigint",
        "loaded_rows": "bigint",
    },
    key=("table_name",),
)


def _movie_values() -> dict[str, Column]:
    genres = blank_to_null(col("genres"))
    genre_list = when(genres == NO_GENRES, array()).otherwise(split(genres, r"\|"))
    return {
        "title": blank_to_null(col("title")),
        "genres": genres,
        "genre_list": genre_list,
    }


def _link_values() -> dict[str, Column]:
    return {name: blank_to_null(col(name)) for name in ("imdb_id", "tmdb_id")}


def _tag_values() -> dict[str, Column]:
    return {"tag": blank_to_null(col("tag")), "tagged_at": from_epoch(col("epoch_sec"))}


def _rating_values() -> dict[str, Column]:
    rating = col("rating").try_cast(RATINGS.columns["rating"])
    return {"rating": rating, "rated_at": from_epoch(col("epoch_sec"))}


@dataclass(frozen=True)
class CatalogFile:
    """A catalog file's schema, target table and derived column expressions."""

    stem: str
    header: tuple[str, ...]
    columns: Mapping[str, str]
    table: Table
    values: Callable[[], dict[str, Column]]


MOVIES_FILE = CatalogFile(
    "movies",
    ("movieId", "title", "genres"),
    {"movie_id": "bigint", "title": "string", "genres": "string"},
    MOVIES,
    _movie_values,
)
LINKS_FILE = CatalogFile(
    "links",
    ("movieId", "imdbId", "tmdbId"),
    {"movie_id": "bigint", "imdb_id": "string", "tmdb_id": "string"},
    MOVIE_LINKS,
    _link_values,
)
TAGS_FILE = CatalogFile(
    "tags",
    ("userId", "movieId", "tag", "timestamp"),
    {"user_id": "bigint", "movie_id": "bigint", "tag": "string", "epoch_sec": "bigint"},
    TAGS,
    _tag_values,
)
RATINGS_FILE = CatalogFile(
    "ratings",
    ("userId", "movieId", "rating", "timestamp"),
    {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "decimal(2,1)",
        "epoch_sec": "bigint",
    },
    RATINGS,
    _rating_values,
)
# In load order: movies come first because the other tables reference them.
CATALOG_FILES = (MOVIES_FILE, LINKS_FILE, TAGS_FILE, RATINGS_FILE)


def validate_catalog_rows(
    raw_df: DataFrame, file: CatalogFile, movies: DataFrame | None = None
) -> DataFrame:
    """Add the table's derived columns, plus `outcome` and `reason` (both null for valid rows).

    If `movies` is given, rows without a matching `movie_id` are flagged as orphans.
    """
    df = raw_df.withColumns(file.values())
    checks = [
        when(isnull(name), f"missing or unfit {name}") for name in file.table.required
    ]
    if "is_malformed" in df.columns:
        checks.insert(0, when(col("is_malformed"), "wrong number of cells"))
    first_error = coalesce(*checks)

    is_orphan = lit(False)
    if movies is not None:
        df = lookup(
            df, movies.select("movie_id", lit(True).alias("is_known")), ["movie_id"]
        )
        is_orphan = isnull("is_known")
    return df.withColumns(
        {
            "outcome": when(first_error.isNotNull(), "invalid").when(
                is_orphan, "orphan"
            ),
            "reason": coalesce(first_error, when(is_orphan, "unknown movie_id")),
        }
    )


def _deduplicate_valid_rows(screened: DataFrame, table: Table) -> DataFrame:
    """Return the valid rows. If the table has a key, keep the first row per key in file order."""
    valid_df = screened.filter(isnull("outcome"))
    if table.key:
        valid_df = first_per_key(
            valid_df.select("row_id", *table.columns), table.key, ["row_id"]
        )
    return valid_df.select(*table.columns)


def prepare_movies(raw_movies: DataFrame) -> DataFrame:
    """Return one row per movie that has a title, splitting its pipe-delimited genres."""
    return _deduplicate_valid_rows(
        validate_catalog_rows(raw_movies, MOVIES_FILE), MOVIES
    )


def prepare_links(raw_links: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row of external IDs per known movie, as strings to preserve leading zeros."""
    return _deduplicate_valid_rows(
        validate_catalog_rows(raw_links, LINKS_FILE, movies), MOVIE_LINKS
    )


def prepare_tags(raw_tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Return valid tags for known movies, preserving duplicates and the original tag text."""
    return _deduplicate_valid_rows(
        validate_catalog_rows(raw_tags, TAGS_FILE, movies), TAGS
    )


def prepare_ratings(raw_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return valid ratings for known movies, including duplicates, rounded to one decimal place."""
    return _deduplicate_valid_rows(
        validate_catalog_rows(raw_ratings, RATINGS_FILE, movies), RATINGS
    )


def read_catalog_file(spark: SparkSession, path: str, file: CatalogFile) -> DataFrame:
    """Read a file with its declared types, adding `row_id` and the original values in `raw_row`."""
    contents = read_csv(spark, [path], list(file.columns), file.header).require_header()
    typed_cols = {
        name: parse_cell(col(name), data_type)
        for name, data_type in file.columns.items()
    }
    return contents.rows.withColumns(
        {"raw_row": encode_typed_payload(list(file.columns)), **typed_cols}
    )


def read_catalog(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read all `CATALOG_FILES`, failing if any is missing or has the wrong header."""
    paths = [find_csv(spark, data_dir, file.stem)[0] for file in CATALOG_FILES]
    read_tasks = (
        partial(read_catalog_file, spark, *args) for args in zip(paths, CATALOG_FILES)
    )
    return run_concurrently(spark, read_tasks)


def load_catalog(spark: SparkSession, data_dir: str, target: Target) -> DataFrame:
    """Overwrite the four catalog tables from the files in `data_dir` and return a load report.

    Nothing is written unless all four files can be read. Invalid and orphan rows go to
    `catalog_rejects` with their reason. The report has one row per table and is also stored.
    """
    raw_movies, *raw_children = raw_dfs = read_catalog(spark, data_dir)
    movies = materialize(prepare_movies(raw_movies), "movies")
    children = [
        (f.table, validate_catalog_rows(df, f, movies))
        for f, df in zip(CATALOG_FILES[1:], raw_children)
    ]

    def load_tables() -> list[int]:
        child_tasks = (
            partial(_load_table, target, t, _deduplicate_valid_rows(df, t))
            for t, df in children
        )
        return [
            _load_table(target, MOVIES, movies),
            *run_concurrently(spark, child_tasks),
        ]

    validated = [(MOVIES, validate_catalog_rows(raw_movies, MOVIES_FILE)), *children]
    tasks = [
        load_tables,
        partial(_write_rejects, target, validated),
        *(df.count for df in raw_dfs),
    ]
    loaded_counts, reject_counts, *read_counts = run_concurrently(spark, tasks)
    report_rows = []
    for (table, _), read, loaded in zip(validated, read_counts, loaded_counts):
        invalid = reject_counts[table.name, "invalid"]
        orphans = reject_counts[table.name, "orphan"]
        duplicates = read - invalid - orphans - loaded
        report_rows.append((table.name, read, invalid, orphans, duplicates, loaded))
    report_df = create_small_dataframe(spark, CATALOG_REPORT.columns, report_rows)
    return target.store(CATALOG_REPORT, report_df.coalesce(1))


def _load_table(target: Target, table: Table, rows: DataFrame) -> int:
    """Overwrite a table and return its new row count."""
    target.replace(table, rows)
    row_count = target.count(table)
    log.info("%s: %d rows loaded", table.name, row_count)
    return row_count


def _write_rejects(
    target: Target, screened: Iterable[tuple[Table, DataFrame]]
) -> Counter:
    """Overwrite the rejects table and count its rows by table and outcome without revalidating."""
    combined_df = union_by_name(
        df.withColumn("table_name", lit(table.name)) for table, df in screened
    )
    rejected_df = target.store(
        CATALOG_REJECTS, combined_df.filter(isnotnull("outcome"))
    )
    counts = rejected_df.groupBy("table_name", "outcome").count().collect()
    return Counter({(name, outcome): count for name, outcome, count in counts})


def read_dataset_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movies table from a dataset's catalog rows."""
    return prepare_movies(read_input(spark, data_dir, "catalog_movies"))


def run_prepare_movies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the movies table, which all other catalog tables and genre metrics depend on."""
    return Warehouse.at(spark, target).store(
        MOVIES, read_dataset_movies(spark, data_dir)
    )


def run_prepare_links(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store each movie's external IDs, which are used to look up its metadata."""
    raw_links = read_input(spark, data_dir, "catalog_links")
    links = prepare_links(raw_links, read_dataset_movies(spark, data_dir))
    return Warehouse.at(spark, target).store(MOVIE_LINKS, links)


def run_prepare_tags(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the tags that have a valid user, movie and timestamp."""
    tags = prepare_tags(
        read_input(spark, data_dir, "user_tags"), read_dataset_movies(spark, data_dir)
    )
    return Warehouse.at(spark, target).store(TAGS, tags)


def run_prepare_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the ratings that have a valid user, movie and timestamp."""
    raw_ratings = read_input(spark, data_dir, "user_ratings")
    ratings = prepare_ratings(raw_ratings, read_dataset_movies(spark, data_dir))
    return Warehouse.at(spark, target).store(RATINGS, ratings)
