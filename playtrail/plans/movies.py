"""Movie attributes: genres, runtime, external metadata, tags and ratings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count_distinct,
    desc,
    isnotnull,
    lower,
    regexp_replace,
    trim,
)

from playtrail.functions.cells import blank_to_null
from playtrail.functions.clock import from_epoch
from playtrail.ingest.catalog import read_dataset_movies, prepare_links
from playtrail.operators.grouping import last_per_key, union_by_name, top_per_key
from playtrail.operators.joins import lookup
from playtrail.schemas import (
    METADATA_COLUMNS,
    MOVIE_METADATA,
    MOVIES,
    USER_MOVIE_KEY,
    Table,
    by_bucket,
)
from playtrail.sources.dataset import INPUT_TABLES, read_input
from playtrail.sources.merged_table import MergedTable
from playtrail.sources.scratch import materialize
from playtrail.sources.warehouse import Warehouse

# Sort order for deduplicating metadata fetches; the last row is kept.
FETCH_ORDER = ("fetched_at", "fetch_id")

MIN_RATING = 0.5
MAX_RATING = 5.0

# Removed movies are kept as tombstones so that a late-arriving older fetch cannot restore them.
LATEST_FETCHES = MergedTable(
    Table(
        "latest_metadata_fetches",
        INPUT_TABLES["metadata_fetches"],
        key=("movie_id",),
        partitioning=by_bucket("movie_id", 16),
    ),
    lambda fetches: last_per_key(fetches, ["movie_id"], FETCH_ORDER),
)


class Catalog(NamedTuple):
    """Lookup tables for session enrichment: the movies table and `runtime_min` per `movie_id`."""

    movies: DataFrame
    runtimes: DataFrame

    def prepared(self) -> "Catalog":
        """Return a materialized copy of this catalog for reuse across batches."""
        movies = self.movies.select("movie_id", "genre_list")
        return Catalog(
            materialize(movies, "movies"), materialize(self.runtimes, "runtimes")
        )


def distinct_genres() -> Column:
    """Return the distinct non-empty genres in `genre_list`, without normalizing them."""
    return array_remove(array_distinct("genre_list"), "")


def latest_runtimes(fetches: DataFrame) -> DataFrame:
    """Return each movie's `runtime_min` from its latest fetch, even if the value is null."""
    runtimes = fetches.select("movie_id", "runtime_min", *FETCH_ORDER)
    return last_per_key(runtimes, ["movie_id"], FETCH_ORDER).select(
        "movie_id", "runtime_min"
    )


def enrich_movie_metadata(
    movies: DataFrame, links: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Left join each movie to the latest metadata fetched for its `tmdb_id`.

    The metadata is null if the movie has no link or fetch, or if the service has removed the title.
    """
    tmdb_fetches = fetches.filter(isnotnull("tmdb_id")).drop("movie_id")
    latest = last_per_key(tmdb_fetches, ["tmdb_id"], FETCH_ORDER)
    active = latest.filter(~col("is_removed").eqNullSafe(True))
    linked = movies.join(links.select("movie_id", "tmdb_id"), "movie_id", "left")
    enriched = lookup(linked, active.select("tmdb_id", *METADATA_COLUMNS), ["tmdb_id"])
    return enriched.select(*MOVIE_METADATA.columns)


def filter_valid_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Keep in-range ratings with a non-null user, movie and timestamp (returned as `rated_at`)."""
    return (
        raw_ratings.filter(col("rating").between(MIN_RATING, MAX_RATING))
        .select(
            *USER_MOVIE_KEY, "rating", from_epoch(col("epoch_sec")).alias("rated_at")
        )
        .dropna()
    )


def latest_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking ties by highest rating."""
    return last_per_key(
        filter_valid_ratings(raw_ratings), USER_MOVIE_KEY, ["rated_at", "rating"]
    )


def movie_top_tags(raw_tags: DataFrame, limit: int = 5) -> DataFrame:
    """Return each movie's top `limit` tags by distinct users, normalizing case and whitespace."""
    normalized_tag = lower(trim(regexp_replace("tag", r"[ \t\r\n]+", " ")))
    tag_counts = (
        raw_tags.select(
            "movie_id", "user_id", blank_to_null(normalized_tag).alias("tag")
        )
        .dropna()
        .groupBy("movie_id", "tag")
        .agg(count_distinct("user_id").alias("user_count"))
    )
    top_tags = top_per_key(tag_counts, ["movie_id"], [desc("user_count"), "tag"], limit)
    return top_tags.select(
        "movie_id", col("place").alias("tag_rank"), "tag", "user_count"
    )


def stored_catalog(warehouse: Warehouse) -> Catalog:
    """Read the catalog from the warehouse, using the newer of batch and streamed metadata."""
    metadata = union_by_name(
        [warehouse.read(MOVIE_METADATA), LATEST_FETCHES.read(warehouse)]
    )
    return Catalog(warehouse.read(MOVIES), latest_runtimes(metadata))


def load_dataset_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Build the catalog from a dataset's catalog rows and metadata fetches."""
    fetches = read_input(spark, data_dir, "metadata_fetches")
    return Catalog(read_dataset_movies(spark, data_dir), latest_runtimes(fetches))


def run_enrich_movie_metadata(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the movie metadata table."""
    movies = read_dataset_movies(spark, data_dir)
    links = prepare_links(read_input(spark, data_dir, "catalog_links"), movies)
    enriched = enrich_movie_metadata(
        movies, links, read_input(spark, data_dir, "metadata_fetches")
    )
    return Warehouse.at(spark, target).store(MOVIE_METADATA, enriched)


def run_movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top five tags by distinct user count."""
    return movie_top_tags(read_input(spark, data_dir, "user_tags"))
