"""Event schemas and table definitions shared across jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from playtrail.functions.clock import utc_date


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Partitioning:
    """A table's directory partitioning scheme.

    `derive` computes the partition column on write; if unset, the input must already contain it.
    """

    column: str
    data_type: str
    derive: Callable[[], Column] | None = None


# One partition for the whole table, so Spark replaces it only after the new data is fully written.
SINGLE_PARTITION = Partitioning("snapshot", "string", lambda: lit("current"))
# One partition per micro-batch for idempotent writes: a replayed batch overwrites its partition.
BY_BATCH = Partitioning("batch", "string")


def by_date(column: str, of_time: str | None = None) -> Partitioning:
    """Partition by a date column, or by the UTC date of the timestamp column `of_time`."""
    return Partitioning(
        column, "date", (lambda: utc_date(of_time)) if of_time else None
    )


def by_bucket(column: str, num_buckets: int) -> Partitioning:
    """Hash-partition by one column. The number of buckets is fixed once the table is written."""
    return Partitioning("bucket", "int", lambda: pmod(F.hash(column), lit(num_buckets)))


@dataclass(frozen=True)
class Table:
    """A table definition. Files enforce no constraints, so jobs validate `key` and `required`.

    Each file is sorted by `clustering`, which enables data skipping for lookups on those columns.
    A database enforces the constraints itself and maintains `indexes`. The primary key is
    `id_column`, falling back to `key` if all its columns are required. `is_referenced` marks
    tables that foreign keys may reference.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partitioning: Partitioning = SINGLE_PARTITION
    clustering: tuple[str, ...] = ()
    id_column: str | None = None
    indexes: tuple[tuple[str, ...], ...] = ()
    is_referenced: bool = False

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in self.columns.items())
        )


# Version 1: the six-column event that players publish, with timestamps in epoch seconds.
SHORT_EVENT_COLUMNS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "session_id": "string",
    "event_type": "string",
    "event_ts": "bigint",
    "position_sec": "int",
}

# Version 2: the 16-column schema of the stored event log, in CSV column order.
EVENT_COLUMNS = {
    "event_id": "bigint",
    "user_id": "bigint",
    "movie_id": "bigint",
    "movie_title": "string",
    "genre": "string",
    "session_id": "string",
    "event_type": "string",
    "event_timestamp": "timestamp",
    "position_sec": "decimal(10,1)",
    "segment_index": "int",
    "duration_sec": "int",
    "session_seq": "int",
    "total_sessions": "int",
    "device": "string",
    "tag_value": "string",
    "value": "decimal(4,2)",
}

# Composite key for a user-movie pair.
USER_MOVIE_KEY = ("user_id", "movie_id")
# Sort keys for logged and published events. Both are unique, so ordering is deterministic.
EVENT_ORDER = ("event_timestamp", "event_id")
SEND_ORDER = ("sent_at", "send_id")

# Columns common to all session tables.
SESSION_COLUMNS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "start_ts": "timestamp",
    "end_ts": "timestamp",
    "event_count": "bigint",
    "completed": "boolean",
}
SESSION_KEY = (*USER_MOVIE_KEY, "start_ts")

# Movie attributes from the external metadata service.
METADATA_COLUMNS = {
    "runtime_min": "int",
    "release_date": "date",
    "poster_path": "string",
    "overview": "string",
    "popularity": "decimal(38,18)",
    "fetched_at": "timestamp",
}

EVENTS = Table(
    "raw_viewing_events",
    EVENT_COLUMNS,
    key=("event_id",),
    required=(
        "event_id",
        "user_id",
        "movie_id",
        "session_id",
        "event_type",
        "event_timestamp",
    ),
    partitioning=by_date("event_date", of_time="event_timestamp"),
    clustering=USER_MOVIE_KEY,
    indexes=(("user_id",), ("movie_id",), ("session_id",), ("event_timestamp",)),
)

MOVIES = Table(
    "movies",
    {
        "movie_id": "bigint",
        "title": "string",
        "genres": "string",
        "genre_list": "array<string>",
    },
    key=("movie_id",),
    required=("movie_id", "title"),
    is_referenced=True,
)

MOVIE_LINKS = Table(
    "movie_links",
    {"movie_id": "bigint", "imdb_id": "string", "tmdb_id": "string"},
    key=("movie_id",),
    required=("movie_id",),
)

MOVIE_METADATA = Table(
    "movie_metadata",
    {"movie_id": "bigint", "title": "string", "tmdb_id": "string", **METADATA_COLUMNS},
    key=("movie_id",),
    required=("movie_id",),
)

TAGS = Table(
    "tags",
    {
        "user_id": "bigint",
        "movie_id": "bigint",
        "tag": "string",
        "tagged_at": "timestamp",
    },
    required=("user_id", "movie_id", "tag", "tagged_at"),
    indexes=(("movie_id",),),
)

RATINGS = Table(
    "ratings_raw",
    {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "decimal(2,1)",
        "rated_at": "timestamp",
    },
    required=("user_id", "movie_id", "rating", "rated_at"),
    indexes=(("movie_id",),),
)

SESSIONS_STAGING = Table(
    "sessions_staging",
    {**SESSION_COLUMNS, "max_position_sec": "int"},
    partitioning=BY_BATCH,
)

SESSIONS = Table(
    "sessions",
    {
        "session_id": "bigint",
        **SESSION_COLUMNS,
        "completion_rate": "decimal(4,3)",
        "genre_list": "array<string>",
        "ingested_at": "timestamp",
    },
    key=SESSION_KEY,
    required=("session_id", *SESSION_COLUMNS),
    partitioning=by_date("start_date", of_time="start_ts"),
    clustering=USER_MOVIE_KEY,
    id_column="session_id",
    indexes=(("user_id",), ("movie_id",), ("start_ts",)),
)

HEATMAP = Table(
    "movie_segment_heatmap",
    {
        "movie_id": "bigint",
        "movie_title": "string",
        "genre": "string",
        "segment_index": "int",
        "watch_count": "bigint",
        "is_peak_segment": "boolean",
    },
    key=("movie_id", "segment_index"),
    required=("movie_id", "segment_index", "watch_count", "is_peak_segment"),
    clustering=("movie_id", "segment_index"),
)

ENGAGEMENT = Table(
    "user_movie_engagement_summary",
    {
        "user_id": "bigint",
        "movie_id": "bigint",
        "movie_title": "string",
        "genre": "string",
        "total_sessions": "int",
        "avg_completion": "decimal(5,4)",
        "last_completion": "decimal(5,4)",
        "user_rating": "decimal(2,1)",
        "completed_fully": "boolean",
        "is_rewatch": "boolean",
    },
    key=USER_MOVIE_KEY,
    required=USER_MOVIE_KEY,
)

DAILY_GENRE_TREND = Table(
    "daily_genre_trend",
    {
        "trend_date": "date",
        "genre": "string",
        "session_count": "bigint",
        "completion_rate": "decimal(4,3)",
    },
    key=("trend_date", "genre"),
    required=("trend_date", "genre", "session_count"),
    partitioning=by_date("trend_date"),
)

DAILY_MOVIE_RANKING = Table(
    "daily_movie_ranking",
    {
        "trend_date": "date",
        "movie_id": "bigint",
        "rank": "int",
        "session_count": "bigint",
    },
    key=("trend_date", "movie_id"),
    required=("trend_date", "movie_id", "rank", "session_count"),
    partitioning=by_date("trend_date"),
)

DAILY_RETENTION = Table(
    "daily_retention",
    {
        "activity_date": "date",
        "active_users": "bigint",
        "retained_users": "bigint",
        "retention_rate": "double",
    },
    key=("activity_date",),
    required=("activity_date", "active_users"),
    partitioning=by_date("activity_date"),
)

FAILURE_EXPERIMENTS = Table(
    "failure_experiments",
    {
        "experiment_id": "bigint",
        "scenario": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "events_sent": "bigint",
        "events_received": "bigint",
        "duplicate_count": "bigint",
        "lost_count": "bigint",
        "max_lag_seconds": "bigint",
        "notes": "string",
    },
    key=("experiment_id",),
    required=("experiment_id", "scenario", "started_at"),
)
