"""User engagement metrics: completion, rewatching, drop-off and ratings."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from playtrail.functions.cells import blank_to_null
from playtrail.functions.numbers import mean_share
from playtrail.ingest.catalog import read_dataset_movies
from playtrail.operators.grouping import union_by_name
from playtrail.operators.ordered import RunningMax, scan
from playtrail.plans.logged_sessions import LOGGED_SESSION_KEY, explicit_sessions
from playtrail.plans.movies import latest_ratings, filter_valid_ratings
from playtrail.plans.sessions import is_event, run_sessionize
from playtrail.schemas import ENGAGEMENT, EVENT_ORDER, USER_MOVIE_KEY
from playtrail.sources.dataset import read_input
from playtrail.sources.warehouse import Warehouse

# Minimum completion ratios for a movie to count as partially watched and as finished, respectively.
SAMPLED_SHARE = Decimal("0.25")
COMPLETION_THRESHOLD = Decimal("0.9")

PERCENT_MARKS = tuple(range(10, 101, 10))


def engagement_summary(
    events: DataFrame,
    raw_ratings: DataFrame,
    completion_threshold: Decimal = COMPLETION_THRESHOLD,
) -> DataFrame:
    """Summarize logged sessions, completion and the latest rating per user and movie.

    `completed_fully` is true if any session reached `completion_threshold`, and `is_rewatch`
    is true if another session started after such a session.
    """
    label_cols = ("movie_title", "genre")
    first_completed_start = F.min(
        when(col("completion") >= completion_threshold, col("start_ts"))
    )
    user_movie_metrics = (
        explicit_sessions(events, label_cols)
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in label_cols),
            count("*").alias("total_sessions"),
            mean_share(col("completion"), digits=4).alias("avg_completion"),
            max_by("completion", struct("start_ts", "session_id")).alias(
                "last_completion"
            ),
            first_completed_start.isNotNull().alias("completed_fully"),
            (F.max("start_ts") > first_completed_start)
            .eqNullSafe(True)
            .alias("is_rewatch"),
        )
    )
    ratings = latest_ratings(raw_ratings).withColumnRenamed("rating", "user_rating")
    return ENGAGEMENT.conform(
        user_movie_metrics.join(ratings, list(USER_MOVIE_KEY), "left")
    )


def movie_scorecard(
    movies: DataFrame, sessions: DataFrame, raw_ratings: DataFrame, raw_tags: DataFrame
) -> DataFrame:
    """Return one row per catalog movie with its viewing, completion, rating and tagging metrics."""
    audience = (
        sessions.groupBy(*USER_MOVIE_KEY)
        .agg(count("*").alias("sessions"), bool_or("completed").alias("finished"))
        .groupBy("movie_id")
        .agg(
            F.sum("sessions").alias("session_count"),
            count("*").alias("viewers"),
            count_if("finished").alias("finishers"),
        )
    )
    ratings = (
        latest_ratings(raw_ratings)
        .groupBy("movie_id")
        .agg(count("*").alias("raters"), avg("rating").alias("mean_rating"))
    )
    tags = (
        raw_tags.filter(col("tag") != "")
        .groupBy("movie_id")
        .agg(count_distinct("user_id").alias("taggers"))
    )
    scorecard = movies.select("movie_id", "title")
    for metrics in (audience, ratings, tags):
        scorecard = scorecard.join(metrics, "movie_id", "left")
    return scorecard.fillna(
        0, ["session_count", "viewers", "finishers", "raters", "taggers"]
    )


def movie_dropoff_curve(events: DataFrame) -> DataFrame:
    """Count, per movie, the viewers whose maximum position reaches each 10% mark of its duration."""
    viewer_progress = (
        events.groupBy(*USER_MOVIE_KEY)
        .agg(
            F.max("position_sec").alias("position"),
            F.max("duration_sec").cast("bigint").alias("duration"),
        )
        .filter(isnotnull("position") & (col("duration") > 0))
    )
    mark_aggs = [
        struct(
            lit(mark).alias("percent_mark"),
            count("*").alias("viewers"),
            count_if(col("position") * 100 >= col("duration") * mark).alias("reached"),
        )
        for mark in PERCENT_MARKS
    ]
    curves = viewer_progress.groupBy("movie_id").agg(array(*mark_aggs).alias("marks"))
    points = curves.select("movie_id", inline("marks"))
    return points.withColumn("reached_share", col("reached") / col("viewers"))


def device_genre_completion(events: DataFrame) -> DataFrame:
    """Aggregate logged sessions, viewers and completion rate over a cube of device and genre.

    A session takes the device and genre of its first event. `level` identifies the grouping set.
    """
    first_event = min_by(struct("device", "genre"), struct(*EVENT_ORDER))
    sessions = events.groupBy(*LOGGED_SESSION_KEY).agg(
        blank_to_null(lower(trim(first_event["device"]))).alias("device"),
        blank_to_null(first_event["genre"]).alias("genre"),
        bool_or(is_event("complete")).alias("completed"),
    )
    level = lit(["device_genre", "device", "genre", "total"])[grouping_id().cast("int")]
    return (
        sessions.fillna("unknown", ["device", "genre"])
        .cube("device", "genre")
        .agg(
            level.alias("level"),
            count("*").alias("session_count"),
            count_distinct("user_id").alias("viewers"),
            (count_if("completed") / count("*")).alias("completed_share"),
        )
        .select(
            "level", "device", "genre", "session_count", "viewers", "completed_share"
        )
    )


def ratings_with_progress(raw_ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Enrich each distinct valid rating with the user's watch progress as of the rating time.

    Adds `has_watched` and the running maximum `position` and `duration`, in seconds. Ratings and
    events are unioned into one timeline to avoid a many-to-many join, so the cost per user and
    movie scales with the sum of their row counts rather than the product.
    """
    watch_events = events.select(
        *USER_MOVIE_KEY,
        col("event_timestamp").alias("time"),
        "event_id",
        "position_sec",
        "duration_sec",
        lit(True).alias("is_event"),
    )
    ratings = (
        filter_valid_ratings(raw_ratings)
        .distinct()
        .withColumnRenamed("rated_at", "time")
    )
    progress_aggs = {
        "has_watched": RunningMax("is_event"),
        "position": RunningMax("position_sec"),
        "duration": RunningMax("duration_sec"),
    }
    # Events have a null rating and nulls sort first, so a rating includes events at the same timestamp.
    timeline = scan(
        union_by_name([watch_events, ratings]),
        USER_MOVIE_KEY,
        ["time", "rating", "event_id"],
        progress_aggs,
    )
    return timeline.filter(isnotnull("rating")).select(
        *USER_MOVIE_KEY, "time", "rating", *progress_aggs
    )


def rating_by_completion(raw_ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate ratings by the user's completion band at the time of rating."""
    position = col("position")
    duration = col("duration")
    band = (
        when(isnull("has_watched"), "unwatched")
        .when(position.isNull() | (zeroifnull(duration) <= 0), "unknown")
        .when(position < duration * SAMPLED_SHARE, "sampled")
        .when(position < duration * COMPLETION_THRESHOLD, "partial")
        .otherwise("finished")
    )
    return (
        ratings_with_progress(raw_ratings, events)
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("rating_count"),
            count_distinct("user_id").alias("raters"),
            avg("rating").alias("mean_rating"),
        )
    )


def run_engagement_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    completion_threshold: Decimal = COMPLETION_THRESHOLD,
) -> DataFrame:
    """Build and store the engagement summary for each user and movie."""
    events = read_input(spark, data_dir, "viewing_events")
    raw_ratings = read_input(spark, data_dir, "user_ratings")
    summary = engagement_summary(events, raw_ratings, completion_threshold)
    return Warehouse.at(spark, target).store(ENGAGEMENT, summary)


def run_movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report viewing, rating and tagging metrics for all catalog movies, including unwatched ones."""
    return movie_scorecard(
        read_dataset_movies(spark, data_dir),
        run_sessionize(spark, data_dir),
        read_input(spark, data_dir, "user_ratings"),
        read_input(spark, data_dir, "user_tags"),
    )


def run_movie_dropoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the viewer drop-off curve for each movie."""
    return movie_dropoff_curve(read_input(spark, data_dir, "viewing_events"))


def run_device_genre_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion rates by device and genre."""
    return device_genre_completion(read_input(spark, data_dir, "viewing_events"))


def run_rating_by_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings by how much of the movie the user had watched."""
    events = read_input(spark, data_dir, "viewing_events")
    return rating_by_completion(read_input(spark, data_dir, "user_ratings"), events)
