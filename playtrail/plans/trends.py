"""Genre trends and movie rankings.

A session is attributed to the UTC date and hour of its first event. It counts once for each of its
movie's distinct catalog genres, and is excluded from genre metrics if the movie has none.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    lag,
    row_number,
    sequence,
    when,
)

from playtrail.functions.clock import hour_of_day, utc_date, week_start
from playtrail.functions.numbers import floor_div, mean_share
from playtrail.ingest.catalog import read_dataset_movies
from playtrail.operators.grouping import rank_by_count, top_per_key
from playtrail.operators.joins import lookup
from playtrail.plans.movies import load_dataset_catalog, distinct_genres
from playtrail.plans.sessions import (
    run_enrich_sessions,
    run_sessionize,
    session_records,
)
from playtrail.schemas import DAILY_MOVIE_RANKING
from playtrail.sources.dataset import read_input


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode `genre_list` into one row per distinct `genre`."""
    return df.withColumn("genre", explode(distinct_genres()))


def daily_genre_trend(sessions: DataFrame) -> DataFrame:
    """Compute the session count and mean non-null completion rate per date and genre."""
    return (
        explode_genres(sessions)
        .groupBy(utc_date("start_ts").alias("trend_date"), "genre")
        .agg(
            count("*").alias("session_count"),
            mean_share(col("completion_rate"), digits=3).alias("completion_rate"),
        )
    )


def hourly_genre_trend(sessions: DataFrame) -> DataFrame:
    """Compute sessions, viewers and the share of the genre's sessions per hour of day and genre."""
    hourly = (
        explode_genres(sessions)
        .groupBy(hour_of_day("start_ts").alias("hour_of_day"), "genre")
        .agg(
            count("*").alias("session_count"),
            count_distinct("user_id").alias("viewers"),
        )
    )
    genre_sessions = F.sum("session_count").over(Window.partitionBy("genre"))
    return hourly.withColumn("share_of_genre", col("session_count") / genre_sessions)


def daily_movie_ranking(sessions: DataFrame) -> DataFrame:
    """Rank all movies within each date by session count. Ties share a rank and leave a gap."""
    counts = sessions.groupBy(utc_date("start_ts").alias("trend_date"), "movie_id").agg(
        count("*").alias("session_count")
    )
    ranked = rank_by_count(counts, ["trend_date"], "session_count")
    return ranked.select(*DAILY_MOVIE_RANKING.columns)


def ranking_movers(ranking: DataFrame, top: int = 10) -> DataFrame:
    """Return movies ranked `top` or better, with their day-over-day rank change and streak.

    `streak_days` counts consecutive calendar dates in the top ranks, including the current one.
    """
    movie_window = Window.partitionBy("movie_id").orderBy("trend_date")
    ranked_yesterday = lag("trend_date").over(movie_window) == date_sub("trend_date", 1)
    previous_rank = when(ranked_yesterday, lag("rank").over(movie_window))
    top_movies = ranking.withColumn("previous_rank", previous_rank).filter(
        col("rank") <= top
    )

    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_id = date_sub("trend_date", row_number().over(movie_window))
    streak_days = row_number().over(
        Window.partitionBy("movie_id", "run").orderBy("trend_date")
    )
    return (
        top_movies.withColumns(
            {"rank_gain": col("previous_rank") - col("rank"), "run": streak_id}
        )
        .withColumn("streak_days", streak_days)
        .drop("run")
    )


def weekly_genre_top_movies(
    events: DataFrame, movies: DataFrame, top: int = 5
) -> DataFrame:
    """Return the `top` movies by distinct viewers for each UTC week and genre."""
    viewer_counts = events.groupBy(
        week_start("event_timestamp").alias("week_start"), "movie_id"
    ).agg(count_distinct("user_id").alias("viewers"))
    candidates = explode_genres(lookup(viewer_counts, movies, ["movie_id"], "inner"))
    top_movies = top_per_key(
        candidates, ["week_start", "genre"], [desc("viewers"), "movie_id"], top
    )
    return top_movies.select(
        "week_start", "genre", "place", "movie_id", "title", "viewers"
    )


def popularity_concentration(events: DataFrame) -> DataFrame:
    """Compute the event count and share of the top N percent of movies, for N from 1 to 100.

    Movies with equal counts are interchangeable, so the curve is derived from a histogram of the
    counts. For n events it has at most sqrt(2n) rows, and the movies are never sorted.
    """
    histogram = (
        events.groupBy("movie_id")
        .agg(count("*").alias("each"))
        .groupBy("each")
        .agg(count("*").alias("movies"))
        .withColumn("events", col("each") * col("movies"))
    )
    running_window = Window.orderBy(desc("each"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = histogram.withColumns(
        {
            "movies_so_far": F.sum("movies").over(running_window),
            "events_so_far": F.sum("events").over(running_window),
            "all_movies": F.sum("movies").over(full_window),
            "all_events": F.sum("events").over(full_window),
        }
    )
    cumulative_movies = col("movies_so_far")
    total_movies = col("all_movies")
    first_percent = (
        floor_div((cumulative_movies - col("movies")) * 100, total_movies) + 1
    )
    last_percent = floor_div(cumulative_movies * 100, total_movies)
    percents = when(
        first_percent <= last_percent, sequence(first_percent, last_percent)
    )

    movie_count = floor_div(total_movies * col("top_percent") + 99, 100)
    event_count = col("events_so_far") - (cumulative_movies - movie_count) * col("each")
    return running_totals.withColumn("top_percent", explode(percents)).select(
        col("top_percent").cast("int"),
        movie_count.alias("movie_count"),
        event_count.alias("event_count"),
        (event_count / col("all_events")).alias("event_share"),
    )


def run_daily_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each genre's daily session count and mean completion rate."""
    catalog = load_dataset_catalog(spark, data_dir)
    return daily_genre_trend(session_records(run_sessionize(spark, data_dir), catalog))


def run_hourly_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each genre's viewing activity by hour of day."""
    return hourly_genre_trend(run_enrich_sessions(spark, data_dir))


def run_daily_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full daily ranking of movies by session count."""
    return daily_movie_ranking(run_sessionize(spark, data_dir))


def run_ranking_movers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Report each day's top movies with their rank changes and streaks."""
    return ranking_movers(run_daily_movie_ranking(spark, data_dir), top)


def run_weekly_genre_top_movies(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Select the `top` movies to feature per genre and week, by distinct viewers."""
    events = read_input(spark, data_dir, "viewing_events")
    return weekly_genre_top_movies(events, read_dataset_movies(spark, data_dir), top)


def run_popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how viewing events are distributed between top movies and the long tail."""
    return popularity_concentration(read_input(spark, data_dir, "viewing_events"))
