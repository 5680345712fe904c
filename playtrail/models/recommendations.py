"""Recommend unseen movies based on each user's genre preferences.

A movie's score is the probability that the user watches it next: the user's genre distribution,
smoothed towards the global distribution, times the movie's share of views within its genre.

The top scores are exact and need no user-movie cross join. Within a genre, and across all genres
a user has not watched, score is proportional to popularity. Each such candidate pool therefore
only needs its `top` most popular movies, plus one for each movie the user has already seen in it.

Joins against per-user or per-movie data use shuffle hints. Spark estimates their size from the
compressed source files, even after an explode, and would collect gigabytes to broadcast them.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from playtrail.functions.clock import start_of_day
from playtrail.functions.numbers import total
from playtrail.models.reports import save_model_metrics
from playtrail.operators.grouping import first_per_key, union_by_name, top_per_key
from playtrail.operators.joins import lookup
from playtrail.operators.ordered import RowNumber, scan
from playtrail.schemas import USER_MOVIE_KEY, Table
from playtrail.session import get_shuffle_partitions
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize
from playtrail.sources.warehouse import Warehouse

# Weight of the global genre prior, as a pseudo-count of movies watched by the user.
SMOOTHING_MOVIES = 10.0

RECOMMENDATIONS = Table(
    "recommendations",
    {"user_id": "bigint", "place": "int", "movie_id": "bigint", "score": "double"},
    key=("user_id", "place"),
)


def _movie_profiles(labelled_views: DataFrame) -> DataFrame:
    """Return each movie's distinct `viewers` count and most frequent `genre`."""
    genre_counts = labelled_views.dropna().groupBy("movie_id", "genre")
    genre_counts = genre_counts.agg((-count("*")).alias("rarity"))
    genres = first_per_key(genre_counts, ["movie_id"], ["rarity", "genre"]).drop(
        "rarity"
    )
    viewer_counts = labelled_views.groupBy("movie_id").agg(
        count_distinct("user_id").alias("viewers")
    )
    return viewer_counts.join(genres, "movie_id", "left").fillna("unknown", ["genre"])


def _assign_candidate_pools(df: DataFrame) -> DataFrame:
    """Explode each row into two candidate pools (`shelf`): its genre and the global pool (null)."""
    return df.withColumn("shelf", explode(array("genre", lit(None))))


def _generate_candidates(
    history: DataFrame, ranked_pools: DataFrame, top: int
) -> DataFrame:
    """Pair each user with the first `top` + `seen` movies in each of their candidate pools.

    The join is salted (`lane`). The top ranks (`slot`) are hot keys, so they get one salt value
    per partition. Rank n matches at most 1/n of all rows, so later ranks need fewer salt values.
    """
    num_partitions = get_shuffle_partitions(history.sparkSession)
    num_salts = least(ceil(num_partitions * top / col("slot")), lit(num_partitions))
    ranks = explode(sequence(lit(1), col("seen") + top)).alias("slot")
    user_ranks = history.select("*", ranks).drop("seen")
    user_ranks = user_ranks.withColumn("lane", pmod(xxhash64("user_id"), num_salts))
    salted_pools = ranked_pools.withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup(
        user_ranks,
        salted_pools.hint("shuffle_hash"),
        ["shelf", "slot", "lane"],
        "inner",
    )


def score_candidates(
    events: DataFrame, top: int = 10, smoothing: float = SMOOTHING_MOVIES
) -> DataFrame:
    """Score unseen candidates that include each user's `top` movies by `viewers` and by `score`."""
    labelled_views = materialize(
        events.select(*USER_MOVIE_KEY, "genre").distinct(), "views"
    )
    views = labelled_views.select(*USER_MOVIE_KEY).distinct()
    movies = materialize(_movie_profiles(labelled_views), "movie-profiles")
    total_views = movies.agg(F.sum("viewers")).head()[0] or 1

    pools = _assign_candidate_pools(movies).withColumn("rarity", -col("viewers"))
    ranked_pools = scan(pools, ["shelf"], ["rarity", "movie_id"], {"slot": RowNumber()})
    history = _assign_candidate_pools(lookup(views, movies.hint("merge"), ["movie_id"]))
    history = history.groupBy("user_id", "shelf").agg(count("*").alias("seen"))
    history = materialize(history, "history")

    totals = history.filter(isnull("shelf")).select(
        "user_id", col("seen").alias("seen_in_all")
    )
    candidates = _generate_candidates(
        lookup(history, totals.hint("merge"), ["user_id"]), ranked_pools, top
    )
    unseen = candidates.join(views.hint("merge"), list(USER_MOVIE_KEY), "left_anti")
    unseen = unseen.select(
        *USER_MOVIE_KEY, "genre", "viewers", "seen_in_all"
    ).distinct()

    genre_views = movies.groupBy("genre").agg(F.sum("viewers").alias("genre_views"))
    seen_in_genre = history.dropna().toDF("user_id", "genre", "seen_in_genre")
    genre_affinities = lookup(seen_in_genre, genre_views, ["genre"]).select(
        "user_id", "genre", (col("seen_in_genre") / col("genre_views")).alias("taste")
    )
    features = lookup(unseen, genre_affinities.hint("merge"), ["user_id", "genre"])
    weight = (zeroifnull("taste") + smoothing / total_views) / (
        col("seen_in_all") + smoothing
    )
    return features.select(
        *USER_MOVIE_KEY, "viewers", (col("viewers") * weight).alias("score")
    )


def top_candidates_per_user(
    candidates: DataFrame, order_col: str, top: int = 10
) -> DataFrame:
    """Return each user's `top` candidates by `order_col`, breaking ties by lowest movie ID."""
    return top_per_key(candidates, ["user_id"], [desc(order_col), "movie_id"], top)


def evaluate_recommendations(
    recs_by_model: dict[str, DataFrame], test_events: DataFrame
) -> DataFrame:
    """Count each model's hits in `test_events` and its distinct recommended movies."""
    watched = test_events.select(*USER_MOVIE_KEY, lit(True).alias("is_hit")).distinct()
    all_recs = union_by_name(
        df.select(*USER_MOVIE_KEY, lit(name).alias("list"))
        for name, df in recs_by_model.items()
    )
    hits_per_movie = (
        all_recs.join(watched.hint("merge"), list(USER_MOVIE_KEY), "left")
        .groupBy("list", "movie_id")
        .agg(count("is_hit").alias("hits"))
    )
    metrics = []
    for name in recs_by_model:
        matches_model = col("list") == name
        metrics.append(total(when(matches_model, col("hits"))).alias(f"{name}_hits"))
        metrics.append(count_if(matches_model).alias(f"{name}_movies"))
    return hits_per_movie.agg(*metrics)


def backtest_recommendations(
    events: DataFrame, cutoff: dt.date, warehouse: Warehouse, top: int = 10
) -> DataFrame:
    """Store recommendations trained before `cutoff`, with metrics against a popularity baseline."""
    is_train = col("event_timestamp") < start_of_day(cutoff)
    candidates = materialize(
        score_candidates(events.filter(is_train), top), "candidates"
    )
    recommendations = warehouse.store(
        RECOMMENDATIONS, top_candidates_per_user(candidates, "score", top)
    )
    recs_by_model = {
        "model": recommendations,
        "baseline": top_candidates_per_user(candidates, "viewers", top),
    }
    save_model_metrics(
        warehouse,
        RECOMMENDATIONS.name,
        evaluate_recommendations(recs_by_model, events.filter(~is_train)),
    )
    return recommendations


def run_recommend_movies(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: dt.date = dt.date(2024, 3, 18),
) -> DataFrame:
    """Recommend ten unseen movies to each user with viewing events before `cutoff`."""
    events = read_input(spark, data_dir, "viewing_events")
    return backtest_recommendations(events, cutoff, Warehouse.at(spark, target))
