"""Rank movies by PageRank over viewer transitions, for cold-start recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from playtrail.functions.numbers import total
from playtrail.operators.graph import page_rank
from playtrail.operators.ordered import Lag, scan
from playtrail.schemas import USER_MOVIE_KEY
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize


def movie_steps(events: DataFrame) -> DataFrame:
    """Count transitions between consecutive movies, ordered by each user's first view of them.

    `weight` is the number of users who moved from `source` to `target`. `source` is null for
    users whose first movie was `target`.
    """
    first_views = events.groupBy(*USER_MOVIE_KEY).agg(
        F.min("event_timestamp").alias("first_ts")
    )
    first_views = materialize(first_views, "discoveries")
    transitions = scan(
        first_views,
        ["user_id"],
        ["first_ts", "movie_id"],
        {"previous": Lag(["movie_id"])},
    )
    edge_columns = col("previous.movie_id").alias("source"), col("movie_id").alias(
        "target"
    )
    return transitions.groupBy(*edge_columns).agg(count("*").alias("weight"))


def compute_movie_page_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each watched movie's weighted in-degree (`inflow`) and weighted PageRank `score`."""
    transitions = materialize(movie_steps(events), "movie-steps")
    has_source = isnotnull("source")
    movies = transitions.groupBy(col("target").alias("node")).agg(
        total(when(has_source, col("weight"))).alias("inflow")
    )
    ranked = page_rank(movies, transitions.filter(has_source), iterations, damping)
    return ranked.withColumnRenamed("node", "movie_id")


def run_movie_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the movies in the event log by PageRank over viewer transitions."""
    return compute_movie_page_rank(read_input(spark, data_dir, "viewing_events"))
