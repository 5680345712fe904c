"""Predict ratings with a user and movie bias model.

A prediction is the global mean plus a user bias and a movie bias. The biases are fitted by
alternating ridge regression, where each step is a grouped sum. Skewed keys, such as popular movies
or very active users, are therefore aggregated in parallel rather than collected in one task.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    zeroifnull,
)

from playtrail.functions.clock import start_of_day
from playtrail.models.reports import save_model_metrics
from playtrail.operators.grouping import union_by_name
from playtrail.operators.joins import lookup
from playtrail.plans.movies import MAX_RATING, MIN_RATING, latest_ratings
from playtrail.schemas import USER_MOVIE_KEY, Table
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize
from playtrail.sources.warehouse import Warehouse

# Regularization strength: shrinks each bias towards 0, like adding this many zero-residual ratings.
DAMPING = 2.0

# `term` is `mean` for the global mean (null `id`), or the name of the ID column for a bias.
RATING_MODEL = Table(
    "rating_model",
    {"term": "string", "id": "bigint", "value": "double"},
    key=("term", "id"),
)


def _with_bias(df: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Add the bias for each row's `key` to its `estimate`, using 0 for unseen IDs."""
    biases = model.filter(col("term") == key).select(col("id").alias(key), "value")
    joined = lookup(df, biases, [key])
    return joined.withColumn("estimate", col("estimate") + zeroifnull("value")).drop(
        "value"
    )


def _fit_biases(estimates: DataFrame, key: str, damping: float) -> DataFrame:
    bias = F.sum(col("rating") - col("estimate")) / (count("*") + damping)
    biases = estimates.groupBy(col(key).alias("id")).agg(bias.alias("value"))
    return materialize(biases.withColumn("term", lit(key)), "biases")


def train_rating_model(
    ratings: DataFrame, iterations: int = 2, damping: float = DAMPING
) -> DataFrame:
    """Fit the model to `ratings` and return it as `RATING_MODEL` rows."""
    scale_midpoint = lit((MIN_RATING + MAX_RATING) / 2)
    mean = ratings.agg(coalesce(avg("rating"), scale_midpoint).alias("value"))
    baseline = ratings.withColumn("estimate", lit(mean.head().value))

    estimates = baseline
    for _ in range(max(iterations, 1)):
        movie_biases = _fit_biases(estimates, "movie_id", damping)
        user_biases = _fit_biases(
            _with_bias(baseline, movie_biases, "movie_id"), "user_id", damping
        )
        estimates = _with_bias(baseline, user_biases, "user_id")
    return RATING_MODEL.conform(
        union_by_name([movie_biases, user_biases, mean.withColumn("term", lit("mean"))])
    )


def predict_ratings(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Add `training_mean` and a non-null `predicted_rating` clamped to the rating scale."""
    mean = lit(model.filter(col("term") == "mean").head().value)
    estimates = pairs.withColumns({"training_mean": mean, "estimate": mean})
    for key in USER_MOVIE_KEY:
        estimates = _with_bias(estimates, model, key)
    clamped_rating = least(greatest("estimate", lit(MIN_RATING)), lit(MAX_RATING))
    return estimates.withColumn("predicted_rating", clamped_rating).drop("estimate")


def compute_rating_rmse(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that always predicts the training mean."""
    prediction_columns = {
        "model_rmse": "predicted_rating",
        "baseline_rmse": "training_mean",
    }
    metrics = (
        sqrt(avg((col("rating") - col(column)) ** 2)).alias(name)
        for name, column in prediction_columns.items()
    )
    return predictions.agg(count("*").alias("ratings"), *metrics)


def backtest_ratings(
    raw_ratings: DataFrame, cutoff: dt.date, warehouse: Warehouse
) -> DataFrame:
    """Train on the ratings before `cutoff`, save the model, and predict the later ratings."""
    ratings = materialize(latest_ratings(raw_ratings), "ratings")
    is_before_cutoff = col("rated_at") < start_of_day(cutoff)
    model = warehouse.store(
        RATING_MODEL, train_rating_model(ratings.filter(is_before_cutoff))
    )
    predictions = predict_ratings(ratings.filter(~is_before_cutoff), model)
    save_model_metrics(warehouse, RATING_MODEL.name, compute_rating_rmse(predictions))
    return predictions.select(*USER_MOVIE_KEY, "rating", "predicted_rating")


def run_predict_ratings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: dt.date = dt.date(2024, 3, 1),
) -> DataFrame:
    """Train on a dataset's ratings before `cutoff` and predict those on or after it."""
    raw_ratings = read_input(spark, data_dir, "user_ratings")
    return backtest_ratings(raw_ratings, cutoff, Warehouse.at(spark, target))
