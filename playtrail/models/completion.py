"""Predict, at the start of a logged session, the probability that the movie will be completed.

The logistic regression uses the session's first event and the historical completion rates of its
user, movie and device through the previous day. To avoid leakage, features use no data from after
the session starts.
"""

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    min_by,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from playtrail.functions.clock import HOUR_SEC, hour_of_day, start_of_day, utc_date
from playtrail.functions.numbers import total
from playtrail.models.reports import save_model_metrics
from playtrail.operators.grouping import union_by_name
from playtrail.operators.joins import lookup
from playtrail.operators.ordered import preceding_frame
from playtrail.plans.logged_sessions import LOGGED_SESSION_KEY
from playtrail.plans.sessions import is_event
from playtrail.schemas import EVENT_ORDER, Table
from playtrail.session import create_small_dataframe
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize
from playtrail.sources.warehouse import Warehouse

COMPLETION_MODEL = Table("completion_model", {"feature": "string", "weight": "double"})

HISTORY_KEYS = ("user_id", "movie_id", "device")
FEATURES = (
    "progress",
    "progress_squared",
    "hours_left",
    "is_unplaced",
    "attempt",
    "is_night",
    *(f"{key}_odds" for key in HISTORY_KEYS),
)
INTERCEPT = "intercept"

# Pseudocounts of finished and unfinished sessions, used to smooth the completion odds.
_PRIOR_FINISHED, _PRIOR_UNFINISHED = 2.0, 6.0
_MAX_MOVIE_HOURS = 6.0
_AUC_BINS = 10_000


def _session_starts(events: DataFrame) -> DataFrame:
    """Return each logged session's first-event features and earliest completion timestamp."""
    event_fields = struct("position_sec", "duration_sec", "session_seq", "device")
    sessions = events.groupBy(*LOGGED_SESSION_KEY).agg(
        F.min("event_timestamp").alias("start_ts"),
        F.min(when(is_event("complete"), col("event_timestamp"))).alias("completed_at"),
        min_by(event_fields, struct(*EVENT_ORDER)).alias("first"),
    )
    position = col("first.position_sec").cast("double")
    duration = col("first.duration_sec")
    progress = when((duration > 0) & position.between(0, duration), position / duration)
    hours_left = zeroifnull((1 - progress) * duration / HOUR_SEC)
    return sessions.select(
        *LOGGED_SESSION_KEY,
        "start_ts",
        "completed_at",
        utc_date("start_ts").alias("date"),
        lower(trim("first.device")).alias("device"),
        zeroifnull(progress).alias("progress"),
        zeroifnull(progress * progress).alias("progress_squared"),
        least(hours_left, lit(_MAX_MOVIE_HOURS)).alias("hours_left"),
        progress.isNull().cast("double").alias("is_unplaced"),
        log(greatest("first.session_seq", lit(1))).alias("attempt"),
        (hour_of_day("start_ts") < 4).cast("double").alias("is_night"),
    )


def _completion_log_odds(sessions: DataFrame, key: str) -> DataFrame:
    """Compute smoothed completion log odds per `key` and date, using only earlier dates."""
    starts = sessions.select(key, "date", lit(1).alias("started"))
    completions = sessions.filter(isnotnull("completed_at")).select(
        key, utc_date("completed_at").alias("date"), lit(1).alias("finished")
    )
    daily = union_by_name([starts, completions]).groupBy(key, "date")
    daily = daily.agg(
        total("started").alias("started"), total("finished").alias("finished")
    )

    history_window = preceding_frame(Window.partitionBy(key).orderBy("date"))
    started, finished = (
        zeroifnull(F.sum(name).over(history_window)) for name in ("started", "finished")
    )
    odds = (finished + _PRIOR_FINISHED) / (started - finished + _PRIOR_UNFINISHED)
    return daily.select(key, "date", log(odds).alias(f"{key}_odds"))


def session_features(events: DataFrame) -> DataFrame:
    """Return one row per logged session with `start_ts`, `completed_at` and non-null `FEATURES`."""
    sessions = features = materialize(_session_starts(events), "session-starts")
    for key in HISTORY_KEYS:
        features = lookup(features, _completion_log_odds(sessions, key), [key, "date"])
    return features.select(*LOGGED_SESSION_KEY, "start_ts", "completed_at", *FEATURES)


def train_completion_model(features: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on data from before `cutoff` and return the weights as `COMPLETION_MODEL` rows.

    If either class is missing from the training data, fall back to an intercept-only model that
    predicts the smoothed overall completion rate.
    """
    training_data = features.filter(col("start_ts") < start_of_day(cutoff)).select(
        array_to_vector(array(*FEATURES)).alias("features"),
        (col("completed_at") < start_of_day(cutoff))
        .eqNullSafe(True)
        .cast("double")
        .alias("label"),
    )
    label_counts = training_data.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    )
    finished, unfinished = label_counts.head()
    if finished and unfinished:
        model = LogisticRegression(family="binomial", regParam=0.005, tol=1e-4).fit(
            training_data
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(FEATURES, map(float, model.coefficients))),
        }
    else:
        odds = (finished + _PRIOR_FINISHED) / (unfinished + _PRIOR_UNFINISHED)
        weights = {INTERCEPT: math.log(odds)}
    return create_small_dataframe(
        features.sparkSession, COMPLETION_MODEL.columns, weights.items()
    )


def predict_completion(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return each session's predicted completion `probability` and actual `completed` label."""
    weights = dict(model.collect())
    terms = (col(name) * weights.get(name, 0.0) for name in FEATURES)
    log_odds = sum(terms, lit(weights[INTERCEPT]))
    return features.select(
        *LOGGED_SESSION_KEY,
        "start_ts",
        isnotnull("completed_at").alias("completed"),
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )


def evaluate_completion_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the Brier score and approximate the ROC AUC from finely binned probabilities."""
    error = col("probability") - col("completed").cast("double")
    bins = predictions.groupBy(floor(col("probability") * _AUC_BINS).alias("step")).agg(
        count_if("completed").cast("double").alias("finished"),
        count_if(~col("completed")).cast("double").alias("unfinished"),
        F.sum(error * error).alias("squared_miss"),
    )
    negatives_below = (
        F.sum("unfinished").over(Window.orderBy("step")) - col("unfinished") / 2
    )
    finished = total("finished")
    unfinished = total("unfinished")
    return bins.withColumn("wins", col("finished") * negatives_below).agg(
        (finished + unfinished).cast("bigint").alias("sessions"),
        try_divide(F.sum("wins"), finished * unfinished).alias("auc"),
        try_divide(F.sum("squared_miss"), finished + unfinished).alias("brier_score"),
    )


def backtest_completion(
    events: DataFrame, cutoff: dt.date, warehouse: Warehouse
) -> DataFrame:
    """Train on the events before `cutoff`, save the model, and score the later sessions."""
    features = materialize(session_features(events), "session-features")
    model = warehouse.store(COMPLETION_MODEL, train_completion_model(features, cutoff))
    predictions = predict_completion(
        features.filter(col("start_ts") >= start_of_day(cutoff)), model
    )
    save_model_metrics(
        warehouse, COMPLETION_MODEL.name, evaluate_completion_predictions(predictions)
    )
    return predictions


def run_predict_completion(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: dt.date = dt.date(2024, 3, 18),
) -> DataFrame:
    """Predict the completion probability of sessions that start on or after `cutoff`."""
    events = read_input(spark, data_dir, "viewing_events")
    return backtest_completion(events, cutoff, Warehouse.at(spark, target))
