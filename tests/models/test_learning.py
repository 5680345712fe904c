"""Test the trained models on held-out data."""

import datetime as dt
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit, timestamp_seconds

from playtrail.functions.clock import start_of_day
from playtrail.models import anomalies, clusters, completion, ratings, recommendations
from playtrail.models.scoring import SAVED_MODELS
from playtrail.sources.dataset import read_input
from tests.support import (
    DAY,
    day,
    make_input_df,
    make_event_log_df,
    physical_plan,
    rows,
    values,
)

CUTOFF = dt.date(2024, 3, 18)


def quality(warehouse, table):
    return warehouse.spark.read.parquet(f"{warehouse.path(table)}_quality").head()


def test_rating_model_beats_mean_baseline(spark, warehouse, medium_dataset):
    raw = read_input(spark, medium_dataset, "user_ratings")
    predictions = ratings.backtest_ratings(raw, dt.date(2024, 3, 1), warehouse)
    labels, predicted = np.array(rows(predictions, "rating", "predicted_rating")).T

    metrics = quality(warehouse, ratings.RATING_MODEL)
    assert 0.5 <= predicted.min() and predicted.max() <= 5
    assert metrics.model_rmse == pytest.approx(
        np.sqrt(np.mean((labels - predicted) ** 2))
    )
    assert metrics.model_rmse < 0.8 * metrics.baseline_rmse


def test_cold_start_predicts_training_mean_without_leakage(spark, warehouse):
    rating_rows = [
        (1, 1, 4.0, 0),
        (2, 2, 2.0, 0),
        (3, 3, 0.5, DAY),
        (4, 4, 45.0, 0),
        (None, 1, 5.0, 0),
    ]
    raw = make_input_df(
        spark, "user_ratings", "user_id movie_id rating epoch_sec", rating_rows
    )
    assert rows(ratings.backtest_ratings(raw, day(1), warehouse)) == [(3, 3, 0.5, 3.0)]

    saved_model = warehouse.read(ratings.RATING_MODEL)
    (predicted,) = values(
        ratings.predict_ratings(raw.where("user_id = 1"), saved_model),
        "predicted_rating",
    )
    assert 3 < predicted < 4
    events = make_event_log_df(spark, "user_id movie_id", [(1, 1), (1, 1)])
    assert values(
        SAVED_MODELS["ratings"].score(events, warehouse), "predicted_rating"
    ) == [predicted]


def test_recommendations_match_brute_force_scoring(spark, warehouse, medium_dataset):
    events = read_input(spark, medium_dataset, "viewing_events")
    recommended = recommendations.backtest_recommendations(events, CUTOFF, warehouse)

    train_events = events.where(col("event_timestamp") < start_of_day(CUTOFF))
    views_with_genre = set(rows(train_events, "user_id", "movie_id", "genre"))
    views = {(user, movie) for user, movie, _ in views_with_genre}
    viewer_counts = Counter(movie for _, movie in views)
    label_counts = Counter(
        (movie, genre) for _, movie, genre in views_with_genre if genre is not None
    )
    genre_by_movie = dict.fromkeys(viewer_counts, "unknown")
    genre_by_movie.update(
        sorted(label_counts, key=lambda pair: (-label_counts[pair], pair), reverse=True)
    )
    genre_counts = Counter(genre_by_movie[movie] for _, movie in views)

    expected = []
    smoothing = recommendations.SMOOTHING_MOVIES
    for user in sorted({user for user, _ in views}):
        user_genre_counts = Counter(
            genre_by_movie[movie] for viewer, movie in views if viewer == user
        )
        scores = [
            (user_genre_counts[genre] + smoothing * genre_counts[genre] / len(views))
            / (user_genre_counts.total() + smoothing)
            * (viewer_counts[movie] / genre_counts[genre])
            for movie, genre in genre_by_movie.items()
            if (user, movie) not in views
        ]
        expected += sorted(scores, reverse=True)[:10]
    actual = rows(recommended)
    assert np.allclose([score for *_, score in actual], expected, rtol=1e-12)
    assert not views & {(user, movie) for user, _, movie, _ in actual}

    metrics = quality(warehouse, recommendations.RECOMMENDATIONS)
    assert metrics.model_hits >= metrics.baseline_hits / 2
    assert metrics.model_movies >= metrics.baseline_movies * 2


def test_candidate_scoring_does_not_broadcast_unbounded_tables(spark):
    views = [(user, 5 * user + n, f"genre {n}") for user in range(20) for n in range(5)]
    scored = recommendations.score_candidates(
        make_event_log_df(spark, "user_id movie_id genre", views)
    )
    assert {row.user_id for row in scored.collect()} == set(range(20))

    joins = re.findall(r"Broadcast\w+Join .*", physical_plan(scored))
    assert [join for join in joins if re.search("user_id|movie_id|slot", join)] == []


def test_recommends_all_unseen_movies_when_fewer_than_top_k(spark, warehouse):
    events = make_event_log_df(
        spark, "user_id movie_id", [(1, 1), (1, 2), (1, 3), (2, 2)]
    )
    recommended = recommendations.backtest_recommendations(events, day(1), warehouse)
    assert rows(recommended.drop("score")) == [(2, 1, 1), (2, 2, 3)]


def test_completion_model_beats_random_baseline(spark, warehouse, medium_dataset):
    events = read_input(spark, medium_dataset, "viewing_events")
    predictions = completion.backtest_completion(events, CUTOFF, warehouse)
    positive_scores = np.array(values(predictions.where("completed"), "probability"))
    negative_scores = np.array(
        values(predictions.where("NOT completed"), "probability")
    )

    auc = (positive_scores[:, None] > negative_scores).mean()
    assert auc > 0.65
    assert quality(warehouse, completion.COMPLETION_MODEL).auc == pytest.approx(
        auc, abs=0.001
    )


def test_completion_features_do_not_leak_future_events(spark, awkward_dataset):
    events = read_input(spark, awkward_dataset, "viewing_events")
    full_features = completion.session_features(events).drop("completed_at")
    starts = values(full_features, "start_ts")
    cutoff_ts = timestamp_seconds(lit(starts[len(starts) * 3 // 4]))

    features_at_cutoff = completion.session_features(
        events.where(col("event_timestamp") <= cutoff_ts)
    )
    actual = rows(features_at_cutoff.drop("completed_at"))
    assert actual == rows(full_features.where(col("start_ts") <= cutoff_ts))
    assert np.isfinite([row[-len(completion.FEATURES) :] for row in actual]).all()


def test_completion_without_training_data_falls_back_to_a_constant(spark, warehouse):
    events = make_event_log_df(spark, "event_timestamp", [(DAY,)])
    predictions = completion.backtest_completion(events, day(1), warehouse)
    assert values(predictions, "probability") == [0.25]


def test_viewers_are_assigned_to_nearest_centroid(spark, warehouse, medium_dataset):
    events = read_input(spark, medium_dataset, "viewing_events")
    viewers = clusters.cluster_viewers(events, warehouse).toPandas()
    viewers = viewers.set_index("user_id").sort_index()
    counts = events.groupBy("user_id", "genre").count().dropna().toPandas()
    counts = counts.pivot(index="user_id", columns="genre", values="count").fillna(0)
    assert (viewers.event_count == counts.sum(axis=1)).all()
    assert (viewers.top_genre == counts.idxmax(axis=1)).all()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(viewers.cluster_id).mean()
    distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(clusters.NUM_CLUSTERS))
    assert (distances.argmin(axis=1) == viewers.cluster_id).mean() >= 0.99
    assert (
        distances.min(axis=1).sum()
        < 0.8 * ((profiles - profiles.mean()) ** 2).values.sum()
    )

    for cluster_id, size, genre, share in rows(warehouse.read(clusters.TASTE_CLUSTERS)):
        assert size == (viewers.cluster_id == cluster_id).sum()
        assert share == pytest.approx(centroids.at[cluster_id, genre])


def test_identical_high_dimensional_profiles_share_a_cluster(spark, warehouse):
    genres = [f"genre {i}" for i in range(512)]
    views = [(user, genre) for user in (1, 2) for genre in genres] + [
        (3, genres[0]),
        (4, None),
    ]
    assignments = clusters.cluster_viewers(
        make_event_log_df(spark, "user_id genre", views), warehouse
    )
    first, second, third = (
        cluster for _, cluster in rows(assignments, "user_id", "cluster_id")
    )
    assert first == second != third


def test_high_cardinality_genres_get_distinct_feature_indices(spark, warehouse):
    main_views = [(user, f"main {user % 6}") for user in range(600) for _ in range(9)]
    events = make_event_log_df(
        spark, "user_id genre", main_views + [(n, f"niche {n}") for n in range(600)]
    )
    counts = events.groupBy("user_id", "genre").agg(count("*").alias("events"))
    profiles = clusters.viewer_profiles(counts).collect()
    assert len({index for user in profiles for index in user.features.indices}) == 606

    assignments = set(
        rows(clusters.cluster_viewers(events, warehouse), "top_genre", "cluster_id")
    )
    assert sorted(cluster for _, cluster in assignments) == list(range(6))


def test_injected_anomalies_are_detected_with_suspected_cause(
    spark, warehouse, medium_dataset
):
    # Inject three synthetic anomalous accounts among the normal viewers.
    columns = "user_id event_timestamp event_type movie_id device position_sec"
    bot = [(-1, second, "seek", 1, "web", 1) for second in range(0, DAY, 20)]
    shared = [(-2, 0, "play", movie, f"device {movie % 9}", 1) for movie in range(30)]
    faulty = [(-3, second, "play", 1, "tv", -1) for second in range(30)]
    events = read_input(spark, medium_dataset, "viewing_events")
    events = events.unionByName(
        make_event_log_df(spark, columns, bot + shared + faulty)
    )

    scores = anomalies.viewer_anomaly_scores(events, warehouse)
    assert rows(scores.where("user_id < 0"), "user_id", "suspected_cause") == [
        (-3, "faulty_player"),
        (-2, "shared_account"),
        (-1, "bot"),
    ]
    assert scores.where("is_anomaly").count() < 0.03 * scores.count()
