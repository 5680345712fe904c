"""Compare the iterative jobs with NumPy reference implementations."""

import numpy as np
import pytest

from playtrail.crosscheck import load_statements
from playtrail.models.flow_rank import compute_movie_page_rank
from playtrail.models.gap_mixture import (
    MIN_STDDEV,
    fit_gap_mixture,
    run_fit_gap_mixture,
)
from tests.support import make_event_log_df, rows, sql_rows


def test_page_rank_matches_power_iteration(spark):
    # Movie 3 is a dangling node, movie 4 is isolated, and rewatching movie 0 adds no edge.
    paths = {1: [0, 1, 2, 0], 2: [0, 1, 3], 3: [2, 0, 3], 4: [4]}
    views = [
        (user, movie, time) for user in paths for time, movie in enumerate(paths[user])
    ]
    tied_views = [(5, 2, 0), (5, 1, 0)]
    weights = np.zeros((5, 5))
    for source, target in [(0, 1), (1, 2), (0, 1), (1, 3), (2, 0), (0, 3), (1, 2)]:
        weights[source, target] += 1

    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 5
    )
    scores = np.full(5, 1 / 5)
    for _ in range(20):
        scores = 0.85 * scores @ transition_matrix + 0.15 / 5

    events = make_event_log_df(
        spark, "user_id movie_id event_timestamp", views + tied_views
    )
    movies, in_weights, actual = zip(*rows(compute_movie_page_rank(events)))
    assert (movies, in_weights) == (tuple(range(5)), tuple(weights.sum(axis=0)))
    assert np.allclose(actual, scores, rtol=1e-12)


def test_gap_mixture_matches_reference_expectation_maximization(spark, awkward_dataset):
    gaps = sql_rows(awkward_dataset, load_statements()["event_gaps"])
    log_gaps = np.log(gaps)
    weight = np.full(2, 0.5)
    mean = np.log([86400.0, 60.0])
    stddev = np.ones(2)
    for _ in range(20):
        density = weight / stddev * np.exp(-(((log_gaps - mean) / stddev) ** 2) / 2)
        posterior = density / density.sum(axis=1, keepdims=True)
        weight = posterior.mean(axis=0)
        mean = (posterior * log_gaps).sum(axis=0) / posterior.sum(axis=0)
        variance = (posterior * (log_gaps - mean) ** 2).sum(axis=0) / posterior.sum(
            axis=0
        )
        stddev = np.maximum(np.sqrt(variance), 0.01)

    names, *params, counts = zip(*rows(run_fit_gap_mixture(spark, awkward_dataset)))
    assert (names, counts) == (("between", "within"), (len(gaps), len(gaps)))
    assert np.allclose(params, [weight, mean, stddev], rtol=1e-9)


def test_gap_mixture_handles_constant_gaps_and_no_gaps(spark):
    periodic_events = make_event_log_df(spark, "event_timestamp", [(0,), (60,), (120,)])
    _, within = rows(fit_gap_mixture(periodic_events, iterations=3))
    assert within[1:] == pytest.approx((1, np.log(60), MIN_STDDEV, 2))
    assert fit_gap_mixture(
        make_event_log_df(spark, "event_timestamp", [(0,), (0.5,)])
    ).isEmpty()


def test_page_rank_is_uniform_without_edges(spark):
    events = make_event_log_df(spark, "user_id movie_id", [(1, 1), (2, 2)])
    assert rows(compute_movie_page_rank(events, iterations=2)) == [
        (1, 0, 0.5),
        (2, 0, 0.5),
    ]
