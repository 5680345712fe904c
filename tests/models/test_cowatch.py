import math
import random
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql.functions import col, floor

from playtrail.models.cowatch import AudienceIndex, cowatch_groups, similar_movies
from tests.support import make_event_log_df, rows


def generate_random_views(seed, num_wide_accounts, watch_probability):
    """Generate views for regular users (a few related movies) and wide accounts (catalog-wide)."""
    rng = random.Random(seed)
    base_movies = {user: int(rng.triangular(0, 60, 0)) for user in range(500)}
    views = {
        (user, base + rng.randrange(2) * 30)
        for user, base in base_movies.items()
        for _ in range(2)
    }
    for account in range(-num_wide_accounts, 0):
        views |= {
            (account, movie) for movie in range(90) if rng.random() < watch_probability
        }
    return sorted(views)


def reference_overlaps(views):
    audiences = {}
    for user, movie in views:
        audiences.setdefault(movie, set()).add(user)
    for (movie, left), (neighbour, right) in permutations(audiences.items(), 2):
        if len(left & right) >= 2:
            yield movie, neighbour, len(left & right), Fraction(
                len(left & right), len(left | right)
            )


@pytest.fixture(scope="module", params=[(1, 1.0), (4, 0.6), (70, 0.12)], ids=str)
def case(request, spark):
    """Return views and their index for 1, 4 and 70 wide accounts (70 exceeds a 64-bit word)."""
    views = generate_random_views(1, *request.param)
    return views, AudienceIndex(
        make_event_log_df(spark, "user_id movie_id", views * 2), wide_account_movies=4
    )


def test_similar_movies_match_brute_force(case):
    views, audiences = case
    neighbours = {}
    for movie, neighbour, overlap, similarity in reference_overlaps(views):
        neighbours.setdefault(movie, []).append((-similarity, -overlap, neighbour))
    assert rows(similar_movies(audiences, top=3)) == [
        (movie, rank, neighbour, -overlap, float(-similarity))
        for movie in sorted(neighbours)
        for rank, (similarity, overlap, neighbour) in enumerate(
            sorted(neighbours[movie])[:3], start=1
        )
    ]


def test_cowatch_groups_match_reference_connected_components(case):
    views, audiences = case
    groups = {movie: {movie} for _, movie in views}
    for movie, neighbour, _, similarity in reference_overlaps(views):
        if similarity >= Fraction(1, 5):
            merged = groups[movie] | groups[neighbour]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (movie, min(group), len(group)) for movie, group in sorted(groups.items())
    ]
    assert rows(cowatch_groups(audiences, Fraction(1, 5))) == expected


def collect_candidate_pairs(audiences, monkeypatch, run_query):
    """Count the candidate pairs generated from wide accounts, before aggregation."""
    original_propose, counts = audiences._propose, []

    def spy_propose(*args, **kwargs):
        pairs = original_propose(*args, **kwargs)
        counts.append(pairs.count())
        return pairs

    with monkeypatch.context() as patch:
        patch.setattr(audiences, "_propose", spy_propose)
        run_query(audiences)
    return sum(counts)


@pytest.mark.parametrize("crawlers", [3, 70])
def test_candidate_pairs_scale_linearly_for_full_catalog_crawlers(
    spark, monkeypatch, crawlers
):
    num_views = crawlers * 1000
    crawler_views = spark.range(num_views).select(
        (col("id") % crawlers).alias("user_id"),
        floor(col("id") / crawlers).alias("movie_id"),
    )
    audiences = AudienceIndex(crawler_views)
    assert (
        collect_candidate_pairs(audiences, monkeypatch, similar_movies)
        <= 11 * num_views
    )
    assert collect_candidate_pairs(audiences, monkeypatch, cowatch_groups) <= num_views


def test_random_half_catalog_accounts_generate_fewer_pairs_than_self_join(
    spark, monkeypatch
):
    rng = random.Random(1)
    views = [
        (user, movie) for user in range(20) for movie in rng.sample(range(1000), 500)
    ]
    audiences = AudienceIndex(make_event_log_df(spark, "user_id movie_id", views))
    self_join_size = 20 * math.comb(500, 2)
    assert (
        collect_candidate_pairs(audiences, monkeypatch, similar_movies)
        < 0.7 * self_join_size
    )
    assert (
        collect_candidate_pairs(audiences, monkeypatch, cowatch_groups)
        < 0.8 * self_join_size
    )
