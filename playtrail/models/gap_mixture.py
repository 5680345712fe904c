"""Model within-session and between-session gaps to help choose a session timeout between them.

A two-component Gaussian mixture is fitted to the log of the gaps between a user's events on a
movie. Each expectation-maximization (EM) iteration is a single aggregation that returns six sums.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, inline, lit, log, struct

from playtrail.functions.clock import (
    DAY_SEC,
    MICROS_PER_SEC,
    MINUTE_SEC,
    micros_between,
)
from playtrail.functions.numbers import total
from playtrail.operators.ordered import Lag, scan
from playtrail.schemas import EVENT_ORDER, USER_MOVIE_KEY
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize

# Keeps a component from collapsing onto one frequent gap, such as the player's heartbeat.
MIN_STDDEV = 0.01


class Component(NamedTuple):
    """A Gaussian mixture component over the natural logarithm of a gap in seconds."""

    component: str
    weight: float
    mean_log: float
    sd_log: float

    def log_likelihood(self, log_gap: Column) -> Column:
        """Return log(weight * density), up to a constant shared by all components."""
        log_scale = (
            math.log(self.weight / self.sd_log) if self.weight > 0 else -math.inf
        )
        z_score = (log_gap - self.mean_log) / self.sd_log
        return log_scale - z_score * z_score / 2

    def refitted(
        self, soft_count: float, diff_sum: float, sq_diff_sum: float, gap_count: int
    ) -> "Component":
        """Return the component with updated parameters (the M-step).

        Takes the responsibility-weighted sums of 1, d and d^2, where d is `log_gap - mean_log`.
        """
        if soft_count == 0:
            return self._replace(weight=0.0)
        mean_shift = diff_sum / soft_count
        stddev = math.sqrt(
            max(sq_diff_sum / soft_count - mean_shift * mean_shift, MIN_STDDEV**2)
        )
        return Component(
            self.component, soft_count / gap_count, self.mean_log + mean_shift, stddev
        )


INITIAL_COMPONENTS = (
    Component("within", 0.5, math.log(MINUTE_SEC), 1.0),
    Component("between", 0.5, math.log(DAY_SEC), 1.0),
)


def event_gaps(events: DataFrame) -> DataFrame:
    """Count the gaps of at least one second between a user's consecutive events on a movie.

    Returns one row per distinct gap length, with `log_gap` and its frequency in `gaps`.
    """
    steps = {"previous": Lag(["event_timestamp"])}
    lagged = scan(
        events.select(*USER_MOVIE_KEY, *EVENT_ORDER), USER_MOVIE_KEY, EVENT_ORDER, steps
    )
    gap_micros = micros_between("previous.event_timestamp", "event_timestamp")
    gap_counts = (
        lagged.filter(gap_micros >= MICROS_PER_SEC)
        .groupBy(gap_micros.alias("micros"))
        .count()
    )
    log_gap = log(col("micros") / MICROS_PER_SEC)
    return gap_counts.select(log_gap.alias("log_gap"), col("count").alias("gaps"))


def _run_em_step(
    gaps: DataFrame, components: tuple[Component, Component], gap_count: int
) -> tuple:
    log_gap = col("log_gap")
    first, second = components
    # Use odds to avoid dividing densities that both underflow to zero far out in a tail.
    odds = exp(second.log_likelihood(log_gap) - first.log_likelihood(log_gap))
    inverse_odds = exp(first.log_likelihood(log_gap) - second.log_likelihood(log_gap))

    aggregates = []
    for component, odds_against in zip(components, (odds, inverse_odds)):
        soft_count = col("gaps") / (odds_against + 1)
        diff = log_gap - component.mean_log
        moments = (soft_count, soft_count * diff, soft_count * diff * diff)
        aggregates.append(array(*map(F.sum, moments)))
    totals = gaps.agg(*aggregates).head()
    return tuple(
        current.refitted(*moments, gap_count)
        for current, moments in zip(components, totals)
    )


def fit_gap_mixture(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit the `within` and `between` components by EM. Return no rows if there are no gaps."""
    gaps = materialize(event_gaps(events), "gaps")
    totals = gaps.agg(total("gaps").alias("gap_count"))
    components = INITIAL_COMPONENTS
    if gap_count := totals.head().gap_count:
        for _ in range(iterations):
            components = _run_em_step(gaps, components, gap_count)

    component_structs = (
        struct(*(lit(value).alias(name) for name, value in component._asdict().items()))
        for component in components
    )
    return totals.filter(col("gap_count") > 0).select(
        inline(array(*component_structs)), "gap_count"
    )


def run_fit_gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian mixture to the gaps between events in the event log."""
    return fit_gap_mixture(read_input(spark, data_dir, "viewing_events"))
