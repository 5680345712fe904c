"""Batch inference on any event log, using models already saved in the warehouse."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from playtrail.models.anomalies import NORMAL_BEHAVIOUR, daily_behaviour, score_days
from playtrail.models.completion import (
    COMPLETION_MODEL,
    predict_completion,
    session_features,
)
from playtrail.models.ratings import RATING_MODEL, predict_ratings
from playtrail.schemas import USER_MOVIE_KEY, Table
from playtrail.sources.warehouse import Warehouse


class SavedModel(NamedTuple):
    """A saved model's table, input preparation function (`cases`) and prediction function."""

    table: Table
    cases: Callable[[DataFrame], DataFrame]
    predict: Callable[[DataFrame, DataFrame], DataFrame]

    def score(self, events: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Build inputs from `events` and score them; raise if the model is not in `warehouse`."""
        warehouse.require(self.table)
        return self.predict(self.cases(events), warehouse.read(self.table))


def _watched_pairs(events: DataFrame) -> DataFrame:
    return events.select(*USER_MOVIE_KEY).distinct()


SAVED_MODELS = {
    "anomalies": SavedModel(NORMAL_BEHAVIOUR, daily_behaviour, score_days),
    "completion": SavedModel(COMPLETION_MODEL, session_features, predict_completion),
    "ratings": SavedModel(RATING_MODEL, _watched_pairs, predict_ratings),
}
