"""Persist model evaluation metrics computed on held-out data."""

import logging

from pyspark.sql import DataFrame, Row

from playtrail.schemas import Table
from playtrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def save_model_metrics(
    warehouse: Warehouse, model_name: str, metrics: DataFrame
) -> Row:
    """Write the single row of `metrics` to `<model_name>_quality`, then log and return it."""
    table = Table(f"{model_name}_quality", dict(metrics.dtypes))
    metrics_row = warehouse.store(table, metrics).head()
    log.info("%s on held-out data: %s", model_name, metrics_row.asDict())
    return metrics_row
