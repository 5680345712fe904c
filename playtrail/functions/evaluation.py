"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, transform


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return transform(array(expr), func)[0]


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed payload, evaluating it only once per row.

    Spark pushes filters below a projection by inlining the projected expressions. It cannot push
    them below a generator, so the expression is wrapped in a single-element `explode`.
    """
    return df.withColumn(name, explode_outer(array(expr)))
