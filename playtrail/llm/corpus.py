"""Read corpus tables and split documents into training and evaluation sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

_NUM_FOLDS = 5


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of the `documents`, `benchmark`, `labels` or `pages` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _fold_index() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split. False if `doc_id` is null."""
    return _fold_index().eqNullSafe(0)


def is_for_training() -> Column:
    """Return whether a document is in the training split. False if `doc_id` is null."""
    return coalesce(_fold_index() != 0, lit(False))
