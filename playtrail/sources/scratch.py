"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtrail.sources.filesystem import hadoop_path

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory under `spark.checkpoint.dir`, deleted on application exit."""
    path = f"{_get_scratch_root(spark)}/playtrail-{label}-{uuid.uuid4().hex}"
    jvm_path, fs = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)
    fs.deleteOnExit(jvm_path)
    return path


class ScratchTable:
    """A temporary table that is overwritten on each write, so a stream can reuse it."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._path = f"{create_scratch_dir(spark, label)}/rows"

    def fill(self, rows: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Overwrite the table with `rows` and read it back, using `schema` if given."""
        rows.write.mode("overwrite").parquet(self._path)
        return self._spark.read.schema(schema or rows.schema).parquet(self._path)


def alternating_tables(spark: SparkSession, label: str) -> Iterator[ScratchTable]:
    """Alternate between two scratch tables so each iteration can read the previous result."""
    return cycle([ScratchTable(spark, label), ScratchTable(spark, label)])


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a new scratch table and read it back.

    This truncates the lineage and tolerates executor loss. It also gives the optimizer accurate
    size statistics, so the result is broadcast only if it is actually small.
    """
    return ScratchTable(rows.sparkSession, label).fill(rows)
