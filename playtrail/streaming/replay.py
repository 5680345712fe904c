"""Replay stored rows through a streaming job, for backfills and drills.

The rows are split into chunks called deliveries, which are moved into a watched directory one at a
time. The job starts once per delivery and stops when it has caught up, so it never reads a partial
delivery and always resumes from its checkpoint. The last delivery is the end-of-input marker, which
closes all windows.
"""

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from playtrail.functions.clock import DAY_SEC, MIN_EPOCH_SEC
from playtrail.functions.evaluation import evaluate_once
from playtrail.session import get_shuffle_partitions
from playtrail.sources.filesystem import Location
from playtrail.sources.scratch import create_scratch_dir
from playtrail.sources.topics import FolderTopic, end_of_input
from playtrail.streaming.runner import StreamJob, StreamSettings, run_with_restarts

DELIVERY_COLUMN = "delivery"
ROWS_PER_DELIVERY = 1_000_000_000
MIN_DELIVERIES = 3

_END_DELIVERY = 2**63 - 1
_MEGABYTE = 2**20
_MIN_STATE_PARTITIONS = 4
# Sorted input produces few files per delivery, and tasks can only split a file by row group.
_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 100_000}


def assign_deliveries(
    df: DataFrame, order_by: Column, rows_per_delivery: int = ROWS_PER_DELIVERY
) -> DataFrame:
    """Add a `delivery` column that buckets rows by approximate quantiles of numeric `order_by`.

    Targets about `rows_per_delivery` rows per bucket, with at least `MIN_DELIVERIES` buckets.
    Ordering by event time ensures that no row is late. Rows with a null `order_by` come first.
    """
    num_buckets = max(math.ceil(df.count() / rows_per_delivery), MIN_DELIVERIES)
    sort_key = order_by.cast("double")
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    bounds = df.select(sort_key.alias("at")).approxQuantile(
        "at", probabilities, 0.1 / num_buckets
    )
    exceeded_bounds = evaluate_once(
        sort_key, lambda key: F.filter(lit(bounds), lambda bound: key > bound)
    )
    return df.withColumn(DELIVERY_COLUMN, size(exceeded_bounds))


class Replay:
    """Stages rows for release as a stream, ordered by their integer `delivery` column.

    `in_time_order` indicates that deliveries are in event-time order, so no row is late.
    """

    def __init__(self, df: DataFrame, in_time_order: bool = False):
        self.spark = df.sparkSession
        self.in_time_order = in_time_order
        root = Location(self.spark, create_scratch_dir(self.spark, "replay"))
        self._waiting = root / "waiting"
        self._released = root / "released"
        self._released.make_folder()

        end_marker_df = end_of_input(self.spark).withColumn(
            DELIVERY_COLUMN, lit(_END_DELIVERY)
        )
        feed_df = df.unionByName(end_marker_df, allowMissingColumns=True)
        feed_df.write.options(**_ROW_GROUP_OPTIONS).partitionBy(
            DELIVERY_COLUMN
        ).parquet(str(self._waiting))
        self._schema = feed_df.drop(DELIVERY_COLUMN).schema
        self.size = self._waiting.size()

        partitions = (name.partition("=") for name in self._waiting.names())
        delivery_ids = {
            int(value) for column, _, value in partitions if column == DELIVERY_COLUMN
        }
        self.deliveries = sorted(delivery_ids - {_END_DELIVERY})

    def stream(self) -> DataFrame:
        """Read the released rows as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self._schema)
        return reader.parquet(str(self._released), recursiveFileLookup=True)

    def messages(self) -> DataFrame:
        """Read the released rows as a topic stream. Requires `key` and `value` columns."""
        return FolderTopic(str(self._released)).read_stream(self.spark)

    def release(self, step: int, with_end: bool) -> None:
        """Release the delivery at index `step`, if any, and optionally the end-of-input marker."""
        for delivery_id in (
            self.deliveries[step : step + 1] + [_END_DELIVERY] * with_end
        ):
            (self._waiting / f"{DELIVERY_COLUMN}={delivery_id}").move_to(
                self._released / f"part-{delivery_id}"
            )


def state_partitions(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of state partitions for a replay of the given size.

    Each state partition writes files in every batch, so a small replay gets one per megabyte, up
    to one per core. Each task also sends the driver a metric per partition, an overhead quadratic
    in the partition count. Additional task waves therefore scale with the square root of the size.
    """
    size_mb = math.ceil(size_bytes / _MEGABYTE)
    cores = spark.sparkContext.defaultParallelism
    task_waves = max(math.isqrt(size_mb) // cores, 1)
    num_partitions = max(min(size_mb, task_waves * cores), _MIN_STATE_PARTITIONS)
    return min(get_shuffle_partitions(spark), num_partitions)


def play(
    start_job: Callable[[StreamSettings], StreamJob], *replays: Replay, end: bool = True
) -> str:
    """Run a job over all deliveries of the given replays and return its new checkpoint path.

    `start_job` starts the job on the replays' streams with the supplied settings. If `end` is
    False, no end-of-input marker is sent, so windows the watermark has not passed stay open.
    """
    spark = replays[0].spark
    size_bytes = sum(replay.size for replay in replays)
    settings = StreamSettings(
        checkpoint=create_scratch_dir(spark, "checkpoint"),
        trigger_sec=None,
        state_partitions=state_partitions(spark, size_bytes),
        # Historical rows are not validated against the current time.
        max_ahead_sec=None,
        head_start_days=-MIN_EPOCH_SEC // DAY_SEC,
        in_time_order=all(replay.in_time_order for replay in replays),
    )

    def process_available(close_when_idle: bool) -> None:
        start_job(replace(settings, close_when_idle=close_when_idle)).wait()

    num_steps = max(1, *(len(replay.deliveries) for replay in replays))
    for step in range(num_steps):
        is_last = step == num_steps - 1
        for replay in replays:
            replay.release(step, with_end=end and is_last)
        # Potentially late rows must be checked against the watermark from the previous delivery.
        run_with_restarts(
            partial(
                process_available, close_when_idle=is_last or not settings.in_time_order
            )
        )
    return settings.checkpoint
