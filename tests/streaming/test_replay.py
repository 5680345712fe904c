"""Tests for choosing the number of state partitions for a replay."""

import pytest

from playtrail.streaming.replay import DELIVERY_COLUMN, Replay, play
from playtrail.streaming.runner import StreamJob
from tests.support import make_df

CORES = 12


@pytest.fixture
def partitions_for(spark, set_conf, monkeypatch):
    """Return a function mapping replay size in MB to state partitions, given 500 shuffle partitions."""
    set_conf("spark.sql.shuffle.partitions", "500")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", CORES)

    def get_state_partitions(size_mb):
        replay = Replay(
            make_df(spark, {"number": "int", DELIVERY_COLUMN: "int"}, [(1, 0)])
        )
        partition_counts = []
        replay.size = size_mb * 2**20

        def start_stub_job(settings):
            partition_counts.append(settings.state_partitions)
            return StreamJob([])

        play(start_stub_job, replay)
        return partition_counts[0]

    return get_state_partitions


def test_state_metrics_scale_linearly_with_replay_size(partitions_for):
    # Each task reports a metric per partition, so the total is the partition count squared.
    for size_mb in (200, 1200, 100_000):
        assert size_mb / 4 < partitions_for(size_mb) ** 2 <= size_mb


def test_state_partitions_scale_to_cores_and_are_capped_at_shuffle_partitions(
    partitions_for,
):
    assert [partitions_for(size_mb) for size_mb in (0, 7, 50, 10**7)] == [
        4,
        7,
        CORES,
        500,
    ]
