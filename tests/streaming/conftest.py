import pytest

from playtrail.streaming.runner import StreamSettings


@pytest.fixture
def settings(tmp_path):
    """Return settings that process available data and stop. Runs in a test share a checkpoint."""
    return StreamSettings(
        str(tmp_path / "checkpoint"), trigger_sec=None, state_partitions=2
    )
