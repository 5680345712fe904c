"""File-based streaming sources that tests append to between runs of a job."""

import json
import uuid
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playtrail.sources.dataset import stream_input
from playtrail.sources.topics import FolderTopic
from tests.support import make_input_rows


def _add_file_atomically(directory, table):
    """Write a hidden Parquet file, then rename it so readers never see a partial file."""
    temp_path = directory / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(table, temp_path)
    temp_path.rename(directory / temp_path.name[1:])


class TableFeed:
    """An appendable input table exposed as a streaming DataFrame."""

    def __init__(self, spark, data_dir, table, columns, **constants):
        self._folder = data_dir / f"{table}.parquet"
        self._folder.mkdir()
        self._rows = lambda records: make_input_rows(
            table, columns, records, **constants
        )
        self.stream = stream_input(spark, str(data_dir), table)

    def add(self, *records):
        _add_file_atomically(self._folder, self._rows(records))


class TopicFeed:
    """An appendable FolderTopic exposed as a streaming DataFrame."""

    def __init__(self, spark, data_dir):
        self._folder = data_dir / "topic"
        self._folder.mkdir()
        self.stream = FolderTopic(str(self._folder)).read_stream(spark)

    def add(self, *payloads):
        _add_file_atomically(
            self._folder, pa.table({"value": pa.array(payloads, pa.string())})
        )


def make_event_payload(user_id, event_ts, **fields):
    """Return the JSON payload for a user's event, with movie_id defaulting to 1."""
    return json.dumps(
        {"user_id": user_id, "movie_id": 1, "event_ts": event_ts, **fields}
    )


def crash_after_writing(start_job, settings):
    """Run a job and fail it after a batch is written but before the checkpoint commit."""

    def crash(batch):
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        start_job(replace(settings, after_batch=crash)).wait()
