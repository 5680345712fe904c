"""Tests for streaming progress reports and topic backlog. All messages are synthetic."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming.listener import JStreamingQueryListener

from playtrail.sources.topics import FolderTopic
from playtrail.streaming.runner import StreamJob, start_query
from tests.streaming.feeds import TopicFeed, make_event_payload
from tests.support import make_input_rows, rows


def create_populated_topic(spark, data_dir, num_files):
    feed = TopicFeed(spark, data_dir)
    for user_id in range(num_files):
        feed.add(make_event_payload(user_id, 60))
    return str(data_dir / "topic")


def start_reading(spark, path, settings):
    messages = FolderTopic(path).read_stream(spark, intake=1)
    return StreamJob(
        [start_query("reader", messages, lambda df, batch: None, settings)]
    )


def write_recorded_messages(data_dir, count):
    records = [(make_event_payload(second, 60), second) for second in range(count)]
    messages = make_input_rows("topic_messages", "payload sent_at", records)
    pq.write_table(messages, data_dir / "topic_messages.parquet")
    return str(data_dir)


@pytest.mark.parametrize("dropped", [(0,), (1,), (1, 2)])
def test_dropped_progress_event_raises(spark, tmp_path, settings, monkeypatch, dropped):
    original_on_progress = JStreamingQueryListener.onQueryProgress

    def forward_unless_dropped(listener, event):
        if event.progress().batchId() not in dropped:
            original_on_progress(listener, event)

    monkeypatch.setattr(
        JStreamingQueryListener, "onQueryProgress", forward_unless_dropped
    )
    with pytest.raises(RuntimeError, match=f"no reports of batches {dropped[0]} to"):
        start_reading(
            spark, create_populated_topic(spark, tmp_path, 3), settings
        ).wait()


def test_batches_are_reported_exactly_once_across_restart(spark, tmp_path, settings):
    def crash(batch):
        if batch.number == 2:
            raise OSError("power cut")

    path = create_populated_topic(spark, tmp_path, 4)
    reports = []
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_reading(spark, path, replace(settings, after_batch=crash)).wait(
            reports.append
        )
    start_reading(spark, path, settings).wait(reports.append)
    assert [progress.batchId for progress in reports] == [0, 1, 2, 3]
    assert not spark.streams._jsqm.listListeners()


def test_backlog_reads_each_file_only_once(spark, tmp_path):
    topic_dir = tmp_path / "a topic"
    (topic_dir / "later").mkdir(parents=True)
    topic = FolderTopic(str(topic_dir))

    def add_file(name, *seconds):
        sent_at = pa.array(
            [second * 10**6 for second in seconds], pa.timestamp("us", "UTC")
        )
        pq.write_table(pa.table({"sent_at": sent_at}), topic_dir / name)

    assert topic.backlog(spark, None, 0) == (0, None)
    add_file("first.parquet", 10, 30)
    assert topic.backlog(spark, None, 0) == (2, 30)
    # Deliberately corrupt the file so that reading it again would fail.
    (topic_dir / "first.parquet").write_text("not parquet")
    assert topic.backlog(spark, None, 1) == (1, 30)
    add_file("later/first.parquet", 20)
    assert topic.backlog(spark, None, 1) == (2, 30)
    add_file("é 5% [a]+{b}.parquet", 40, 50)
    assert topic.backlog(spark, None, 1) == (4, 50)
    (topic_dir / "first.parquet").unlink()
    assert topic.backlog(spark, None, 0) == (3, 50)
