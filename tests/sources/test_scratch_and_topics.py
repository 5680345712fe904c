from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, monotonically_increasing_id, timestamp_seconds

from playtrail.sources.scratch import (
    CHECKPOINT_DIR_CONFIG_KEY,
    materialize,
    create_scratch_dir,
)
from playtrail.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records
from tests.support import make_df, rows


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "example").inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "example")


def test_kafka_options_use_earliest_offsets_and_idempotent_producer():
    topic = KafkaTopic("broker:9092", "events", {"kafka.linger.ms": "5"})
    read_options = topic.reader_options(intake=100)
    write_options = topic.writer_options()
    assert (read_options["subscribe"], read_options["startingOffsets"]) == (
        "events",
        "earliest",
    )
    assert read_options["maxOffsetsPerTrigger"] == "100"
    assert (write_options["kafka.acks"], write_options["kafka.enable.idempotence"]) == (
        "all",
        "true",
    )
    assert write_options["kafka.linger.ms"] == "5"


def test_kafka_record_round_trip_preserves_per_key_order(spark):
    columns = {"message_key": "string", "key_seq": "bigint", "payload": "string"}
    sent = [("한", 2, "second"), (None, 1, None), ("한", 1, '{"é": 1}')]
    records = to_kafka_records(make_df(spark, columns, sent))
    assert records.dtypes == [("key", "binary"), ("value", "binary")]

    broker_columns = {
        "partition": lit(3),
        "offset": monotonically_increasing_id(),
        "timestamp": timestamp_seconds(lit(60)),
    }
    received = rows(from_kafka_records(records.withColumns(broker_columns)))
    assert {(receipt_id >> 48, sent_at) for receipt_id, _, _, sent_at in received} == {
        (3, 60)
    }
    assert [payload for _, key, payload, _ in received if key == "한"] == [
        '{"é": 1}',
        "second",
    ]
    assert [payload for _, key, payload, _ in received if key is None] == [None]
