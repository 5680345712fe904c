import json
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from playtrail.ingest.messages import (
    decode_any_version,
    decode_messages,
    rejection_reason,
)
from playtrail.ingest.platforms import (
    ADDED_PLATFORMS,
    REJECTED_EVENTS,
    REPLAY_REPORT,
    STANDARD_EVENTS,
    load_platform_events,
    platforms_from_json,
    replay_rejected_events,
)
from playtrail.ingest.publish import publish_csv, run_encode_events
from playtrail.schemas import EVENT_COLUMNS
from playtrail.sources.dataset import read_input
from playtrail.sources.topics import FolderTopic
from tests.support import make_input_df, physical_plan, rows, write_csv, write_text


def read_published_records(topic_dir):
    """Return the topic's records in file order."""
    files = sorted(topic_dir.glob("part-*.parquet"))
    return [record for file in files for record in pq.read_table(file).to_pylist()]


def test_publish_infers_type_per_cell(spark, tmp_path):
    cases = {
        "007": 7,
        " +5 ": 5,
        "-0": 0,
        "-0" + "9" * 30: 1 - 10**30,
        "12.0": 12.0,
        "1e3": 1000.0,
    }
    cases |= {
        text: text for text in ["3D", "nan", "inf", "1e999", " ", '["a"\\\n]', "1_0"]
    }
    cases |= {"": None}
    path = write_csv(
        tmp_path / "any.csv", ["first.name", "cell"], [["k", cell] for cell in cases]
    )
    publish_csv(spark, path, FolderTopic(str(tmp_path / "topic")))

    records = read_published_records(tmp_path / "topic")
    assert {record["key"] for record in records} == {"k"}
    payloads = [repr(json.loads(record["value"])) for record in records]
    assert payloads == [
        repr({"first.name": "k", "cell": value}) for value in cases.values()
    ]


def test_publish_groups_messages_by_user_and_preserves_file_order(spark, tmp_path):
    write_text(tmp_path / "b.csv", "n,user_id\n4,7\n5,\n6,8,one cell too many\n")
    write_text(tmp_path / "a.csv.gz", "n,user_id\n1,007\n2,guest\n3,7\n")
    report = publish_csv(
        spark, f"{tmp_path}/*.csv*", FolderTopic(str(tmp_path / "topic"))
    )

    assert report == (5, 1)
    assert [
        (record["key"], record["key_seq"], json.loads(record["value"])["n"])
        for record in read_published_records(tmp_path / "topic")
    ] == [(None, 1, 5), ("7", 1, 1), ("7", 2, 3), ("7", 3, 4), ("guest", 1, 2)]


def test_publish_fails_on_missing_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        publish_csv(
            spark, str(tmp_path / "absent.csv"), FolderTopic(str(tmp_path / "topic"))
        )


def test_encode_decode_round_trip_preserves_events(spark, awkward_dataset):
    decoded = decode_any_version(
        run_encode_events(spark, awkward_dataset).drop("event_id")
    )
    assert decoded.filter(
        "message_key <> string(user_id) OR schema_version <> 2"
    ).isEmpty()
    events = decoded.withColumnRenamed("event_time", "event_timestamp")
    expected = read_input(spark, awkward_dataset, "viewing_events")
    assert rows(events, *EVENT_COLUMNS) == rows(expected)


def test_mistyped_fields_and_malformed_payloads_decode_to_null(spark):
    # Synthetic payloads, most of them intentionally invalid.
    cases = {
        '{"user_id": 1, "movie_id": 2, "event_ts": 3, "session_id": 7}': (1, "7", None),
        '{"user_id": 1.0, "movie_id": 2, "session_id": true}': (
            None,
            "true",
            "no usable user_id",
        ),
        '{"user_id": 1, "movie_id": 2, "event_ts": -3}': (
            1,
            None,
            "no usable event_time",
        ),
        '{"user_id": 1, "movie_id": 2, "event_ts": 3': (
            None,
            None,
            "not a JSON object",
        ),
        '[{"user_id": 1}]': (None, None, "not a JSON object"),
        None: (None, None, "not a JSON object"),
        '{"user_id": 1, "session_id": "} {", "x": [{}]}\n': (
            1,
            "} {",
            "no usable movie_id",
        ),
    }
    valid_payload = next(iter(cases))
    suffixes = ["}", " junk }", ' {"user_id": 2}', "]}", ', "x": {}', ",{}"]
    cases |= {
        valid_payload + suffix: (None, None, "not a JSON object") for suffix in suffixes
    }
    messages = make_input_df(
        spark, "topic_messages", "payload", [(payload,) for payload in cases]
    )
    actual = rows(
        decode_messages(messages),
        "payload",
        "user_id",
        "session_id",
        rejection_reason(),
    )
    assert {payload: tuple(fields) for payload, *fields in actual} == cases


def test_filtering_does_not_duplicate_json_parsing(spark, small_dataset):
    decoded = decode_messages(read_input(spark, small_dataset, "topic_messages"))
    valid_events = decoded.dropna(subset=["user_id", "movie_id", "event_time"])
    assert physical_plan(valid_events).count("from_json") == 1


def test_platform_can_be_added_via_config(spark, warehouse):
    fields = dict(
        user="a.b.who", movie="what", event_type="a.how", time="when", position="a.b.at"
    )
    platforms = platforms_from_json(
        json.dumps({"elm": {**fields, "ticks_per_second": 10}})
    )
    payload = (
        '{"a": {"how": "PLAY", "b": {"who": 1, "at": -11}}, "what": 2, "when": 15}'
    )
    records = [
        ("elm", payload),
        ("Elm", payload),
        ("alder", payload),
        ("elm", payload + "}"),
    ]
    raw = make_input_df(spark, "platform_events", "platform payload", records)
    load_platform_events(raw, warehouse, platforms)

    assert rows(warehouse.read(STANDARD_EVENTS)) == [(1, "elm", 1, 2, "play", 1.5, -2)]
    assert rows(warehouse.read(REJECTED_EVENTS)) == [
        (2, "Elm", "unknown_platform", payload),
        (3, "alder", "bad_payload", payload),
        (4, "elm", "bad_payload", payload + "}"),
    ]


def test_replay_recovers_from_partial_write_without_data_loss_or_duplicates(
    spark, warehouse
):
    records = [
        ("alder", {"user_id": 1, "movie_id": 2, "event_ts": 3}),
        ("damson", {"who": "u007", "what": [2, "PLAY"], "tick": 1500}),
        ("damson", {"who": "u8", "what": [2, 5], "tick": 0}),
        ("damson", {"who": "u9", "what": ["2"], "tick": 0}),
        ("damson", {"who": 9, "what": [2], "tick": 0}),
        (None, {}),
    ]
    raw = [(platform, json.dumps(fields)) for platform, fields in records]
    load_platform_events(
        make_input_df(spark, "platform_events", "platform payload", raw), warehouse
    )
    with patch.object(warehouse, "replace", side_effect=OSError), pytest.raises(
        OSError
    ):
        replay_rejected_events(warehouse, ADDED_PLATFORMS)

    for recovered_count in (2, 0):
        replay_rejected_events(warehouse, ADDED_PLATFORMS)
        assert rows(warehouse.read(REPLAY_REPORT)) == [
            ("damson", recovered_count, 2),
            (None, 0, 1),
        ]
        assert rows(warehouse.read(STANDARD_EVENTS)) == [
            (1, "alder", 1, 2, None, 3, None),
            (2, "damson", 7, 2, "play", 1.5, None),
            (3, "damson", 8, 2, None, 0, None),
        ]
        rejected = rows(warehouse.read(REJECTED_EVENTS), "receipt_id", "status")
        assert rejected == [
            (4, "bad_payload"),
            (5, "bad_payload"),
            (6, "unknown_platform"),
        ]
