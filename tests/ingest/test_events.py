import random
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from playtrail.errors import ConstraintError, HeaderError
from playtrail.ingest.chunks import (
    FAILED_CHUNKS,
    failed_chunks,
    load_event_dataset,
    with_chunk_no,
)
from playtrail.ingest.events import (
    EVENT_QUARANTINE,
    LOAD_REPORT,
    append_event_files,
    full_refresh,
    load_events_quarantined,
)
from playtrail.operators import graph
from playtrail.schemas import ENGAGEMENT, EVENT_COLUMNS, EVENT_ORDER, EVENTS, HEATMAP
from tests.ingest.deliveries import write_events, write_summaries
from tests.support import make_df, make_event_log_df, rows, values, write_csv


def test_quarantines_invalid_and_duplicate_rows_individually(
    spark, tmp_path, warehouse
):
    write_events(
        tmp_path / "viewing_events_part0.csv.gz",
        [
            {"event_id": "1", "user_id": "3.0"},
            {"event_id": "001", "position_sec": "12.25", "movie_title": 'a,"b"\n\\'},
            {"event_id": "2", "event_timestamp": "1970-01-02T09:00:00+09:00"},
        ],
    )
    write_events(
        tmp_path / "viewing_events_part1.csv",
        ["+2", {"event_id": "3", "session_id": ""}],
    )
    load_events_quarantined(spark, str(tmp_path), warehouse)
    report = load_events_quarantined(spark, str(tmp_path), warehouse)

    events = warehouse.read(EVENTS)
    quarantine = warehouse.read(EVENT_QUARANTINE)
    loaded = rows(events, "event_id", "event_timestamp", "position_sec", "movie_title")
    assert loaded == [(1, 60, Decimal("12.3"), 'a,"b"\n\\'), (2, 86400, None, None)]
    assert Path(warehouse.path(EVENTS), "event_date=1970-01-02").is_dir()
    assert rows(quarantine, "source_file", "row_id", "event_id", "reason") == [
        ("viewing_events_part0.csv.gz", 1, "1", "bad_value user_id"),
        ("viewing_events_part1.csv", 1, "+2", "repeated event_id"),
        ("viewing_events_part1.csv", 2, "3", "missing session_id"),
    ]
    assert rows(report)[0] == ("ALL", 5, 3, 2)


def test_load_report_is_not_truncated_for_many_files(spark, tmp_path, warehouse):
    for i in range(150):
        write_events(tmp_path / f"viewing_events_part{i}.csv", [i])
    load_events_quarantined(spark, str(tmp_path), warehouse)
    assert values(warehouse.read(LOAD_REPORT), "rows_loaded") == [1] * 150 + [150]


def test_append_deduplicates_overlapping_deliveries(spark, tmp_path, warehouse):
    duplicate = {"event_id": 2, "event_timestamp": 86400}
    write_events(tmp_path / "monday" / "viewing_events_part0.csv", [1, 2, "x"])
    write_events(tmp_path / "tuesday" / "viewing_events_part1.csv", [duplicate, 3, "y"])
    totals = [
        rows(append_event_files(spark, str(tmp_path / delivery_dir), warehouse))[0]
        for delivery_dir in ("monday", "tuesday", "tuesday")
    ]
    assert totals == [("ALL", 3, 1, 2, 0), ("ALL", 3, 1, 1, 1), ("ALL", 3, 1, 0, 2)]
    assert rows(warehouse.read(EVENTS), *EVENT_ORDER) == [(60, 1), (60, 2), (60, 3)]
    assert values(warehouse.read(EVENT_QUARANTINE), "event_id") == ["x", "y"]


def test_chunks_load_atomically(spark, tmp_path, warehouse):
    invalid_event = {"event_id": "3", "value": "100"}
    write_events(
        tmp_path / "viewing_events_part0.csv", [1, 2, invalid_event, 4, 5, "05", 6]
    )
    write_events(tmp_path / "viewing_events_part1.csv.gz", [7, 1, 7, 4])
    write_events(tmp_path / "viewing_events_part2.csv", [])
    write_summaries(tmp_path)
    report = load_event_dataset(spark, str(tmp_path), warehouse, chunk_rows=2)

    assert rows(report) == [
        ("ALL", 11, 6, 3, 5),
        ("viewing_events_part0.csv", 7, 4, 2, 3),
        ("viewing_events_part1.csv.gz", 4, 2, 1, 2),
        ("viewing_events_part2.csv", 0, 0, 0, 0),
    ]
    assert values(warehouse.read(EVENTS), "event_id") == [1, 2, 4, 6, 7]
    assert rows(warehouse.read(FAILED_CHUNKS), "row_id", "reason") == [
        (2, "event_id already loaded"),
        (3, "bad_value value"),
        (6, "event_id twice in chunk"),
    ]
    assert (warehouse.count(HEATMAP), warehouse.count(ENGAGEMENT)) == (1, 1)


def test_failed_chunks_match_sequential_commit_semantics(spark):
    rng = random.Random(1)
    # Each chunk in the chain shares an ID with the next, so its outcome depends on all prior ones.
    chain = [i // 2 for i in range(1, 15)]
    ids = chain + [
        rng.choice([None] + [rng.randrange(100, 200)] * 20) for _ in range(200)
    ]

    loaded_ids, expected = set(), []
    for start in range(0, len(ids), 2):
        chunk = set(ids[start : start + 2])
        if None in chunk or len(chunk) < 2 or chunk & loaded_ids:
            expected.append(start // 2 + 1)
        else:
            loaded_ids |= chunk

    schema = dict(
        source_file="string", row_id="bigint", event_id="bigint", reason="string"
    )
    records = [
        ("f", n, id_, "unfit" if id_ is None else None) for n, id_ in enumerate(ids, 1)
    ]
    failed = failed_chunks(with_chunk_no(make_df(spark, schema, records), 2))
    assert values(failed, "chunk_no") == expected


def test_long_chain_of_overlapping_chunks_converges_in_few_iterations(spark):
    events = spark.range(1, 4001).selectExpr(
        "'f' AS source_file",
        "id AS row_id",
        "id DIV 2 AS event_id",
        "string(NULL) AS reason",
    )
    with patch.object(
        graph, "_contraction", wraps=graph._contraction
    ) as contraction_spy:
        failed = failed_chunks(with_chunk_no(events, 2))
    assert values(failed, "chunk_no") == list(range(2, 2001, 2))
    assert contraction_spy.call_count < 25


def test_invalid_header_or_missing_file_fails_before_writing(
    spark, tmp_path, warehouse
):
    write_events(tmp_path / "viewing_events_part0.csv", [1])
    with pytest.raises(FileNotFoundError, match=HEATMAP.name):
        load_event_dataset(spark, str(tmp_path), warehouse)

    write_summaries(tmp_path)
    write_csv(tmp_path / "viewing_events_part1.csv", sorted(EVENT_COLUMNS), [])
    with pytest.raises(HeaderError, match="part1"):
        load_event_dataset(spark, str(tmp_path), warehouse)
    assert not Path(warehouse.root).exists()


def test_skip_events_loads_only_summaries(spark, tmp_path, warehouse):
    write_summaries(tmp_path)
    assert load_event_dataset(
        spark, str(tmp_path), warehouse, skip_events=True
    ).isEmpty()
    assert (warehouse.count(EVENTS), warehouse.count(HEATMAP)) == (0, 1)


def test_full_refresh_rejects_duplicate_event_ids(spark, warehouse):
    with pytest.raises(ConstraintError):
        full_refresh(make_event_log_df(spark, "event_id", [(1,), (1,)]), warehouse)
    assert warehouse.count(EVENTS) == 0
