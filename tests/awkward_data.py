"""Generate a small dataset with a high density of edge cases.

All data is synthetic, including the malformed payloads and cells. Many events share a few users
and movies, with timestamp ties, gaps at and near the thresholds, interleaved session IDs,
duplicate keys, and frequent nulls in every nullable column.
"""

import json
import random

import pyarrow.parquet as pq

from playtrail.sources.dataset import INPUT_TABLES
from tests.support import DAY, make_arrow_table, at, day

# Start on a Friday evening so that the events cross day and week boundaries.
START_TS = 1_708_725_600

USER_IDS = [1, 1, 1, 2, 3, -4, 2**40]
MOVIE_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 2**35]
EVENT_TYPES = [
    "play",
    "play",
    "pause",
    "seek",
    "complete",
    "COMPLETE",
    "session_start",
    "session_end",
]
TEXTS = [
    None,
    "",
    " ",
    "1917",
    "Drama",
    "drama",
    'a "b", c\\',
    "two\nlines",
    "a\r\nb\r",
]
TEXTS += ["é", "é", "😀"]
EVENT_GAPS_SEC = [0, 0, 1, 30, 300, 301, 600, 900, 1799, 1800, 1801, 3600, 7201]
EPOCHS = [
    None,
    -1,
    0,
    START_TS,
    START_TS + 3600,
    START_TS + 3 * DAY,
    START_TS + 9 * DAY,
    START_TS * 1000,
]


def _generate_timestamps(rng, count, jitter=(0,)):
    ts = START_TS
    for _ in range(count):
        ts += 2 * DAY if rng.random() < 0.004 else rng.choice(EVENT_GAPS_SEC)
        yield ts + rng.choice(jitter)


def _generate_value_runs(rng, sample_value):
    """Yield sampled values in runs of random length."""
    value = sample_value()
    while True:
        value = sample_value() if rng.random() < 0.3 else value
        yield value


def _generate_viewing_events(rng):
    session_keys = _generate_value_runs(
        rng, lambda: (rng.choice(USER_IDS), rng.choice(MOVIE_IDS), rng.randrange(12))
    )
    ids = rng.sample(range(10_000), 700)
    for event_id, ts in zip(
        ids, _generate_timestamps(rng, len(ids), jitter=(0, 0, 0, 1e-6, 0.4))
    ):
        user_id, movie_id, session_no = next(session_keys)
        yield {
            "event_id": event_id,
            "user_id": user_id,
            "movie_id": movie_id,
            "movie_title": rng.choice(TEXTS),
            "genre": rng.choice([None, "", "Drama", "War", " War", "unknown"]),
            "session_id": f"s{session_no}",
            "event_type": rng.choice(EVENT_TYPES),
            "event_timestamp": ts,
            "position_sec": rng.choice(
                [None, None, -5, 0, 0.3, 25, 90, rng.randrange(9000) / 10]
            ),
            "segment_index": rng.choice(
                [None, -1, 0, 0, 0, 1, 1, 1, 2, 3, 5, 5, 2**31 - 1]
            ),
            "duration_sec": rng.choice([None, None, -1, 0, 100, 100, 900]),
            "session_seq": rng.choice([None, -1, 1, 2]),
            "device": rng.choice([None, "", " ", "tv", " TV ", "web"]),
        }


def _generate_sent_events(rng):
    pairs = _generate_value_runs(
        rng, lambda: (rng.choice([*USER_IDS, None]), rng.choice([*MOVIE_IDS, None]))
    )
    send_id = 0
    for ts in _generate_timestamps(rng, 300):
        user_id, movie_id = next(pairs)
        event = {
            "user_id": user_id,
            "movie_id": movie_id,
            "session_id": rng.choice([None, "s", "7"]),
            "event_type": rng.choice([*EVENT_TYPES, None]),
            "event_ts": rng.choice(
                [ts] * 30 + [None, -1, 0, ts * 1000, 253_402_300_799]
            ),
            "position_sec": rng.choice([None, -3, 0, 45, 2**31 - 1]),
            "sent_at": ts + rng.choice([0, 0, 0.5, 60, 2400, 3 * DAY]),
        }
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            send_id += 1
            yield {"send_id": send_id, **event}


def _generate_payload(rng, event):
    fields = {
        name: value
        for name, value in event.items()
        if name not in ("send_id", "sent_at")
    }
    ts = event["sent_at"] + 0.25
    overrides = [{}] * 20 + [
        {"user_id": "7"},
        {"position_sec": 12.0},
        {"position_sec": 2**31},
        {"position_sec": "12.5"},
        {"session_id": 7, "extra": {"user_id": 9}},
        {"event_ts": None, "event_timestamp": ts, "position_sec": 12.25},
        {
            "event_ts": None,
            "event_timestamp": at(ts).isoformat(),
            "position_sec": -0.05,
        },
        {"event_timestamp": "soon"},
        {"event_timestamp": None},
    ]
    text = json.dumps({**fields, **rng.choice(overrides)}, sort_keys=rng.random() < 0.2)
    return rng.choice(
        [text] * 40 + [None, "", "ping", text[:-9], f"[{text}]", f"{text} x"]
    )


def _generate_topic_messages(rng, sent_events):
    # Start offsets just below a multiple of 65,536 so running aggregates cross a block boundary.
    offsets = dict.fromkeys(range(3), 65_500)
    receipt_ids = iter(rng.sample(range(100_000), 10 * len(sent_events)))
    for event in sent_events:
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            partition = rng.choice([0, 0, 1, 2])
            offsets[partition] += rng.choice([0, 0, 1, 1, 1, 2, 5])
            yield {
                "receipt_id": next(receipt_ids),
                "topic_partition": partition,
                "topic_offset": offsets[partition],
                "message_key": (
                    None if event["user_id"] is None else str(event["user_id"])
                ),
                "payload": _generate_payload(rng, event),
                "sent_at": event["sent_at"],
                "received_at": event["sent_at"]
                + rng.choice([-1.5, 0, 30, 600, 600.5, 601, 7201]),
            }


def _generate_failure_drills():
    periods = [(0, 3600), (1800, DAY), (-9 * DAY, -8 * DAY), (DAY, 0), (2 * DAY, None)]
    for experiment_id, (start, end) in enumerate(periods):
        yield {
            "experiment_id": experiment_id,
            "scenario": "overload",
            "started_at": START_TS + start,
            "ended_at": None if end is None else START_TS + end,
        }


def _generate_platform_events(rng):
    platforms = ["alder", "birch", "cedar"] * 3 + ["ALDER", "dogwood", None]
    platform_users = _generate_value_runs(
        rng, lambda: (rng.choice(platforms), rng.choice([1, 1, 1, 2, "1", None]))
    )
    for receipt_id, received_at in enumerate(_generate_timestamps(rng, 200)):
        platform, user = next(platform_users)
        event_type = rng.choice([*EVENT_TYPES, None])
        position = rng.choice([None, -1500, 1999, 2.5, "9"])
        ts = rng.choice([received_at] * 20 + [-1, received_at * 1000])
        media = {"at": position, "id": 1}
        body = {
            "birch": dict(
                uid=user,
                content=1,
                action=event_type,
                ts_ms=ts * 1000 + rng.randrange(2),
            ),
            "cedar": dict(viewer={"id": user}, media=media, kind=event_type, time=ts),
        }.get(
            platform, dict(user_id=user, movie_id=1, event_type=event_type, event_ts=ts)
        )
        text = json.dumps({**body, "pos_ms": position, "position_sec": position})
        payload = rng.choice([text] * 20 + [None, text[:-1]])
        yield dict(
            receipt_id=receipt_id,
            platform=platform,
            payload=payload,
            received_at=received_at,
        )


def _generate_event_csv_rows(rng):
    def sample_cell(valid, invalid):
        return rng.choice([*invalid, "", None] if rng.random() < 0.02 else valid)

    def sample_int_cell():
        return sample_cell(
            ["7", "007", "+5", " 12 ", "-3"], ["3.0", "3D", "1e3", " ", "9" * 20]
        )

    timestamps = [
        "1708725600",
        "1.7e9",
        "-1.5",
        "2024-02-24",
        " 2024-02-24 01:02:03.5+09:00 ",
    ]
    for row_id in range(300):
        yield {
            "row_id": 3 * row_id,
            "source_file": rng.choice(
                ["viewing_events_part1.csv", "viewing_events_part0.csv.gz"]
            ),
            "event_id": sample_cell(
                [f"{rng.randrange(900):0{rng.randrange(5)}}"], ["e-1"]
            ),
            **{
                name: sample_int_cell()
                for name in ("user_id", "movie_id", "segment_index", "session_seq")
            },
            **{
                name: rng.choice(TEXTS)
                for name in ("movie_title", "genre", "device", "tag_value")
            },
            "session_id": sample_cell(["s", " "], []),
            "event_type": sample_cell(EVENT_TYPES, []),
            "event_timestamp": sample_cell(
                timestamps, ["nan", "inf", "2024-02-30", "1708725600000", "2024-2"]
            ),
            "position_sec": sample_cell(
                ["12.25", "-12.25", ".5", "5.", "1e2"], ["1,5", "1e10", "nan"]
            ),
            "duration_sec": sample_cell(["100"], [str(2**31)]),
            "value": sample_cell(["", "4.505", "99.994"], ["99.995"]),
        }


def _generate_summary_csv_lines():
    heatmap = [
        '1,"a ""b"",\nc",,0, 30 ,T',
        '1,"",War,+1,4,1',
        "8,1917,War,0,9,false",
        "8,,,1,1,t",
    ]
    engagement = ['1,1,"a,b",,2,0.99995,,4.25,TRUE,f', "1,2,,,,,,,,"]
    deliveries = {
        "movie_segment_heatmap.csv": [
            heatmap[:1],
            heatmap,
            [*heatmap, "01,,,0,1,t"],
            [*heatmap, "9,,,0,,t"],
            [*heatmap, "9,,,0,1,t,"],
        ],
        "user_movie_engagement_summary.csv": [
            engagement,
            [*engagement, "1,3,,,,,,,"],
            [*engagement, "1,3,,,,9.99995,,,,"],
            [*engagement, "1,3,,,,,,,yes,"],
        ],
    }
    records = [
        {"delivered_on": day(7 * week), "source_file": name, "csv_line": line}
        for name, files in deliveries.items()
        for week, lines in enumerate(files)
        for line in lines
    ]
    return [{"row_id": row_id, **record} for row_id, record in enumerate(records)]


def _generate_random_rows(rng, count, id_column, **choices):
    return [
        {
            id_column: row_id,
            **{name: rng.choice(options) for name, options in choices.items()},
        }
        for row_id in range(count)
    ]


def generate_edge_case_tables(seed=0):
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    sent_events = list(_generate_sent_events(rng))
    user_ids = [*USER_IDS, None]
    movie_ids = [*MOVIE_IDS, 99, None]
    external_ids = [None, "", "01", "1", "2"]
    genres = [None, "", "(no genres listed)", "Drama", "Drama|War", "War||War| War"]
    return {
        "viewing_events": list(_generate_viewing_events(rng)),
        "event_csv_rows": list(_generate_event_csv_rows(rng)),
        "summary_csv_lines": _generate_summary_csv_lines(),
        "sent_events": sent_events,
        "topic_messages": list(_generate_topic_messages(rng, sent_events)),
        "failure_drills": list(_generate_failure_drills()),
        "platform_events": list(_generate_platform_events(rng)),
        "catalog_movies": _generate_random_rows(
            rng,
            25,
            "row_id",
            movie_id=[1, 2, 3, 4, 5, 6, 8, None],
            title=TEXTS,
            genres=genres,
        ),
        "catalog_links": _generate_random_rows(
            rng,
            20,
            "row_id",
            movie_id=movie_ids,
            imdb_id=external_ids,
            tmdb_id=external_ids,
        ),
        "metadata_fetches": _generate_random_rows(
            rng,
            30,
            "fetch_id",
            movie_id=MOVIE_IDS,
            tmdb_id=external_ids,
            runtime_min=[None, 0, 1, 10, 10, 16, 2**31 - 1],
            overview=TEXTS,
            popularity=[None, "0.000000000000000001"],
            is_removed=[None, False, False, True],
            fetched_at=[START_TS, START_TS + 1],
        ),
        "user_ratings": _generate_random_rows(
            rng,
            300,
            "user_id",
            user_id=user_ids,
            movie_id=movie_ids,
            rating=[
                None,
                -1.0,
                0.0,
                0.5,
                1.15,
                3.25,
                4.0,
                5.0,
                9.94,
                9.95,
                float("nan"),
            ],
            epoch_sec=EPOCHS,
        ),
        "user_tags": _generate_random_rows(
            rng,
            200,
            "user_id",
            user_id=user_ids,
            movie_id=movie_ids,
            tag=[*TEXTS, "NA", " TWO\t\r\nlines "],
            epoch_sec=EPOCHS,
        ),
    }


def write_edge_case_dataset(output_dir, seed=0):
    """Write each table to a Parquet file with its rows in random order."""
    for name, records in generate_edge_case_tables(seed).items():
        shuffled = random.Random(seed).sample(records, len(records))
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], shuffled),
            output_dir / f"{name}.parquet",
        )
