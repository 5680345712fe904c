from pathlib import Path

import pytest

from playtrail import cli
from playtrail.crosscheck import load_statements
from playtrail.jobs import discover_dataset_jobs, with_settings
from playtrail.schemas import (
    DAILY_GENRE_TREND,
    FAILURE_EXPERIMENTS,
    HEATMAP,
    SESSION_COLUMNS,
    SESSIONS,
    SESSIONS_STAGING,
)
from playtrail.sources.database import Database
from tests.streaming.feeds import TableFeed, TopicFeed
from tests.support import (
    assert_same_table,
    at,
    day,
    make_df,
    query_dataset,
    rows,
    write_text,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize(
    "command", cli.streams.COMMANDS, ids=lambda command: command.__name__
)
def test_stream_starts_and_stops_on_empty_source(spark, run, tmp_path, command):
    TopicFeed(spark, tmp_path)
    tables = (
        "viewing_events metadata_fetches platform_events sent_events topic_messages"
    )
    for table in tables.split():
        TableFeed(spark, tmp_path, table, "")

    options = cli.streams.COMMANDS[command]
    required_options = [
        option.name for option in options if "required" in option.details
    ]
    path_args = [
        f"{name} {tmp_path / name[2:].replace('data-dir', '')}"
        for name in required_options
    ]
    assert (
        run(f"{command.__name__.replace('_', '-')} --once {' '.join(path_args)}") == 0
    )
    assert (tmp_path / "checkpoint").is_dir()


def test_run_command_writes_job_output(spark, run, tmp_path, small_dataset):
    assert (
        run(f"run session_accuracy --data-dir {small_dataset} --output {tmp_path}/out")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_run_command_validates_and_applies_settings(spark, run, tmp_path):
    feed = TableFeed(
        spark, tmp_path, "viewing_events", "event_timestamp", user_id=1, movie_id=1
    )
    feed.add((0,), (61,))
    command = f"run sessionize --data-dir {tmp_path} --output {tmp_path}/out"
    assert run(f"{command} --set gap=60") == run(f"{command} --set gap_sec=soon") == 1
    assert run(f"{command} --set gap_sec=60") == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


@pytest.mark.parametrize(
    ("job", "model"),
    [("predict_completion", "completion"), ("viewer_anomaly_scores", "anomalies")],
)
def test_saved_model_reproduces_scores_from_training_run(
    spark, run, tmp_path, warehouse, small_dataset, job, model
):
    path_args = (
        f"--data-dir {small_dataset} --warehouse {warehouse.root} --output {tmp_path}"
    )
    assert run(f"score {model} {path_args}/untrained") == 1
    assert (
        run(f"run {job} {path_args}/trained")
        == run(f"score {model} {path_args}/scored")
        == 0
    )
    trained_df, scored_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("trained", "scored")
    )
    assert set() < set(rows(trained_df)) <= set(rows(scored_df))


def test_settings_are_parsed_as_dates_and_utc_timestamps():
    raw_settings = {
        "day": "1970-01-02",
        "first_load_at": "1970-01-01T00:01:00",
        "target": "tables",
    }
    job = with_settings(
        discover_dataset_jobs()["refresh_daily_partition"], raw_settings
    )
    assert job.keywords == {"day": day(1), "first_load_at": at(60), "target": "tables"}


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("failure_experiment_report", FAILURE_EXPERIMENTS),
        ("merge_heatmap_increment", HEATMAP),
    ],
    ids=["experiments", "heatmap"],
)
def test_job_rerun_is_idempotent(run, warehouse, small_dataset, job, table):
    for _ in range(2):
        assert (
            run(f"run {job} --data-dir {small_dataset} --warehouse {warehouse.root}")
            == 0
        )
    expected = query_dataset(small_dataset, load_statements()[job])
    assert_same_table(warehouse.read(table).toArrow(), expected)


def test_every_job_is_listed_with_description_and_appears_in_readme(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--list-jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert "sessionize" in descriptions and "None" not in descriptions.values()
    assert [name for name in descriptions if f"`{name}`" not in readme] == []


def test_staged_sessions_are_promoted_exactly_once(spark, run, warehouse):
    session = (1, 1, 0, 60, 2, False, None)
    staged_df = make_df(
        spark, SESSIONS_STAGING.columns, [session, session, (None, *session[1:])]
    )
    warehouse.append_batch(SESSIONS_STAGING, staged_df, "first")
    for _ in range(2):
        assert (
            run(
                f"promote-staging --target {warehouse.root} --warehouse {warehouse.root}"
            )
            == 0
        )
    assert rows(warehouse.read(SESSIONS), *SESSION_COLUMNS) == [session[:-1]]


def test_daily_table_is_exported_in_full_or_by_date(
    spark, run, warehouse, database_url
):
    def write_trend(*session_counts):
        trend_rows = [
            (day(day_offset), "War", count)
            for day_offset, count in enumerate(session_counts)
        ]
        warehouse.replace(
            DAILY_GENRE_TREND, make_df(spark, DAILY_GENRE_TREND.columns, trend_rows)
        )

    command = (
        f"export daily_genre_trend --warehouse {warehouse.root} --target {database_url}"
    )
    assert run(command) == 1
    write_trend(1, 2)
    assert run(command) == 0
    write_trend(10, 20)
    assert run(f"{command} --first-day {day(1)}") == 0
    exported_df = Database(spark, database_url).read(DAILY_GENRE_TREND)
    assert rows(exported_df, "trend_date", "session_count") == [
        (day(0), 1),
        (day(1), 20),
    ]


def test_invalid_input_returns_nonzero_exit_code(run, tmp_path, warehouse, caplog):
    assert run(f"load-events --data-dir {tmp_path} --target {warehouse.root}") == 1
    assert "no file matches" in caplog.text
    assert (
        run(f"run ingest_lag --data-dir {tmp_path} --warehouse {warehouse.root}") == 1
    )
    assert (
        run(
            f"daily --warehouse {tmp_path} --first-day 2024-02-02 --last-day 2024-02-01"
        )
        == 1
    )
    assert run(f"backfill-sessions --warehouse {warehouse.root}") == 1
    malformed_csv = write_text(tmp_path / "heatmap.csv", "header\n1,2\n")
    assert (
        run(
            f"load-summary {HEATMAP.name} --csv {malformed_csv} --target {warehouse.root}"
        )
        == 1
    )
