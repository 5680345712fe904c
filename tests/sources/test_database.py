"""JDBC tests using embedded Derby, which ships with Spark and needs no database server."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from playtrail.errors import InputError
from playtrail.functions.clock import DateRange
from playtrail.schemas import (
    DAILY_GENRE_TREND,
    DAILY_MOVIE_RANKING,
    MOVIE_LINKS,
    MOVIES,
    SESSIONS,
    SESSIONS_STAGING,
)
from playtrail.sources.database import Database
from tests.support import day, make_df, sort_nulls_last, rows, values

RANKING = DAILY_MOVIE_RANKING


@pytest.fixture
def database(spark, database_url):
    options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "numPartitions": "1"}
    return Database(spark, database_url, options)


@pytest.fixture
def ranking(spark):
    """Return a factory that builds a ranking DataFrame from (epoch day, movie ID, rank) tuples."""
    return lambda *records: make_df(
        spark, RANKING.columns, [(day(n), *rest, 1) for n, *rest in records]
    )


def test_append_batch_adds_rows_and_replace_overwrites_them(spark, database):
    first = (1, 2, 0, 60.5, 3, True, 90)
    second = (None, 2**40, 7, 7, 1, False, None)

    for batch_id, session in enumerate([first, second]):
        sessions = make_df(spark, SESSIONS_STAGING.columns, [session])
        database.append_batch(SESSIONS_STAGING, sessions, str(batch_id))
    assert rows(database.read(SESSIONS_STAGING)) == [first, second]

    database.replace(SESSIONS_STAGING, sessions)
    assert database.count(SESSIONS_STAGING) == 1


def test_partitioned_read_returns_all_rows(spark, database, database_url):
    reader = Database(
        spark, database_url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    )
    database.create(SESSIONS_STAGING)
    assert rows(reader.read(SESSIONS_STAGING)) == []

    records = [(user, 2, 0, 60, 3, True, 90) for user in (None, *range(-40, 40))]
    database.append_batch(
        SESSIONS_STAGING, make_df(spark, SESSIONS_STAGING.columns, records), "0"
    )
    stored_df = reader.read(SESSIONS_STAGING)
    assert rows(stored_df) == sort_nulls_last(records)
    assert stored_df.selectExpr("spark_partition_id()").distinct().count() == 8


def test_upsert_replaces_rows_by_key_and_is_idempotent(database, ranking):
    database.upsert(RANKING, ranking((1, 1, 1), (1, 2, 2)))
    for _ in range(2):
        database.upsert(RANKING, ranking((1, 2, 1), (2, 2, 5)))
    assert rows(database.read(RANKING)) == rows(
        ranking((1, 1, 1), (1, 2, 1), (2, 2, 5))
    )


def test_upsert_matches_string_keys(spark, database):
    for trend in ([(day(1), "War", 1), (day(1), "Drama", 2)], [(day(1), "War", 3)]):
        database.upsert(
            DAILY_GENRE_TREND, make_df(spark, DAILY_GENRE_TREND.columns, trend)
        )
    assert values(database.read(DAILY_GENRE_TREND), "session_count") == [2, 3]


def test_replace_dates_overwrites_only_the_date_range(database, ranking):
    database.replace(RANKING, ranking((1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1)))
    date_range = DateRange(day(2), day(3))
    database.replace_dates(RANKING, ranking((1, 9, 9), (2, 2, 2)), date_range)
    assert rows(database.read(RANKING)) == rows(
        ranking((1, 1, 1), (2, 2, 2), (4, 1, 1))
    )
    with pytest.raises(InputError):
        database.replace_dates(SESSIONS_STAGING, ranking(), date_range)


def test_constraint_violation_rolls_back_replace(
    spark, database_url, database, ranking
):
    database.replace(RANKING, ranking((1, 1, 1)))
    with database._transaction() as transaction:
        transaction.run(
            f'ALTER TABLE {RANKING.name} ADD CONSTRAINT ranked CHECK ("rank" > 0)'
        )
    with pytest.raises(Py4JJavaError, match="RANKED"):
        database.replace(RANKING, ranking((2, 2, 1), (2, 3, 0)))

    assert rows(database.read(RANKING)) == rows(ranking((1, 1, 1)))
    tables = spark.read.jdbc(database_url, "SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    assert values(tables, "TABLENAME") == [RANKING.name.upper()]


def test_task_retry_does_not_duplicate_rows(database, ranking, monkeypatch):
    original_write = database._write
    retry_modes = ["append"]

    def write_with_one_retry(table_name, df, mode):
        original_write(table_name, df, mode)
        if mode == "overwrite" and retry_modes:
            original_write(table_name, df, retry_modes.pop())

    monkeypatch.setattr(database, "_write", write_with_one_retry)
    database.append_batch(
        replace(RANKING, key=()), ranking((1, 1, 1), (1, 1, 1)), "first"
    )
    assert not retry_modes and database.count(RANKING) == 2


def test_created_table_has_key_not_null_constraints_and_indexes(
    spark, database_url, database
):
    # Derby does not support array columns.
    columns = {
        name: dtype for name, dtype in SESSIONS.columns.items() if name != "genre_list"
    }
    table = replace(SESSIONS, columns=columns)
    valid_row = (7, 1, 1, 0, 0, 1, False)
    database.upsert(table, make_df(spark, columns, [valid_row]))
    for invalid_row, message in [
        ((7, 2, *valid_row[2:]), "duplicate key"),
        ((8, 2, 1, 0), "NULL value"),
    ]:
        with pytest.raises(Py4JJavaError, match=message):
            database.upsert(table, make_df(spark, columns, [invalid_row]))
    indexes = spark.read.jdbc(
        database_url, "(SELECT CONGLOMERATENAME FROM SYS.SYSCONGLOMERATES) c"
    )
    expected = {
        f"SESSIONS_BY_{column}" for column in ("USER_ID", "MOVIE_ID", "START_TS")
    }
    assert expected <= set(values(indexes, "CONGLOMERATENAME"))


def test_movies_can_be_reloaded_when_referenced_by_foreign_key(spark, database):
    movies = replace(MOVIES, columns={"movie_id": "bigint", "title": "string"})
    database.replace(movies, make_df(spark, movies.columns, [(1, "old")]))
    database.replace(MOVIE_LINKS, make_df(spark, MOVIE_LINKS.columns, [(1,)]))
    with database._transaction() as transaction:
        transaction.run(
            'ALTER TABLE movie_links ADD FOREIGN KEY ("movie_id") REFERENCES movies'
        )
    reloaded = [(1, "new"), (2, "added")]
    assert (
        rows(database.store(movies, make_df(spark, movies.columns, reloaded)))
        == reloaded
    )
    assert database.count(MOVIE_LINKS) == 1
