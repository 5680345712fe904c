"""Tests for streaming trends. All messages are synthetic."""

from playtrail.ingest.catalog import prepare_movies
from playtrail.ingest.messages import decode_any_version
from playtrail.plans.movies import Catalog
from playtrail.plans.sessions import enrich_sessions
from playtrail.streaming import trends
from tests.streaming.feeds import TopicFeed, make_event_payload
from tests.support import day, make_input_df, physical_plan, rows


def test_micro_batch_reads_catalog_once_without_broadcast(
    spark, tmp_path, warehouse, settings, monkeypatch
):
    movies_read = spark.sparkContext.accumulator(0)
    plans = []

    def count_rows(batches):
        for batch in batches:
            movies_read.add(batch.num_rows)
            yield batch

    def enrich_and_capture_plan(sessions_df, movies_df):
        enriched_df = enrich_sessions(sessions_df, movies_df)
        plans.append(physical_plan(enriched_df))
        return enriched_df

    monkeypatch.setattr(trends, "enrich_sessions", enrich_and_capture_plan)
    raw_movies_df = make_input_df(
        spark, "catalog_movies", "movie_id title genres", [(1, "A", "War")]
    )
    movies_df = prepare_movies(raw_movies_df).select("movie_id", "genre_list")
    catalog = Catalog(movies_df.mapInArrow(count_rows, movies_df.schema), None)
    topic = TopicFeed(spark, tmp_path)
    topic.add(
        make_event_payload(1, 60, event_type="complete"),
        make_event_payload(2, 70),
        make_event_payload(3, 9000),
    )
    events_df = decode_any_version(topic.stream)
    trends.start_genre_trend(events_df, lambda: catalog, warehouse, settings).wait()

    assert rows(trends.LIVE_GENRE_TREND.read(warehouse)) == [(day(0), "War", 2, 1, 0.5)]
    assert movies_read.value == 1
    assert ["Broadcast" in plan for plan in plans] == [False]
