import json
from decimal import Decimal
from pathlib import Path

import pytest

from playtrail.ingest.catalog import CATALOG_REJECTS, load_catalog
from playtrail.schemas import MOVIE_LINKS, MOVIES, RATINGS, TAGS
from tests.ingest.deliveries import write_catalog
from tests.support import rows, write_text


def test_load_assigns_one_outcome_per_row_and_is_idempotent(spark, tmp_path, warehouse):
    write_catalog(tmp_path)
    load_catalog(spark, str(tmp_path), warehouse)
    report = load_catalog(spark, str(tmp_path), warehouse)

    assert rows(report) == [
        ("movie_links", 5, 1, 1, 1, 2),
        ("movies", 6, 3, 0, 1, 2),
        ("ratings_raw", 4, 2, 1, 0, 1),
        ("tags", 5, 1, 1, 0, 3),
    ]
    assert rows(warehouse.read(MOVIES)) == [
        (1, 'First, "the"\nmovie', "Drama|War", ["Drama", "War"]),
        (2, "1917", "(no genres listed)", []),
    ]
    assert rows(warehouse.read(MOVIE_LINKS)) == [(1, "0000042", "7"), (2, None, None)]
    assert rows(warehouse.read(TAGS)) == [
        (5, 1, " ", 61),
        (5, 1, "NA", 60),
        (5, 1, "NA", 60),
    ]
    assert rows(warehouse.read(RATINGS)) == [(5, 2, Decimal("3.3"), 60)]

    rejected = rows(
        warehouse.read(CATALOG_REJECTS).filter("table_name = 'ratings_raw'")
    )
    assert [row[1:4] for row in rejected] == [
        (2, "invalid", "missing or unfit rating"),
        (3, "invalid", "missing or unfit rated_at"),
        (4, "orphan", "unknown movie_id"),
    ]
    assert json.loads(rejected[0][4])["rating"] == "10.0"


def test_missing_movies_file_fails_before_writing(spark, tmp_path, warehouse):
    write_text(tmp_path / "links.csv", "movieId,imdbId,tmdbId\n")
    with pytest.raises(FileNotFoundError, match="movies"):
        load_catalog(spark, str(tmp_path), warehouse)
    assert not Path(warehouse.root).exists()
