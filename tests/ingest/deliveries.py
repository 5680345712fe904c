"""Helpers that write small CSV deliveries. All data, including the invalid rows, is synthetic."""

from playtrail.schemas import EVENT_COLUMNS
from tests.support import write_csv, write_text

VALID_EVENT = {
    "user_id": "1",
    "movie_id": "1",
    "session_id": "s",
    "event_type": "play",
    "event_timestamp": "60",
}


def write_events(path, events):
    """Write an event CSV file. Each event is an event ID or a dict of `VALID_EVENT` overrides."""
    overrides = (
        event if isinstance(event, dict) else {"event_id": event} for event in events
    )
    records = (
        [{**VALID_EVENT, **cells}.get(name) for name in EVENT_COLUMNS]
        for cells in overrides
    )
    return write_csv(path, list(EVENT_COLUMNS), records)


def write_summaries(output_dir):
    """Write both summary files with one valid row each."""
    write_text(
        output_dir / "movie_segment_heatmap.csv.gz", "any header\n1,,,0,3,True\n"
    )
    write_text(
        output_dir / "user_movie_engagement_summary.csv", "any header\n1,1,,,,,,,,\n"
    )


def write_catalog(output_dir):
    """Write the four catalog files with rows covering every validation outcome."""
    write_text(
        output_dir / "movies.csv",
        "movieId,title,genres\n"
        "1,,Horror\n"
        '1,"First, ""the""\nmovie",Drama|War\n'
        "1,Second,Comedy\n"
        "2,1917,(no genres listed)\n"
        "x,No id,Drama\n"
        "3,Too,many,cells\n",
    )
    write_text(
        output_dir / "links.csv",
        "movieId,imdbId,tmdbId\n1,0000042,7\n1,1,1\n2,,\n9,9,9\n,1,1\n",
    )
    write_text(
        output_dir / "tags.csv.gz",
        "userId,movieId,tag,timestamp\n5,1,NA,60\n5,1,NA,60\n5,1, ,61\n5,1,,60\n5,9,lost,60\n",
    )
    write_text(
        output_dir / "ratings.csv",
        "userId,movieId,rating,timestamp\n"
        "5,2,3.25,60\n5,2,10.0,60\n5,9,4,1708725600000\n5,9,4,60\n",
    )
