"""Generate unique 64-bit session ids and resolve hash collisions.

An id is the session's start hour followed by a hash of its user, movie and start time, so it is
stable across backfills, streams and replays. Only sessions in the same hour can collide. The stored
session, or else the first in key order, keeps the id, and the others are rehashed.
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from playtrail.functions.clock import HOUR_SEC, time_bucket
from playtrail.schemas import SESSION_KEY, SESSIONS
from playtrail.sources.database import Target
from playtrail.sources.scratch import materialize
from playtrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_HASH_BITS = 42
# The hour wraps around after 179 years so that it fits in the remaining bits for any date.
_CYCLE_DAYS = 1 << 16
_HOURS_PER_DAY = 24


def session_id(attempt: int = 0) -> Column:
    """Return a session's candidate id, salting the hash with the rehash `attempt` number."""
    hour = pmod(time_bucket("start_ts", HOUR_SEC), lit(_CYCLE_DAYS * _HOURS_PER_DAY))
    key_hash = pmod(xxhash64(lit(attempt), *SESSION_KEY), lit(1 << _HASH_BITS))
    return shiftleft(hour, _HASH_BITS) + key_hash


def read_collision_candidates(records: DataFrame, target: Target) -> DataFrame:
    """Read stored sessions in the hour range of `records`, which may share a key or id with them."""
    hour = shiftright("session_id", _HASH_BITS)
    min_hour, max_hour = records.agg(
        zeroifnull(F.min(hour)), zeroifnull(F.max(hour))
    ).head()
    in_hour_range = col("session_id").between(
        min_hour << _HASH_BITS, (max_hour + 1 << _HASH_BITS) - 1
    )
    if isinstance(target, Warehouse):
        day = pmod(unix_date(SESSIONS.partitioning.column), lit(_CYCLE_DAYS))
        partition_filter = day.between(
            min_hour // _HOURS_PER_DAY, max_hour // _HOURS_PER_DAY
        )
        return target.read(SESSIONS, partition_filter & in_hour_range)
    target.create(SESSIONS)
    return target.read(SESSIONS).filter(in_hour_range)


def with_unique_ids(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Resolve id collisions in `records`, which must be materialized and have one row per key.

    Sessions in `existing` (see `read_collision_candidates`) keep their ids. Collisions are logged.
    """
    candidate_ids, existing_ids = (
        df.select(*SESSION_KEY, "session_id") for df in (records, existing)
    )
    new_ids = candidate_ids.join(
        existing_ids, list(SESSION_KEY), "left_anti"
    ).withColumn("attempt", lit(0))
    assignments = new_ids.unionByName(existing_ids.withColumn("attempt", lit(-1)))
    priority_window = Window.partitionBy("session_id").orderBy("attempt", *SESSION_KEY)
    is_rehashed = col("session_id") != session_id()
    for attempt in count(1):
        assignments = assignments.withColumn(
            "loses", row_number().over(priority_window) > 1
        )
        collision_count, rehashed_count = assignments.agg(
            count_if("loses"), count_if(is_rehashed)
        ).head()
        if not collision_count:
            break
        log.warning("%d session ids clash and are drawn again", collision_count)
        updates = {"session_id": session_id(attempt), "attempt": lit(attempt)}
        for name, value in updates.items():
            assignments = assignments.withColumn(
                name, when(col("loses"), value).otherwise(col(name))
            )
        assignments = materialize(assignments, "session-ids")
    if not rehashed_count:
        return records
    rehashed_ids = assignments.filter(is_rehashed).select(
        *SESSION_KEY, col("session_id").alias("granted")
    )
    joined = records.join(
        materialize(rehashed_ids, "moved-ids"), list(SESSION_KEY), "left"
    )
    return SESSIONS.conform(
        joined.withColumn("session_id", coalesce("granted", "session_id"))
    )
