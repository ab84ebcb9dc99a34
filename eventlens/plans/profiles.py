"""Incrementally maintain each user's first session, last session and lifetime orders.

A load consists of the rows ingested during a time interval. Each load appends profiles only for the
users it contains. Merged intervals are recorded in a journal to prevent double counting.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType, LongType, StringType

from eventlens.functions.dates import as_utc
from eventlens.functions.events import (
    has_event_name,
    all_not_null,
    purchase_measures,
    sum_columns,
)
from eventlens.sources.schema import build_struct_type
from eventlens.sources.shard_versions import ShardedLog, ShardStateStore
from eventlens.sources.sinks import Table
from eventlens.sources.tables import read_incremental_load
from eventlens.sources.updates import COMPACTED_SUFFIX, ChangeLog
from eventlens.vocabulary import PURCHASE, SESSION_START, TIMESTAMP_COL, USER_COL

PROFILES_TABLE = "user_profiles"
PROFILE_SCHEMA = build_struct_type(
    user_pseudo_id=StringType(),
    first_session=LongType(),
    last_session=LongType(),
    sessions=LongType(),
    orders=LongType(),
    revenue=DoubleType(),
)


class OverlappingLoadError(ValueError):
    """Raised when a load partially overlaps one that was already merged."""


class LoadInterval(NamedTuple):
    """A load time interval in UTC, from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    def __str__(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"


def user_profiles(events: DataFrame) -> DataFrame:
    """Aggregate events into one profile per user with at least one session or order."""
    session_time = when(has_event_name(SESSION_START), col(TIMESTAMP_COL))
    profile_events = events.filter(
        has_event_name(SESSION_START, PURCHASE) & all_not_null(USER_COL, TIMESTAMP_COL)
    )
    return profile_events.groupBy(USER_COL).agg(
        F.min(session_time).alias("first_session"),
        F.max(session_time).alias("last_session"),
        *purchase_measures(),
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(USER_COL).agg(
        F.min("first_session").alias("first_session"),
        F.max("last_session").alias("last_session"),
        *sum_columns("sessions", "orders", "revenue"),
    )


def profiles_table(spark: SparkSession, root: str) -> ChangeLog:
    """Return the change log that stores the user profiles."""
    return ChangeLog(
        Table(spark, root, PROFILES_TABLE, PROFILE_SCHEMA), _merge_profiles
    )


def list_merged_loads(spark: SparkSession, root: str) -> list[LoadInterval]:
    """Return the load intervals already merged into the profiles, earliest first."""
    steps = profiles_table(spark, root).journal().steps()
    intervals = [
        step.split("/") for step in steps if not step.endswith(COMPACTED_SUFFIX)
    ]
    return sorted(
        LoadInterval(*map(datetime.fromisoformat, bounds)) for bounds in intervals
    )


def upsert_user_profiles(
    log: ShardedLog, root: str, until: datetime, since: datetime | None = None
) -> DataFrame:
    """Upsert rows loaded in [`since`, `until`) into the profiles and return the updated table.

    `since` defaults to the end of the preceding load. All rows in the interval must already have
    arrived. A load fully contained in a merged load is a no-op; any other overlap raises
    `OverlappingLoadError`.
    """
    spark, until = log.rows.sparkSession, as_utc(until)
    table = profiles_table(spark, root)
    merged_loads = list_merged_loads(spark, root)
    last_end = max(
        (merged.end for merged in merged_loads if merged.start < until),
        default=datetime.min,
    )
    load = LoadInterval(as_utc(since or last_end), until)
    if load.start >= load.end or any(
        m.start <= load.start and load.end <= m.end for m in merged_loads
    ):
        return table.read()
    for merged in merged_loads:
        if merged.start < load.end and load.start < merged.end:
            raise OverlappingLoadError(
                f"the load {load} overlaps {merged}, which is merged"
            )
    table.record(
        str(load),
        user_profiles(
            read_incremental_load(
                log, ShardStateStore(spark, root, PROFILES_TABLE), *load
            )
        ),
    )
    return table.read()
