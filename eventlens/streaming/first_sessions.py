"""Streaming report of daily sessions and first-seen users.

The state store holds one small entry per user and per day, and each micro-batch emits only the
entries it updated. A user is counted once, on the date assigned by their first batch. If a late
session moves them to an earlier date, a correction counts -1 on the old date and +1 on the new one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType

from eventlens.functions.dates import REPORT_ZONE, event_day
from eventlens.functions.events import has_event_name, all_not_null, sum_columns
from eventlens.sources.schema import build_struct_type
from eventlens.sources.sinks import Table
from eventlens.sources.updates import ChangeLog
from eventlens.streaming.runner import force_batch_evaluation, overwrite_report, start
from eventlens.streaming.state import with_adaptive_execution, large_state_conf
from eventlens.vocabulary import SESSION_START, TIMESTAMP_COL, USER_COL

REPORT_TABLE = "live_daily_sessions"

# Rows with a null user hold daily counts. The others move that user from `date` to `moved_to`.
LEDGER_TABLE = "live_session_ledger"
LEDGER_SCHEMA = build_struct_type(
    user_pseudo_id=StringType(),
    date=DateType(),
    moved_to=DateType(),
    new_users=LongType(),
    sessions=LongType(),
)


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    # Daily session counts are running totals, so take the max instead of the sum.
    measures = [*sum_columns("new_users"), F.max("sessions").alias("sessions")]
    return entries.groupBy(USER_COL, "date").agg(
        F.min("moved_to").alias("moved_to"), *measures
    )


def _open_ledger(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(
        Table(spark, root, LEDGER_TABLE, LEDGER_SCHEMA), _merge_ledger_entries
    )


def _aggregate_session_state(events: DataFrame, zone: str) -> DataFrame:
    """Aggregate the `initial` and `earliest` date per user and per day, each with its source batch.

    A batch is identified by its start timestamp, which Spark preserves on replay.
    """
    time_columns = {
        "date": event_day(zone),
        "day": event_day(zone),
        "batch": current_timestamp(),
    }
    session_starts_df = events.filter(
        has_event_name(SESSION_START) & all_not_null(TIMESTAMP_COL)
    ).withColumns(time_columns)
    state_df = session_starts_df.groupingSets(
        [[USER_COL], ["day"]], USER_COL, "day"
    ).agg(
        F.min(struct("batch", "date")).alias("initial"),
        F.min(struct("date", "batch")).alias("earliest"),
        count(USER_COL).alias("sessions"),
    )
    return state_df.withColumn("batch", current_timestamp())


def _build_ledger_entries(updates_df: DataFrame) -> DataFrame:
    is_new = all_not_null(USER_COL) & (col("initial.batch") == col("batch"))
    has_moved = (
        all_not_null(USER_COL) & ~is_new & (col("earliest.batch") == col("batch"))
    )
    entries = updates_df.filter(all_not_null("day") | is_new | has_moved).select(
        when(has_moved, col(USER_COL)).alias(USER_COL),
        col("initial.date").alias("date"),
        when(has_moved, col("earliest.date")).alias("moved_to"),
        is_new.cast("long").alias("new_users"),
        when(all_not_null("day"), col("sessions")).otherwise(0).alias("sessions"),
    )
    return _merge_ledger_entries(entries)


def _build_report(ledger_df: DataFrame) -> DataFrame:
    moved_users = all_not_null(USER_COL).cast("long")
    original_date_counts = struct(
        "date", (col("new_users") - moved_users).alias("new_users"), "sessions"
    )
    corrected_date_counts = struct(
        coalesce("moved_to", "date").alias("date"),
        moved_users.alias("new_users"),
        lit(0).alias("sessions"),
    )
    by_date = ledger_df.select(
        inline(array(original_date_counts, corrected_date_counts))
    ).groupBy("date")
    return by_date.agg(*sum_columns("new_users", "sessions"))


def stream_daily_sessions(
    events: DataFrame, root: str, *, once: bool = False, zone: str = REPORT_ZONE
) -> StreamingQuery:
    """Keep sessions and first-seen users per local day in `live_daily_sessions`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = _open_ledger(batch_df.sparkSession, root)
        if str(batch_id) in ledger.journal():
            force_batch_evaluation(batch_df)
        else:
            ledger.record(str(batch_id), _build_ledger_entries(batch_df))
        overwrite_report(_build_report(ledger.read()), root, REPORT_TABLE)

    writer = _aggregate_session_state(events, zone).writeStream.outputMode("update")
    with large_state_conf(events.sparkSession):
        return start(
            writer.foreachBatch(with_adaptive_execution(process_batch)),
            root,
            REPORT_TABLE,
            once,
        )
