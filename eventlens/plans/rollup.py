"""A stored rollup of event counts and revenue, refreshed incrementally by shard.

The table is partitioned by shard rather than local day: a day spans several shards, and recomputing
one shard must not overwrite data from the others. Readers must aggregate across shards.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from eventlens.functions.dates import REPORT_ZONE, event_day, utc_literal
from eventlens.functions.events import revenue
from eventlens.sources.shard_versions import ShardedLog, ShardStateStore, in_shards
from eventlens.sources.sinks import Table, write_table
from eventlens.sources.workspace import materialize

ROLLUP_TABLE = "daily_rollup"


def daily_rollup(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Aggregate `events` and `revenue` by shard, local day, platform and event name."""
    group_keys = ["shard_date", event_day(zone).alias("date"), "platform", "event_name"]
    return events.groupBy(*group_keys).agg(
        count("*").alias("events"), revenue().alias("revenue")
    )


def _get_shard_versions(log: ShardedLog, zone: str) -> dict[date, str]:
    return {
        shard: f"{version} {zone}" for shard, version in (log.listing or {}).items()
    }


def build_daily_rollup(
    log: ShardedLog, root: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Compute and write the rollup for the entire log."""
    versions = _get_shard_versions(log, zone)
    with ShardStateStore(log.rows.sparkSession, root, ROLLUP_TABLE).catching_up(
        versions, also=versions
    ):
        return write_table(
            daily_rollup(log.rows, zone), root, ROLLUP_TABLE, partition_by="shard_date"
        )


def _find_changed_shards_by_load_time(
    events: DataFrame, stored_shards: set[date], since: datetime
) -> set[date]:
    is_reloaded = (F.max("loaded_at") >= utc_literal(since)).alias("reloaded")
    reloaded_by_shard = dict(events.groupBy("shard_date").agg(is_reloaded).collect())
    return {shard for shard in reloaded_by_shard if reloaded_by_shard[shard]} | (
        stored_shards ^ set(reloaded_by_shard)
    )


def refresh_daily_rollup(
    log: ShardedLog,
    root: str,
    since: datetime = datetime.min,
    *,
    also: Iterable[date] = (),
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Refresh the partitions of new, changed or deleted shards and return the stored rollup.

    If the log is partitioned by shard, changes are detected from its file listing and unchanged
    shards are not read. Otherwise, a shard counts as changed if it has a row loaded at or after
    `since` (UTC). That check cannot detect partial deletes, so pass the affected shards in `also`.
    """
    spark = log.rows.sparkSession
    schema = daily_rollup(log.rows, zone).schema
    table = Table(spark, root, ROLLUP_TABLE, schema, partition_by="shard_date")
    stored_shards = set(map(date.fromisoformat, table.partitions()))
    if log.listing is None:
        also = {
            *also,
            *_find_changed_shards_by_load_time(log.rows, stored_shards, since),
        }

    fallback_versions = (
        dict.fromkeys(stored_shards, "not listed") if log.listing is not None else {}
    )
    with ShardStateStore(spark, root, ROLLUP_TABLE).catching_up(
        fallback_versions | _get_shard_versions(log, zone), also
    ) as stale_shards:
        if stale_shards:
            refreshed = daily_rollup(log.rows.filter(in_shards(stale_shards)), zone)
            table.replace_partitions(
                materialize(refreshed, ROLLUP_TABLE), covered=stale_shards
            )
    return table.read()
