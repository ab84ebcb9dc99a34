"""Tests that incremental jobs process only changed shards and pick up late-arriving rows."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventlens.loading import deliveries, intraday
from eventlens.plans import profiles, rollup
from eventlens.sources import schema
from eventlens.sources.tables import DataFolder
from tests.builders import (
    make_arrow_table,
    at,
    list_parquet_files,
    make_df,
    march,
    order,
    session,
)
from tests.comparison import assert_rows, assert_tables_equal
from tests.odd_data import payload_of

SHARD_PATH_TEMPLATES = ("app_events.parquet/shard_date={:%Y-%m-%d}", "events_{:%Y%m%d}")

LATE_ORDER = order(at(2), "late", value=7, loaded_at=datetime(2024, 4, 20))


class ShardedEventLog:
    """A test data directory that supports appending Parquet files to individual shards."""

    def __init__(self, spark, data_dir: Path, path_template: str) -> None:
        self.data = DataFolder(spark, str(data_dir))
        self.folder = data_dir
        self.layout = path_template
        for day in (1, 2, 3):
            self.add(order(at(day), f"user {day}", value=day))
        provisional_events = make_arrow_table(
            [session(at(3)), session(at(4))], schema.EVENTS
        )
        pq.write_table(provisional_events, data_dir / "intraday_events.parquet")

    def shard(self, shard_date) -> Path:
        return self.folder / self.layout.format(shard_date)

    def add(self, event: dict) -> None:
        (shard_dir := self.shard(event["shard_date"])).mkdir(
            parents=True, exist_ok=True
        )
        arrow_table = make_arrow_table([event], schema.EVENTS).drop_columns(
            "shard_date"
        )
        pq.write_table(
            arrow_table, shard_dir / f"{len(list_parquet_files(shard_dir))}.parquet"
        )

    def make_unreadable(self, shard_date) -> None:
        """Corrupt a shard so that reads fail, preserving file names, sizes and timestamps."""
        for file in list_parquet_files(self.shard(shard_date)):
            file_stat = file.stat()
            file.write_bytes(bytes(file_stat.st_size))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@pytest.fixture(params=SHARD_PATH_TEMPLATES)
def log(request, spark, tmp_path) -> ShardedEventLog:
    return ShardedEventLog(spark, tmp_path / "data", request.param)


def refresh_rollup(data: DataFolder, root: str) -> int:
    return (
        rollup.refresh_daily_rollup(data.log(), root).groupBy().sum("events").first()[0]
    )


def merge_intraday(data: DataFolder, root: str) -> int:
    summary_df = intraday.merge_intraday_events(data.log(), data.intraday_log(), root)
    assert_rows(
        summary_df.filter("replaced_rows = 1").select("shard_date"), [(march(3),)]
    )
    return summary_df.groupBy().sum("events").first()[0]


def merge_deliveries(data: DataFolder, root: str) -> int:
    line = (1, "events_20240303", payload_of(session(at(3))))
    lines_df = make_df(data.spark, [line], schema.EXPORT_LINES)
    return deliveries.upsert_delivered_events(data.log(), lines_df, root).count()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (refresh_rollup, rollup.ROLLUP_TABLE),
        (merge_intraday, intraday.CURRENT_TABLE),
        (merge_deliveries, deliveries.MERGED_TABLE),
    ],
)
def test_rerun_is_noop_and_late_row_rewrites_only_its_shard(log, root, job, table):
    event_count = job(log.data, root)
    initial_files = list_parquet_files(root)
    log.make_unreadable(march(1))
    assert (
        job(log.data, root) == event_count and list_parquet_files(root) == initial_files
    )

    log.add(LATE_ORDER)
    assert job(log.data, root) == event_count + 1
    rewritten_files = list_parquet_files(Path(root, table)) - initial_files
    assert {file.parent.name for file in rewritten_files} == {"shard_date=2024-03-02"}


def test_rollup_refresh_handles_emptied_shard_and_time_zone_change(log, root):
    rollup.build_daily_rollup(log.data.log(), root)
    for file in list_parquet_files(log.shard(march(2))):
        file.unlink()
    for zone in ("Asia/Taipei", "Pacific/Honolulu"):
        rollup_df = rollup.refresh_daily_rollup(log.data.log(), root, zone=zone)
        assert_tables_equal(rollup_df, rollup.daily_rollup(log.data.events(), zone))


def test_profile_upsert_reads_only_changed_shard_and_writes_only_affected_users(
    spark, log, root
):
    profiles.upsert_user_profiles(log.data.log(), root, datetime(2024, 4, 1))
    initial_files = list_parquet_files(Path(root, profiles.PROFILES_TABLE))
    log.make_unreadable(march(1))
    log.add(LATE_ORDER)
    assert (
        profiles.upsert_user_profiles(
            log.data.log(), root, datetime(2024, 5, 1)
        ).count()
        == 4
    )
    current_files = list_parquet_files(Path(root, profiles.PROFILES_TABLE))
    assert initial_files < current_files
    assert_rows(
        spark.read.parquet(*map(str, current_files - initial_files)),
        [("late", None, None, 0, 1, 7.0)],
    )
