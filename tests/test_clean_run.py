"""Test the scan count of a run from raw inputs and how its ledger reconciles edge-case rows."""

import math

from eventlens.plans import clean_run
from eventlens.presets import WINDOW
from eventlens.sources import schema
from eventlens.sources.tables import DataFolder
from tests.builders import at, event, make_df, march, order, session, write_data_dir
from tests.comparison import assert_rows, assert_tables_equal
from tests.odd_data import payload_of
from tests.task_metrics import rows_read, task_metrics


def to_export_lines(events: list[dict]) -> list[tuple]:
    return [
        (n, f"events_{e['shard_date']:%Y%m%d}", payload_of(e))
        for n, e in enumerate(events)
    ]


def test_shards_are_listed_and_counted_in_one_scan(spark, root, tmp_path):
    orders = [order(user=f"user {n}") for n in range(1000)]
    data_dir = write_data_dir(
        tmp_path / "in", app_events=orders, export_lines=to_export_lines([order()])
    )
    with task_metrics(spark, tmp_path) as tasks:
        ledger_df = clean_run.publish_from_deliveries(
            DataFolder(spark, data_dir), root, WINDOW
        )
    assert_rows(ledger_df, [(march(5), "final", 1000, 0, 1, 0, 1001, 0, 1001, 0.0)])
    # Allow four scans of the input and two of the clean log, plus the small tables.
    assert rows_read(tasks) < 6.5 * len(orders)


def test_ledger_accounts_for_nulls_duplicates_and_emptied_shards(spark, root, tmp_path):
    null_event = event(None, None, None, None, event_params=None, shard_date=march(1))
    nan_order = order(at(1), None, value=math.nan)
    corrected_order = order(at(1), None, value=7)
    later_shard_order = nan_order | {"shard_date": march(3)}
    earlier_shard_session = session(at(2), shard_date=march(0))
    data_dir = write_data_dir(
        tmp_path / "in",
        app_events=[null_event, null_event, nan_order, nan_order, session(at(2))],
        intraday_events=[
            order(at(1), "withdrawn"),
            later_shard_order,
            later_shard_order,
        ],
        export_lines=to_export_lines(
            [
                order(at(1), None, value=5),
                corrected_order,
                earlier_shard_session,
                order(at(3)),
            ]
        ),
    )
    assert_rows(
        clean_run.publish_from_deliveries(DataFolder(spark, data_dir), root, WINDOW),
        [
            (march(0), "provisional", 0, 0, 1, 0, 1, 1, 0, 0.0),
            (march(1), "final", 4, 2, 1, 1, 2, 0, 1, 7.0),
            (march(2), "final", 1, 0, 0, 1, 0, 0, 0, 0.0),
            (march(3), "provisional", 2, 0, 1, 1, 2, 0, 2, 0.0),
        ],
    )
    clean_df = spark.read.parquet(f"{root}/{clean_run.CLEAN_LOG_TABLE}")
    assert sorted(clean_df.columns) == sorted(schema.EVENTS.names)
    expected_df = make_df(
        spark,
        [
            earlier_shard_session,
            null_event,
            corrected_order,
            later_shard_order,
            order(at(3)),
        ],
    ).drop("loaded_at")
    assert_tables_equal(clean_df.select(*expected_df.columns), expected_df)
