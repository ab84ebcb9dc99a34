"""Test the physical plan properties that determine whether a job scales to a large event log."""

import inspect
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventlens.catalog import named_queries
from eventlens.functions.dates import REPORT_ZONE
from eventlens.operators.joins import join_skewed
from eventlens.plans.publish import REPORTS
from eventlens.presets import WINDOW
from eventlens.reports.activity import build_activity
from eventlens.sources.sinks import write_table
from eventlens.sources.tables import DataFolder
from tests.comparison import explain
from tests.parallel import selected_cases, started

QUERIES = named_queries()

BATCH_QUERIES = [name for name in QUERIES if not name.startswith("stream_")]

# The JVM does not JIT-compile methods larger than this many bytes, so they run about 10x slower.
JIT_LIMIT = 8000

TIMELINE_SCANS = {
    "heavy_user_days": 2,
    "session_entry_conversion": 1,
    "session_summaries": 1,
}


def session_without_broadcasts(spark, settings: dict):
    """Create a separate session with automatic broadcast joins disabled; hints still apply."""
    session = spark.newSession()
    for key, value in {"spark.sql.autoBroadcastJoinThreshold": -1, **settings}.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def report_frames(spark, small_data, tmp_path_factory):
    """Build each report's DataFrame from an event log partitioned by shard date."""
    data = DataFolder(spark, small_data)
    root = str(tmp_path_factory.mktemp("partitioned"))
    events_df = write_table(data.events(), root, "log", partition_by="shard_date")
    return {
        name: spec.build(build_activity(events_df, WINDOW), data)
        for name, spec in REPORTS.items()
    }


@pytest.mark.parametrize("name", REPORTS)
def test_report_scans_each_shard_once_with_predicate_pushdown(report_frames, name):
    scans = re.findall(
        r"PartitionFilters: (.*)\nPushedFilters: (.*)", explain(report_frames[name])
    )
    assert len(scans) == (2 if name == "daily_purchases" else 1)
    assert all(
        "2024-03-01" in part_filters and "event_name" in row_filters
        for part_filters, row_filters in scans
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("daily_sessions", "event_params"),
        ("operation_rates", "event_params"),
        ("daily_purchases", "string_value"),
        ("home_marketing", "double_value"),
        ("search_sources", "double_value"),
        ("top_banners", "user_pseudo_id"),
    ],
)
def test_report_prunes_unused_columns(report_frames, name, unread):
    schemas = re.findall(r"ReadSchema: .*", explain(report_frames[name]))
    assert schemas and not any(unread in schema for schema in schemas)


def test_top_k_limit_is_applied_before_shuffle(spark, small_data, report_frames):
    assert "TakeOrderedAndProject" in explain(report_frames["top_banners"])
    plan = explain(QUERIES["top_search_terms"](spark, small_data), "simple")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.fixture(scope="module")
def steps(request, spark, small_data):
    """Yield futures of the plan and generated code for each query's result and every table it writes."""
    writes_by_session = defaultdict(list)
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def record_write(df):
        writes_by_session[df.sparkSession].append(df)
        return original_write(df)

    def explain_steps(name: str) -> list[tuple[str, str]]:
        session = session_without_broadcasts(
            spark, {"spark.sql.adaptive.enabled": False}
        )
        zone_kwargs = (
            {"zone": "UTC"}
            if "zone" in inspect.signature(QUERIES[name]).parameters
            else {}
        )
        dfs = [
            QUERIES[name](session, small_data, **zone_kwargs),
            *writes_by_session[session],
        ]
        return [(explain(df, "simple"), explain(df, "codegen")) for df in dfs]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(record_write))
        with started(explain_steps, selected_cases(request)) as futures:
            yield futures


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_every_step_has_only_equi_joins_and_jit_compilable_code(request, steps, name):
    # Only Unicode normalization needs a Python UDF, and it must use Arrow batches.
    forbidden_python_op = (
        "BatchEvalPython" if name == "group_banner_topics" else "Python"
    )
    for plan, code in steps.pop(request.node.nodeid).result():
        assert not re.search(
            f"Cartesian|NestedLoop|Broadcast|{forbidden_python_op}", plan
        )
        assert (
            REPORT_ZONE not in plan or name == "daily_purchases_by_zone"
        ), "it ignores its zone"
        method_sizes = [
            int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", code)
        ]
        assert code.startswith(f"Found {len(method_sizes)} ")
        assert all(0 < size < JIT_LIMIT for size in method_sizes), method_sizes


@pytest.mark.parametrize("name", TIMELINE_SCANS)
def test_timeline_query_has_no_redundant_event_log_scans(request, steps, name):
    plans = "".join(plan for plan, _ in steps.pop(request.node.nodeid).result())
    assert (
        len(re.findall(r"FileScan parquet \[\S*event_name", plans))
        == TIMELINE_SCANS[name]
    )


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    session = session_without_broadcasts(spark, small_partition_conf)
    key = when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key")
    skewed_df = session.range(100_000, numPartitions=8).select("id", key)
    counts_df = skewed_df.groupBy("key").count()
    joined_df = join_skewed(skewed_df, counts_df, ["key"]).agg(
        F.sum("count"), F.max("id")
    )
    assert joined_df.collect()[0][0] == 50_000**2 + 50_000
    assert "skew=true" in explain(joined_df, "simple")
