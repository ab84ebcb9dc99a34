"""Helpers for building small test datasets."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.operators.rules import RuleMatcher
from eventlens.sources import schema
from eventlens.vocabulary import BANNER_CLICK, PURCHASE, SESSION_START

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

SCHEMAS = {
    "app_events": schema.EVENTS,
    "intraday_events": schema.EVENTS,
    "export_lines": schema.EXPORT_LINES,
    "content_rules": schema.CONTENT_RULES,
    "store_styles": schema.STORE_STYLES,
    "report_requests": schema.REPORT_REQUESTS,
}

VALUE_FIELD_BY_TYPE = {str: "string_value", int: "int_value", float: "double_value"}

STORE_RULES = [(1, "store", "north", "North"), (2, "store", "south", "South")]


def march(day: int) -> date:
    """Return the given day of March 2024; day 0 is the last day of February."""
    return date(2024, 3, 1) + timedelta(days=day - 1)


def at(day: int, hour: int = 12, minute: int = 0) -> int:
    """Return epoch microseconds for a Taipei local time on the given day of March 2024."""
    local_midnight = datetime.combine(
        march(day), datetime.min.time(), ZoneInfo("Asia/Taipei")
    )
    return (
        local_midnight + timedelta(hours=hour, minutes=minute) - EPOCH
    ) // MICROSECOND


NOON = at(5)


def entry(key: str | None, value: str | int | float | dict | None) -> dict:
    """Build an `event_params` entry, storing a scalar value in the field that matches its type."""
    value_field = VALUE_FIELD_BY_TYPE.get(type(value))
    return {"key": key, "value": {value_field: value} if value_field else value}


def event(name, time=NOON, user="u", platform="IOS", **extra) -> dict:
    """Build an event with no load delay. `extra` keys set matching columns or become event parameters."""
    is_valid_time = time is not None and abs(time) < 2 * NOON
    loaded_at = (EPOCH + (time if is_valid_time else NOON) * MICROSECOND).replace(
        tzinfo=None
    )
    column_overrides = {
        key: value for key, value in extra.items() if key in schema.EVENTS.names
    }
    return {
        "shard_date": loaded_at.date(),
        "event_date": f"{loaded_at:%Y%m%d}",
        "event_timestamp": time,
        "event_name": name,
        "user_pseudo_id": user,
        "platform": platform,
        "event_params": [
            entry(key, value)
            for key, value in extra.items()
            if key not in column_overrides
        ],
        "loaded_at": loaded_at,
        **column_overrides,
    }


def session(*args, **extra) -> dict:
    return event(SESSION_START, *args, **extra)


def order(*args, **extra) -> dict:
    return event(PURCHASE, *args, **extra)


def banner_click(topic: str, *args, store: str = "north", **extra) -> dict:
    return event(BANNER_CLICK, *args, content=f"{store}_Banner@{{{topic}}}", **extra)


def make_arrow_table(
    rows: Iterable[dict | tuple], table_schema: StructType
) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(table_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    table_schema: StructType | str = schema.EVENTS,
) -> DataFrame:
    """Create a DataFrame from rows, using the events schema by default."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def make_rule_book(spark: SparkSession, rules=STORE_RULES) -> RuleMatcher:
    return RuleMatcher(make_df(spark, rules, schema.CONTENT_RULES))


def write_data_dir(directory: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write a data directory of Parquet tables. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), table_schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def list_parquet_files(directory: str | Path) -> set[Path]:
    """List Parquet files recursively. Spark generates new file names on every rewrite."""
    return set(Path(directory).rglob("*.parquet"))
