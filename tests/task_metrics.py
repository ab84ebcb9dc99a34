"""Collect task input, shuffle and output metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    jvm, sc, tasks = spark._jvm, spark._jsc.sc(), []
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    entries = map(json.loads, (folder / "tasks").read_bytes().splitlines())
    tasks += [entry["Task Metrics"] for entry in entries if "Task Metrics" in entry]


def shuffle_write_bytes(tasks: list[dict]) -> int:
    """Return the total shuffle bytes written by the tasks."""
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


def rows_read(tasks: list[dict]) -> int:
    """Return the total number of input rows read by the tasks."""
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)
