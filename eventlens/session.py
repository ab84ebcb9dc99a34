"""SparkSession setup with configuration tuned for these jobs.

The settings only affect performance. Every job returns the same rows in an externally built session.
"""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hash-aggregate sketches and small sets instead of falling back to a sort after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# Local files are cheap to open, and smaller splits spread a small log across all cores. Listing
# local directories on the driver is faster than running a job with one task per directory.
LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "1MB",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Adaptive execution coalesces small shuffle partitions but never splits those of an aggregation, so
# start with a high partition count. This keeps the partitions of a 10 TB shuffle near 300 MB each.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32768"
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def is_conf_set(spark: SparkSession, key: str) -> bool:
    """Return whether the config key was explicitly set on the session."""
    return spark.conf.get(key, None) is not None


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a separate session initialised with the same configuration."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. On a cluster, use --py-files."""
    environment = spark.sparkContext.environment
    project_root = str(Path(__file__).resolve().parents[1])
    existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if is_local(spark) and project_root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [project_root, *existing_paths])
        )


def _set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if not is_conf_set(spark, key):
            spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("eventlens")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_defaults(spark, DEFAULTS)
    if is_local(spark):
        _set_defaults(spark, LOCAL_DEFAULTS)
    elif not is_conf_set(spark, SHUFFLE_PARTITIONS_KEY):
        _set_defaults(spark, CLUSTER_DEFAULTS)
    return spark
