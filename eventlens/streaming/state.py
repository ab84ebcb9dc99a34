"""State store provider and partition count settings for streaming queries.

Spark reads both from the session when a query first starts and fixes them for the lifetime of its
checkpoint. Start queries inside one of these context managers, which restore the session
configuration on exit.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import SHUFFLE_PARTITIONS_KEY, is_local, is_conf_set

# Each partition has its own state store, which writes files after every batch regardless of size.
# Tasks partially aggregate before the shuffle, so a few partitions suffice for any cluster size.
SMALL_STATE_PARTITIONS = 8

PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_state_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Use a few in-memory state partitions for time-bounded aggregates, regardless of cluster size."""
    return _override_conf(spark, {SHUFFLE_PARTITIONS_KEY: SMALL_STATE_PARTITIONS})


def large_state_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Default to RocksDB and at least one partition per core for state that grows with the log."""
    min_partitions = (
        1 if is_local(spark) else int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    )
    defaults = {
        SHUFFLE_PARTITIONS_KEY: max(
            spark.sparkContext.defaultParallelism, min_partitions
        )
    }
    if not is_conf_set(spark, STATE_STORE_SETTING):
        defaults |= ROCKSDB_SETTINGS
    return _override_conf(
        spark, {key: v for key, v in defaults.items() if not is_conf_set(spark, key)}
    )


def with_adaptive_execution(
    write_batch: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap a `foreachBatch` function so that AQE can coalesce and split its partitions.

    Spark disables adaptive query execution (AQE) for stateful streams. Only the stateful plan
    requires that, and it is already fixed by the time the batch function runs.
    """

    def adaptive_write(batch_df: DataFrame, batch_id: int) -> None:
        with _override_conf(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, batch_id)

    return adaptive_write


def half_partition_size_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Halve the advisory size that AQE targets when coalescing a batch's shuffle partitions."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    advisory_bytes = parse_bytes(spark.conf.get(PARTITION_SIZE_SETTING))
    return _override_conf(spark, {PARTITION_SIZE_SETTING: max(1, advisory_bytes // 2)})
