"""Spark configuration for stateful streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_CONF_LOCK = Lock()


@contextmanager
def state_settings(
    spark: SparkSession, partitions: int | None = None
) -> Iterator[None]:
    """Use the off-heap RocksDB state store for queries started in this context, unless configured otherwise.

    The number of state partitions is ``partitions``, defaulting to the session's shuffle partition count.
    A query copies the configuration at startup, and the session's original values are restored on exit.
    """
    with _CONF_LOCK:
        original_conf = spark.conf.getAll
        overrides = {
            key: value for key, value in _DEFAULTS.items() if key not in original_conf
        }
        if partitions:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                if key in original_conf:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)
