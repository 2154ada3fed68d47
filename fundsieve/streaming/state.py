"""State store configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
    # Each micro-batch uploads only its changes, and snapshots are taken in the background.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # All stores on an executor share one fixed-size cache; the remaining state stays on local disk.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count would require a lookup before every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = Lock()


@contextmanager
def off_heap_state(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, so their state can exceed the heap size.

    A query copies the session config when it starts, so the config is restored on exit. Explicit
    user settings take precedence, as does the state store provider of an existing checkpoint.
    """
    with _QUERY_START_LOCK:
        missing_keys = STATE_SETTINGS.keys() - spark.conf.getAll.keys()
        for key in missing_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
