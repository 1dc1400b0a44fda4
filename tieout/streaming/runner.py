"""Helpers for starting a streaming job whose tables and checkpoint share a directory."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.session import temporary_settings
from tieout.storage.store import StoredTable

# State keyed by payment or line outgrows executor memory, so store it on local disk with RocksDB.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# State keyed by day or month stays small, and each state partition writes a checkpoint file per micro-batch.
CALENDAR_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}
# Default RocksDB memory per state partition, used unless overridden in the session config.
_STATE_MEMORY_MB = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": 64,
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": 8,
}


class RunningJob(NamedTuple):
    """A started streaming query, its output table, and an optional check that requires the complete result."""

    query: StreamingQuery
    table: StoredTable
    final_check: Callable[[], None] | None = None

    def result(self) -> DataFrame:
        """Wait for the query to terminate, run the final check if set, and read the output table."""
        self.query.awaitTermination()
        if self.final_check:
            self.final_check()
        return self.table.read()


def scaled_state_settings(
    spark: SparkSession, memory_fraction: float
) -> dict[str, str]:
    """Return RocksDB settings that scale per-partition memory by ``memory_fraction`` and disable disk preallocation."""
    settings = {"spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}
    for key, default_mb in _STATE_MEMORY_MB.items():
        configured_mb = int(spark.conf.get(key, "-1"))
        settings[key] = str(
            max(
                1,
                int(
                    memory_fraction
                    * (configured_mb if configured_mb > 0 else default_mb)
                ),
            )
        )
    return settings


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    trigger_interval: str | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``process_batch``.

    A micro-batch may be replayed after a failure. With a ``trigger_interval``, such as ``"5 minutes"``,
    the query runs indefinitely; otherwise it processes all available data and stops.
    ``settings`` apply to this query only.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with temporary_settings(stream_df.sparkSession, settings or {}):
        return writer.foreachBatch(process_batch).start()
