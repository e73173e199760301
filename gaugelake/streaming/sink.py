"""A streaming sink that writes to lake tables with exactly-once semantics.

Spark's checkpoint guarantees that an interrupted batch is replayed with the same rows and batch
ID. Each table records that ID in the same commit as the data, so replays can be detected.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugelake.plans.compaction import Reducer, merge_recent_writes
from gaugelake.session import default_settings
from gaugelake.storage.lake import Lake
from gaugelake.storage.table import Table
from gaugelake.storage.versions import Notes

BATCH_STORED = "batch stored"

# Streams commit frequently, so their tables retain more versions than regular maintenance keeps.
STREAM_VERSIONS_KEPT = 20

# Settings for state that grows with the input: RocksDB keeps it on executor disks, and each batch
# checkpoints only its changelog.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of the streaming query whose ID is ``stream``."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def receipt(self) -> Notes:
        """The idempotency marker to commit atomically with this batch's changes to a table."""
        return {f"stream {self.stream}": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch's `receipt` has yet to be committed to ``table``."""
        return table.head.notes.get(f"stream {self.stream}", -1) < self.number


@dataclass(frozen=True)
class LakeStream:
    """A configured stream writer and the Spark settings to apply when starting it."""

    spark: SparkSession
    writer: DataStreamWriter
    settings: Mapping[str, str]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``.

        By default, the query runs until it is stopped.
        """
        with default_settings(self.spark, self.settings):
            return (self.writer.trigger(**trigger) if trigger else self.writer).start()


def create_lake_stream(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[MicroBatch], None],
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> LakeStream:
    """Create a stream that calls ``write_batch`` for each micro-batch.

    The checkpoint is stored in the lake under ``name``.
    """
    checkpoint = lake.location / "_streams" / name

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.refresh()
        write_batch(
            MicroBatch(batch_df, (checkpoint / "metadata").read_json()["id"], batch_id)
        )

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", checkpoint.path)
    return LakeStream(stream_df.sparkSession, writer, settings or {})


def run_available_now(stream: LakeStream) -> None:
    """Process all data that has arrived since the last run, then stop."""
    stream.start(availableNow=True).awaitTermination()


def maintain_sink_table(table: Table, reducer: Reducer | None = None) -> None:
    """Compact recent writes and expire old versions so they do not accumulate across batches."""
    merge_recent_writes(table, reducer)
    if len(table.retained()) > 2 * STREAM_VERSIONS_KEPT:
        table.expire(STREAM_VERSIONS_KEPT)
