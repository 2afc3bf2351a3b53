"""Start streaming queries and write their micro-batches to tables exactly once."""

import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from termjury.sources.tables import BatchId, Table

# Late rows are never dropped, so state is unbounded and is stored on disk in RocksDB.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily set the state store config. A query started in the block keeps its own copy."""
    with _SETTINGS_LOCK:
        original_conf = spark.conf.getAll
        overrides = {
            name: value
            for name, value in _STATE_ON_DISK.items()
            if name not in original_conf
        }
        if partitions:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in overrides:
                if name in original_conf:
                    spark.conf.set(name, original_conf[name])
                else:
                    spark.conf.unset(name)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available data and stops, and can be restarted from the same ``checkpoint``.
    ``partitions`` is the number of state partitions. It defaults to the session's shuffle
    partitions and cannot be changed after the first start.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def for_each_batch(
        self,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, BatchId], object],
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` per batch. Replays keep their ``BatchId``."""
        # The query ID is stable for a given checkpoint, but is only available after start().
        query_id: Future[str] = Future()
        sink = df.writeStream.outputMode(output_mode).foreachBatch(
            lambda batch_df, batch_number: write_batch(
                batch_df, BatchId(f"stream_{query_id.result()}", batch_number)
            )
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _state_settings(df.sparkSession, self.partitions):
            query = (
                sink.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        query_id.set_result(query.id)
        return query


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, maintained by upserts.

    To avoid a full table rewrite per batch, each batch only appends to the changelog
    ``<name>_changes``, and ``<name>`` is a view of the latest change per key. Compaction drops
    superseded changes every ``compact_every`` batches. Changes are ordered by batch number, so
    only a single writer is supported: a stream with a new checkpoint is rejected.
    """

    table: Table
    keys: Sequence[str]
    compact_every: int = 50

    def upsert(self, updates: DataFrame, batch_id: BatchId) -> None:
        """Insert or update the current row for each key in ``updates``."""
        spark = self.table.spark
        changelog = replace(self.table, name=f"{self.table.name}_changes")
        existing_row = changelog.read().first() if changelog.exists() else None
        if existing_row and existing_row.asDict().get("writer") not in (
            None,
            batch_id.writer,
        ):
            raise ValueError(
                f"{self.table.name} is kept by another stream; use a new table"
            )
        metadata_columns = {
            "batch_number": lit(batch_id.number).cast("long"),
            "writer": lit(batch_id.writer),
        }
        changelog.append(updates.withColumns(metadata_columns), batch_id)
        latest_rows_sql = f"""
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(self.keys)} ORDER BY batch_number DESC) AS recency
                FROM {changelog.name})
            WHERE recency = 1"""
        columns = ", ".join(updates.columns)
        if not self.table.exists():
            spark.sql(
                f"CREATE VIEW {self.table.name} AS SELECT {columns} {latest_rows_sql}"
            )
        if (batch_id.number + 1) % self.compact_every == 0:
            changelog.replace(
                spark.sql(f"SELECT {columns}, batch_number, writer {latest_rows_sql}")
            )
