"""Helpers for running streaming queries and making micro-batch replays idempotent."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterloom.operators.upsert import KeyedTable
from rosterloom.sources.inputs import stream_input
from rosterloom.sources.tables import Store, Table

_POLL_SECONDS = 5


@dataclass(frozen=True)
class Streams:
    """Source, sink and trigger configuration for streaming queries.

    With a trigger ``interval`` such as ``"1 minute"``, a query runs until stopped. Without one, it
    processes the available files and exits. Checkpoints are kept in the store alongside the
    output tables.

    By default, deduplication keeps every fetch ID in state. A ``max_lateness`` such as
    ``"30 days"`` sets a watermark that evicts older IDs, at the cost of dropping rows that arrive
    later than that.
    """

    data_dir: str
    store: Store
    interval: str | None = None
    files_per_batch: int | None = None
    max_lateness: str | None = None

    def read(self, name: str) -> DataFrame:
        return stream_input(self.store.spark, self.data_dir, name, self.files_per_batch)

    def distinct(self, fetches_df: DataFrame, *keys: str) -> DataFrame:
        if not self.max_lateness:
            return fetches_df.dropDuplicates(list(keys))
        return (
            fetches_df.withColumn(
                "_event_time", fetches_df["fetched_at"].cast("timestamp")
            )
            .withWatermark("_event_time", self.max_lateness)
            .dropDuplicatesWithinWatermark(list(keys))
            .drop("_event_time")
        )

    def writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.store.path}/stream_checkpoints/{name}"
        return df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint_path
        )

    def each_batch(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        return (
            self.writer(df, name)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def is_batch_committed(table: Table | KeyedTable, batch_id: int) -> bool:
    """Return whether the table has committed this batch. Spark may replay one on restart."""
    return table.marks().get("batch", -1) >= batch_id


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
