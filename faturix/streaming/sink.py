"""A streaming sink that applies each micro-batch to a set of tables exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faturix.runtime import files, scratch
from faturix.runtime.session import session_settings
from faturix.sources.table_set import TableSet

FIRST_COMPACTION = 16

_LAST_BATCH = "last_batch"


def start(writer: DataStreamWriter, location: str, every: str | None) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``location`` and resumes from that checkpoint.

    ``every`` is the trigger interval, such as ``"1 minute"``. If unset, the query processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", files.join(location, "_checkpoint"))
        .trigger(**trigger)
        .start()
    )


def maintain_tables(
    stream_df: DataFrame,
    location: str,
    apply_batch: Callable[[DataFrame, TableSet], object],
    output_mode: str = "append",
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
    compact: Callable[[TableSet], object] | None = None,
) -> StreamingQuery:
    """Update the tables at ``location`` with ``apply_batch`` and commit them after each micro-batch.

    The batch ID is committed with the changes, so a micro-batch that Spark replays after a failure leaves
    the tables unchanged. ``settings`` apply only to this query; the session configuration is restored.

    ``compact`` may rewrite the tables. It runs each time the batch count doubles, which keeps the total
    compaction cost comparable to the cost of processing the batches.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = TableSet(spark, location)
        if batch_id <= tables.notes.get(_LAST_BATCH, -1):
            # An already committed batch must still be evaluated so that the state store advances.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch.workspace(spark, "batch"):
            apply_batch(batch_df, tables)
            if compact and batch_id >= FIRST_COMPACTION and batch_id.bit_count() == 1:
                compact(tables)
        tables.notes[_LAST_BATCH] = batch_id
        tables.publish()

    with session_settings(spark, settings or {}):
        return start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            location,
            every,
        )
