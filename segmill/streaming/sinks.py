"""Exactly-once streaming sinks.

Each query stores its checkpoint inside its output folder to keep the two in sync, so restarting on
the same folder resumes where it left off. By default a query processes all available data and
stops; with a trigger ``interval`` such as ``"1 minute"`` it keeps running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from segmill.sources.files import join
from segmill.sources.incremental import Delivery


def append_to_table(
    stream: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream's rows to the Parquet table at ``path``."""
    return _create_stream_writer(stream, path, interval).format("parquet").start(path)


def merge_batches(
    stream: DataFrame,
    path: str,
    merge_fn: Callable[[Delivery, DataFrame], bool],
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``merge_fn``, which returns ``False`` if it merged that batch before a restart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not merge_fn(Delivery("stream", batch_id), batch_df):
            # Upstream stateful operators commit their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    return (
        _create_stream_writer(stream, path, interval)
        .foreachBatch(process_batch)
        .start()
    )


def _create_stream_writer(
    stream: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", join(path, "_checkpoint"))
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
