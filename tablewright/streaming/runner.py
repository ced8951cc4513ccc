"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    checkpoint: str,
    path: str | None = None,
    output_mode: str = "append",
    batch_writer=None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start a query into a file sink at ``path`` or a ``foreachBatch`` writer.

    ``available_now`` processes what is there and stops (a scheduled catch-up run); without
    it the query keeps running on the default trigger.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if batch_writer is not None:
        return writer.foreachBatch(batch_writer).start()
    return writer.format(fmt).start(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed its input; re-raise its failure."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure
