"""Continuous JSON export: each micro-batch's new rows as chunks appended to a document table.

Chunks never span micro-batches.  Each batch is numbered with the global range order of
``plans.ordering`` and written into its own ``epoch=<batch id>`` folder; a replayed batch finds
its folder committed and writes nothing, so documents are never added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.export import DEFAULT_CHUNK_SIZE, DOCUMENT_OPTIONS, row_chunks
from tablewright.sinks.versions import write_once
from tablewright.streaming.runner import start


def chunk_writer(path: str, order_col: str, size: int = DEFAULT_CHUNK_SIZE):
    """A ``foreachBatch`` function that appends the rows of a batch as chunks."""

    def write(batch: DataFrame, batch_id: int) -> None:
        chunks = row_chunks(batch, order_col, size)
        docs = chunks.select("chunk_id", "record_count", F.parse_json("payload").alias("raw_data"))
        write_once(docs, f"{path}/epoch={batch_id}", DOCUMENT_OPTIONS)

    return write


def start_json_export(stream: DataFrame, path: str, checkpoint: str, order_col: str,
                      size: int = DEFAULT_CHUNK_SIZE, available_now: bool = True):
    """Start the export of ``stream`` into the document table at ``path``."""
    return start(stream, checkpoint, batch_writer=chunk_writer(path, order_col, size),
                 available_now=available_now)
