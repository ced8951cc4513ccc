"""A watched folder of headed CSV files converted continuously into an all-string Parquet table.

The file source remembers which files it has committed in its checkpoint, and the Parquet
sink's commit log makes each micro-batch land exactly once, so a restart converts every file
exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.names import col


def stream_csv_strings(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    glob: str | None = None,
    prefix: str = "",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New headed CSV files of ``folder`` as ``file_name`` plus string columns ('' for empty).

    A file whose header names other columns, or in another order, stops the stream with an error.
    ``file_name`` is ``prefix`` plus the file's base name.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = (
        spark.readStream.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(folder)
    return stream.select(
        F.concat(F.lit(prefix), F.col("_metadata.file_name")).alias("file_name"),
        *[F.coalesce(col(c), F.lit("")).alias(c) for c in columns],
    )
