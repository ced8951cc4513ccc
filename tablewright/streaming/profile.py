"""A running exact column profile of a stream.

Two streaming aggregations read the same source: one keeps the distinct values of every column
as deduplication state and counts them per column; the other counts rows per column.  Both emit
their small complete results (one row per column) into one folder per micro-batch, and
``read_profile`` joins the latest committed results on the column.  The distinct state is exactly the set
of values an exact profile has to remember.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.names import col
from tablewright.sinks.versions import read_latest, write_once
from tablewright.streaming.runner import start


def exact_text(c, dtype: T.DataType):
    """Text equal exactly when the values are equal (timestamps keep every digit)."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType, T.VariantType)):
        return F.to_json(c)
    return c.cast("string")


def _cells(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in stream.schema.fields}
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"), exact_text(col(n), types[n]).alias("value"))
            for i, n in enumerate(columns)
        ]
    )
    return stream.select(F.inline(cells))


def _batch_result(path: str):
    """Each micro-batch's complete result into its own folder; a replay finds it committed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{path}/batch={batch_id:012d}")

    return write


def start_profile(stream: DataFrame, tables: str, checkpoints: str, columns: Sequence[str] | None = None,
                  available_now: bool = True):
    """Start the two profile queries; results go to ``<tables>/distinct`` and ``<tables>/total``."""
    columns = list(columns) if columns is not None else stream.columns
    distinct = (
        _cells(stream, columns)
        .where(F.col("value").isNotNull())
        .dropDuplicates(["position", "value"])
        .groupBy("position", "column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    total = _cells(stream, columns).groupBy("position").agg(F.count(F.lit(1)).alias("total_count"))
    return [
        start(distinct, f"{checkpoints}/distinct", output_mode="complete",
              batch_writer=_batch_result(f"{tables}/distinct"), available_now=available_now),
        start(total, f"{checkpoints}/total", output_mode="complete",
              batch_writer=_batch_result(f"{tables}/total"), available_now=available_now),
    ]


def read_profile(spark: SparkSession, tables: str, columns: Sequence[str]) -> DataFrame:
    """``column_name, distinct_count, total_count`` for every column, zeros before any data."""
    names = spark.createDataFrame([(i, n) for i, n in enumerate(columns)], "position int, column_name string")
    distinct = read_latest(spark, f"{tables}/distinct", "batch=").select("position", "distinct_count")
    total = read_latest(spark, f"{tables}/total", "batch=").select("position", "total_count")
    return (
        names.join(distinct, "position", "left")
        .join(total, "position", "left")
        .orderBy("position")
        .select(
            "column_name",
            F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
            F.coalesce("total_count", F.lit(0)).cast("long").alias("total_count"),
        )
    )
