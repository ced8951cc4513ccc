"""Continuous audits.

``feed_changes``: a stream of events holding a before and an after image of a row; stateless
apart from dropping repeated deliveries, which are recognised by their event id.

``start_upsert_audit``: a stream of new row images only.  Each key's last applied image is kept in a
table that every micro-batch reads and replaces.  A batch's rows are compared in one global order cut
into ranges, so an id with a great many new rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.names import col
from tablewright.operators.audit import change_entries, image_changes
from tablewright.plans.ordering import beside, ranged, running_max
from tablewright.session import ensure_checkpoint_dir
from tablewright.sinks.versions import committed, latest_version, write_once
from tablewright.streaming.runner import start


def feed_changes(
    feed: DataFrame,
    old: str,
    new: str,
    keys: Sequence[str],
    columns: Sequence[str],
    event_id: str,
    event_time: str,
    delay: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Field changes of a before/after feed; an event delivered again logs once.

    No event is lost, however late it arrives, so every event id stays in the stream's state.
    ``delay`` bounds that state where events are known to arrive in time: events and copies
    later than it are dropped.
    """
    if delay is None:
        unique = feed.dropDuplicates([event_id])
    else:
        timed = feed.withColumn("_event_time", F.col(event_time).cast("timestamp"))
        unique = timed.withWatermark("_event_time", delay).dropDuplicatesWithinWatermark([event_id])
    return image_changes(
        unique, old, new, keys, columns, carry=[event_id], modified_at=F.col(event_time), null_safe=null_safe
    )


def _applied(rows: DataFrame, last: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows that are newer than all rows of their key that arrived before, as ranged data.

    ``last``, the images applied so far, arrived before all ``rows``.
    """
    both = rows.withColumn("_new", F.lit(True))
    if last is not None:
        touched = last.join(rows.select(*[col(k) for k in keys]).distinct(), keys, "left_semi")
        both = both.unionByName(touched.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    local = running_max(ranged(both, [*[col(k) for k in keys], "_new", "_arrival"]), keys, "_order", "_seen")
    return local.where(F.col("_seen").isNull() | (F.col("_order") > F.col("_seen"))).drop("_seen")


def start_upsert_audit(
    stream: DataFrame,
    tables: str,
    checkpoint: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    arrival_by: Sequence[str],
    columns: Sequence[str],
    carry: Sequence[str] = (),
    modified_at: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Audits a stream of full row images into the log below ``tables``; see ``read_upsert_log``.

    Rows of a key are taken in ``arrival_by`` order.  A row is applied when its ``order_by`` is greater
    than that of every row before it, otherwise it is dropped (late or repeated).  A key's first applied
    row logs nothing; each later one logs the fields that changed between two values, nulls aside.  So
    the result does not depend on the borders of micro-batches as long as batches arrive in that order.

    Each micro-batch writes its log entries, then the images applied last, both once: a batch that is
    repeated after a stop finds what it had completed.
    """
    keys, columns, carry = list(keys), list(columns), list(carry)
    types = {f.name: f.dataType for f in stream.schema.fields}
    stamp = col(modified_at or order_by[0]).cast("timestamp_ntz").alias("_stamp")
    kept = [*keys, *columns, *carry, "_stamp", "_order"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"batch={batch_id:012d}"
        if committed(spark, f"{tables}/images/{part}"):
            return
        ensure_checkpoint_dir(spark)
        before = latest_version(spark, f"{tables}/images", "batch=")
        last = spark.read.parquet(before) if before else None
        pair = lambda names: F.struct(*[col(n) for n in names])
        rows = batch.select(*[col(c) for c in dict.fromkeys([*keys, *columns, *carry])], stamp, pair(order_by).alias("_order"), pair(arrival_by).alias("_arrival"))
        applied = _applied(rows, last, keys)
        compared = beside(applied, [*keys, *columns], "_before_", -1).where("_new AND _before_exists")
        for k in keys:
            compared = compared.where(col(k).eqNullSafe(col(f"_before_{k}")))
        pairs = [(c, col(f"_before_{c}"), col(c), types[c]) for c in columns]
        changes = compared.select(*[col(c) for c in [*keys, *carry]], F.col("_stamp").alias("modified_at"), F.inline(change_entries(pairs)))
        write_once(changes, f"{tables}/log/{part}")
        # Applied rows of a key have growing orders, so its newest is the last one.
        newest = applied.groupBy(*[col(k) for k in keys]).agg(F.max_by(F.struct(*[col(c) for c in kept]), "_order").alias("_image")).select("_image.*")
        if last is not None:
            newest = newest.unionByName(last.join(newest.select(*[col(k) for k in keys]), keys, "left_anti"))
        write_once(newest, f"{tables}/images/{part}")

    return start(stream, checkpoint, batch_writer=write, available_now=available_now)


def read_upsert_log(spark: SparkSession, tables: str) -> DataFrame:
    """The log of ``start_upsert_audit``: keys, carried columns, ``modified_at, field, old_value, new_value``."""
    return spark.read.parquet(f"{tables}/log").drop("batch")
