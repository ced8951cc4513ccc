"""Tables that follow the changes of another: merged snapshots, validity periods, moved keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.plans.ordering import beside, ranged, without_ranges


def apply_feed(snapshot: DataFrame, feed: DataFrame, old: str, new: str, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The snapshot after a feed of updates, as a copy kept by triggers would hold it.

    ``old`` and ``new`` are structs with the row's image before and after each event.  An event
    touches the keys of both images.  The last event that touches a key, by ``order_by``, decides
    its row: the new image if that has this key, else none, because the row moved away.  Keys
    with a null part don't count.  Keys that no event touches keep their row, so applying a
    feed twice changes nothing, and repeated or disordered deliveries don't matter.

    The last event of a key is a partial aggregate: a key with most of the events shuffles one row
    a task.
    """
    keys = list(keys)
    touched = F.array(*[F.struct(*[F.col(image).getField(k).alias(k) for k in keys]) for image in (old, new)])
    image = F.struct(*[F.col(new).getField(c).alias(c) for c in snapshot.columns])
    events = feed.select(F.struct(*[col(c) for c in order_by]).alias("_order"), image.alias("_image"), F.explode(F.array_distinct(touched)).alias("_key"))
    whole, stays = F.lit(True), F.lit(True)
    for k in keys:
        whole &= F.col("_key").getField(k).isNotNull()
        stays &= F.col("_image").getField(k).eqNullSafe(F.col("_key").getField(k))
    last = (
        events.where(whole)
        .withColumn("_row", F.when(stays, F.col("_image")))
        .groupBy("_key")
        .agg(F.max_by(F.struct("_row"), "_order").alias("_last"))
    )
    last = last.select(*[F.col("_key").getField(k).alias(k) for k in keys], "_last")
    merged = snapshot.select(*[col(k) for k in keys], F.struct(*[col(c) for c in snapshot.columns]).alias("_kept")).join(last, keys, "full_outer")
    row = F.when(F.col("_last").isNotNull(), F.col("_last._row")).otherwise(F.col("_kept"))
    return merged.select(row.alias("_row")).where(F.col("_row").isNotNull()).select("_row.*")


def validity_periods(versions: DataFrame, keys: Sequence[str], valid_from: str, version: str, columns: Sequence[str]) -> DataFrame:
    """One row for each stretch of versions without a change: keys, ``valid_from``, ``valid_to``, columns.

    Versions of a key are ordered by ``valid_from``; of those with the same time only the one with
    the greatest ``version`` counts.  Nulls equal each other.  A period ends where the key's
    next one starts; the last has no end.  So periods have neither gaps nor overlaps.

    All keys share one global order cut into ranges, so a key with a great many versions is spread
    over many tasks, and both looks, back to the version before and ahead to the next period, use it.
    """
    keys, columns = list(keys), list(columns)
    newest = F.max_by(F.struct(*[col(c) for c in columns]), col(version))
    at_once = versions.groupBy(*[col(k) for k in keys], col(valid_from).alias("valid_from")).agg(newest.alias("_image"))
    local = beside(ranged(at_once, [*[col(k) for k in keys], "valid_from"]), [*keys, "_image"], "_before_", -1)
    same_key = lambda prefix: reduce(Column.__and__, [col(k).eqNullSafe(col(prefix + k)) for k in keys])
    opens = ~(F.col("_before_exists") & same_key("_before_") & F.col("_image").eqNullSafe(F.col("_before__image")))
    starts = local.where(opens).drop("_before_exists", "_before__image", *[f"_before_{k}" for k in keys])
    ahead = without_ranges(beside(starts, [*keys, "valid_from"], "_next_", 1))
    return ahead.select(
        *[col(k) for k in keys],
        "valid_from",
        F.when(F.col("_next_exists") & same_key("_next_"), F.col("_next_valid_from")).alias("valid_to"),
        "_image.*",
    )


def unlogged_changes(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows that an update audit never logs: ``change``, ``old_<key>``, ``new_<key>`` and the columns.

    A row whose key stands in one snapshot only was ``deleted`` or ``inserted``.  If exactly one
    deleted and one inserted row have the same values, nulls equal, they are one row ``moved``
    to a new key.  So every key that is gone or new appears exactly once.

    Rows are matched by counting them for each set of values, never by pairing them, so values
    that a great many rows share cost no more than others.
    """
    columns = list(columns)
    image = F.struct(*[col(c) for c in columns]).alias("_image")
    gone = before.join(after.select(key), key, "left_anti").select(col(key).alias("_old"), F.lit(None).cast(before.schema[key].dataType).alias("_new"), image)
    new = after.join(before.select(key), key, "left_anti").select(F.lit(None).cast(after.schema[key].dataType).alias("_old"), col(key).alias("_new"), image)
    both = gone.unionByName(new)
    moves = (
        both.groupBy("_image")
        .agg(F.count("_old").alias("_gone"), F.count("_new").alias("_came"), F.max("_old").alias("_old"), F.max("_new").alias("_new"))
        .where("_gone = 1 AND _came = 1")
        .select(F.lit("moved").alias("change"), "_old", "_new", "_image")
    )
    rest = lambda rows, name, side: rows.join(moves.select(side), side, "left_anti").select(F.lit(name).alias("change"), "_old", "_new", "_image")
    found = moves.unionByName(rest(gone, "deleted", "_old")).unionByName(rest(new, "inserted", "_new"))
    return found.select("change", F.col("_old").alias(f"old_{key}"), F.col("_new").alias(f"new_{key}"), "_image.*")
