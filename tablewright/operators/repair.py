"""Mending what went wrong earlier: undoing a faulty period, and repairing an audit log.

Both work from the full history of row versions and leave it as it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.plans.ordering import ranged, running_max, with_previous, without_ranges

LOG_ENTRY = ["version_id", "field", "old_value", "new_value"]


def undo_period(versions: DataFrame, keys: Sequence[str], changed_at: str, version: str, columns: Sequence[str], start: str, end: str) -> DataFrame:
    """Each key's row without the changes made from ``start`` up to but excluding ``end``.

    Columns: the keys, and the structs ``newest`` (the row as it is) and ``corrected``.  Every field
    is judged alone: if its last change lies in the period, it gets back the value from before its
    first change there, else it stays.  So what was changed again later is kept.  Null is a value like
    others, and versions delivered twice change nothing.

    A key with most of the versions is compared by many tasks and reduced before the shuffle.
    """
    keys, columns = list(keys), list(columns)
    needed = [col(c) for c in dict.fromkeys([*keys, changed_at, version, *columns])]
    steps = with_previous(versions.select(*needed), [*keys, changed_at, version], [*keys, *columns], "_before_")
    follows = reduce(Column.__and__, [col(k).eqNullSafe(col(f"_before_{k}")) for k in keys], F.col("_before_exists"))
    within = (col(changed_at) >= F.lit(start).cast("timestamp_ntz")) & (col(changed_at) < F.lit(end).cast("timestamp_ntz"))
    order = F.struct(col(changed_at), col(version))
    found = [F.max_by(F.struct(*[col(c) for c in columns]), order).alias("newest")]
    for i, c in enumerate(columns):
        changes = follows & ~col(c).eqNullSafe(col(f"_before_{c}"))
        found.append(F.max_by(within, F.when(changes, order)).alias(f"_faulty_{i}"))
        found.append(F.min_by(col(f"_before_{c}"), F.when(changes & within, order)).alias(f"_old_{i}"))
    rows = steps.groupBy(*[col(k) for k in keys]).agg(*found)
    fields = [F.when(F.col(f"_faulty_{i}"), F.col(f"_old_{i}")).otherwise(F.col("newest").getField(c)).alias(c) for i, c in enumerate(columns)]
    return rows.select(*[col(k) for k in keys], "newest", F.struct(*fields).alias("corrected"))


def taken_on_arrival(versions: DataFrame, keys: Sequence[str], arrived_at: str, changed_at: str, version: str) -> DataFrame:
    """The versions that a stream takes which reads them as they arrive and passes over late ones.

    A version is late unless it is newer, by ``changed_at`` and ``version``, than all versions of its key
    that arrived before it.
    """
    local = ranged(versions.withColumn("_age", F.struct(col(changed_at), col(version))), [*keys, arrived_at, version])
    seen = running_max(local, keys, "_age", "_newest")
    return without_ranges(seen.where("_newest is null or _age > _newest")).drop("_age", "_newest")


def log_repairs(written: DataFrame, true: DataFrame) -> DataFrame:
    """Entries that only one of two audit logs holds: ``action`` is ``remove`` or ``add``, then their columns.

    Removing and adding them turns ``written`` into ``true``.  Neither log may repeat an entry.
    """
    both = written.withColumn("_side", F.lit(-1)).unionByName(true.withColumn("_side", F.lit(1)))
    sides = both.groupBy(*[col(c) for c in written.columns]).agg(F.sum("_side").alias("_side")).where("_side <> 0")
    return sides.select(F.when(F.col("_side") < 0, "remove").otherwise("add").alias("action"), *[col(c) for c in written.columns])


def repaired_log(written: DataFrame, repairs: DataFrame) -> DataFrame:
    """``written`` after its repairs."""
    kept = written.join(repairs.where("action = 'remove'").select(*LOG_ENTRY), LOG_ENTRY, "left_anti")
    return kept.select(*written.columns).unionByName(repairs.where("action = 'add'").drop("action"))
