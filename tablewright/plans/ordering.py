"""Global row order without a single-task sort.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task, and a window
partitioned by a key puts a hot key's rows into one task.  Both fail at scale.  Here rows are
instead range-partitioned on the full order, sorted inside each range, and numbered locally;
a count per range (one row per range, gathered on the driver) turns local positions into
global ones.  A unique tie-breaker is appended to the order, so even a key, or a group of
identical rows, that holds a third of the table is spread over many ranges.

The ranged data is checkpointed into the cluster's shared checkpoint folder: range bounds come
from a sample, and fixing them once makes the counts and the numbers agree even when a task
is retried on another executor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.plans.partitioning import spread
from tablewright.session import ensure_checkpoint_dir

_PART = "_range_part"
_IDX = "_range_idx"
_TIE = "_range_tie"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Target bytes per range.
RANGE_BYTES = 128 * 1024 * 1024
# Most starts of groups that are sent to every executor.
BROADCAST_STARTS = 100_000


def _range_count(df: DataFrame, partitions: int | None) -> int:
    """Ranges for ``df``: the shuffle partition setting, or more when the data is large.

    The size comes from Catalyst's estimate of the plan, so each range holds about
    ``RANGE_BYTES`` however large the input grows.
    """
    if partitions:
        return partitions
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return base
    return max(base, -(-size // RANGE_BYTES))


def ranged(df: DataFrame, order: Sequence, partitions: int | None = None, computed: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, with their range and local position.

    Adds ``_range_part`` (the range, increasing with the order) and ``_range_idx`` (0-based
    position inside the range).  The result is checkpointed.

    ``computed`` adds columns that follow from others and may stand in ``order`` by name, such as a
    row's text.  They are neither shuffled nor checkpointed but computed again where they are needed.
    """
    computed = dict(computed or {})
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tie = F.col(_TIE).asc()
    by_value = [computed.get(c, F.col(c)) if isinstance(c, str) else c for c in order]
    with_tie = spread(df).withColumn(_TIE, F.monotonically_increasing_id())
    by_range = with_tie.repartitionByRange(_range_count(df, partitions), *[c.asc_nulls_first() for c in by_value], tie)
    in_order = by_range.withColumns(computed).sortWithinPartitions(*[_as_column(c).asc_nulls_first() for c in order], tie)
    local = in_order.drop(*computed).select(
        "*",
        F.spark_partition_id().alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_IDX),
    )
    return local.checkpoint(eager=True).withColumns(computed)


def _range_sizes(local: DataFrame) -> list[tuple[int, int]]:
    """(range, rows) for every non-empty range, in order; one row per range."""
    rows = local.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()
    return sorted((r[_PART], r["n"]) for r in rows)


def number_rows(
    df: DataFrame, order: Sequence, partitions: int | None = None, name: str = "row_num", computed: Mapping[str, Column] | None = None
) -> DataFrame:
    """Adds ``name``: 1 to N in the order of ``order`` (ascending, nulls first).

    Rows equal in every order column take consecutive numbers in an arbitrary order.  For
    ``computed`` see ``ranged``.
    """
    return _numbered(df, order, partitions, name, computed).drop(_PART)


def _numbered(df: DataFrame, order: Sequence, partitions: int | None, name: str, computed: Mapping[str, Column] | None) -> DataFrame:
    """``number_rows`` with each row's range."""
    local = ranged(df, order, partitions, computed)
    spark = df.sparkSession
    offsets, start = [], 0
    for part, n in _range_sizes(local):
        offsets.append((part, start))
        start += n
    # One row per range: its size is bounded by the range count, not by the data.
    starts = spark.createDataFrame(offsets or [(0, 0)], f"{_PART} int, _range_start long")
    numbered = local.join(F.broadcast(starts), _PART).withColumn(
        name, F.col("_range_start") + F.col(_IDX) + F.lit(1)
    )
    return numbered.drop(_IDX, _TIE, "_range_start")


def number_within(
    df: DataFrame,
    group: str,
    order: Sequence,
    partitions: int | None = None,
    name: str = "row_num",
    computed: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Adds ``name``: 1 to n in the order of ``order`` within each value of ``group``.

    All groups are numbered in one global order, from which each group's start is taken off; so a
    group that holds most of the table is still sorted by many tasks.  The starts are joined by range
    and group, or broadcast if they are few, so no task reads a whole group either.
    """
    numbered = _numbered(df, [group, *order], partitions, name, computed)
    parts = numbered.groupBy(F.col(_PART).alias("_in"), F.col(group).alias("_group")).agg(F.min(name).alias("_first")).checkpoint()
    firsts = parts.groupBy(F.col("_group").alias("_of")).agg(F.min("_first").alias("_start"))
    starts = parts.join(firsts, F.col("_group").eqNullSafe(F.col("_of"))).select("_in", "_group", "_start")
    if parts.count() <= BROADCAST_STARTS:
        starts = F.broadcast(starts)
    joined = numbered.join(starts, (F.col(_PART) == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn(name, F.col(name) - F.col("_start") + 1).drop(_PART, "_in", "_group", "_start")


def beside(local: DataFrame, carry: Sequence[str], prefix: str, step: int) -> DataFrame:
    """Each row of ranged data with the ``carry`` columns of the row before it (-1) or after it (1).

    ``local`` comes from ``ranged``; rows may have been filtered out since.  The last row of the
    order gets nulls and ``<prefix>exists`` false.  Inside a range the neighbour comes from a
    window over that range alone; across a border it comes from a table of one row per range.
    """
    w = Window.partitionBy(_PART).orderBy(_IDX)
    neighbour = F.lag if step < 0 else F.lead
    moved = local.select(
        "*",
        neighbour(F.lit(True)).over(w).alias("_inside"),
        *[neighbour(F.col(c)).over(w).alias("_near_" + c) for c in carry],
    )
    edge = F.max if step < 0 else F.min
    edges = sorted((r[_PART], r["edge"]) for r in local.groupBy(_PART).agg(edge(_IDX).alias("edge")).collect())
    pairs = zip(edges, edges[1:]) if step < 0 else zip(edges[1:], edges)
    # The row at the border of each range, keyed by the range on the other side; one row per range.
    links = local.sparkSession.createDataFrame(
        [(part, idx, other) for (part, idx), (other, _) in pairs] or [(-1, -1, -1)], "_from int, _edge long, _other int"
    )
    borders = local.join(F.broadcast(links), (F.col(_PART) == F.col("_from")) & (F.col(_IDX) == F.col("_edge"))).select(
        F.col("_other").alias(_PART), F.lit(True).alias("_border"), *[F.col(c).alias("_border_" + c) for c in carry]
    )
    return moved.join(F.broadcast(borders), _PART, "left").select(
        *[F.col(c) for c in local.columns],
        *[F.when(F.col("_inside"), F.col("_near_" + c)).otherwise(F.col("_border_" + c)).alias(prefix + c) for c in carry],
        (F.col("_inside").isNotNull() | F.col("_border").isNotNull()).alias(prefix + "exists"),
    )


def running_max(local: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the greatest ``value`` of the earlier rows with the same keys, null for the first.

    ``local`` comes from ``ranged`` with the keys first in its order.  Inside a range a window does it;
    where a key goes on from earlier ranges, their greatest value comes from a table of one row per range.
    """
    key = F.struct(*[F.col(k) for k in keys])
    w = Window.partitionBy(_PART, *keys).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, -1)
    tops = local.groupBy(_PART, key.alias("key")).agg(F.max(value).alias("top"), F.max(_IDX).alias("end"))
    lasts = tops.groupBy(_PART).agg(F.max_by(F.struct("key", "top"), "end").alias("last"))
    carried, so_far = [], None
    for row in sorted(lasts.collect(), key=lambda r: r[_PART]):
        key_now, top = row["last"]
        if so_far:
            carried.append((row[_PART], *so_far))
            if so_far[0] == key_now:
                top = max(top, so_far[1])
        so_far = key_now, top
    kinds = {f.name: f.dataType for f in tops.schema.fields}
    schema = T.StructType([T.StructField(_PART, T.IntegerType()), T.StructField("_key", kinds["key"]), T.StructField("_top", kinds["top"])])
    earlier = F.broadcast(local.sparkSession.createDataFrame(carried, schema))
    joined = local.withColumn("_inside", F.max(value).over(w)).join(earlier, _PART, "left")
    return joined.select(*local.columns, F.greatest("_inside", F.when(key.eqNullSafe(F.col("_key")), F.col("_top"))).alias(name))


def without_ranges(local: DataFrame) -> DataFrame:
    """Ranged data without the columns that ``ranged`` added."""
    return local.drop(_PART, _IDX, _TIE)


def with_previous(
    df: DataFrame,
    order: Sequence,
    carry: Sequence[str],
    prefix: str = "prev_",
    partitions: int | None = None,
) -> DataFrame:
    """Each row with the ``carry`` columns of the row just before it in the global order.

    The first row gets nulls and ``<prefix>exists`` false.
    """
    return without_ranges(beside(ranged(df, order, partitions), carry, prefix, -1))
