"""How columns relate: which determine which others, which could refer to which, and spellings of one text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.names import col
from tablewright.functions.values import value_text
from tablewright.operators import tuples
from tablewright.operators.tuples import numbers
from tablewright.plans.partitioning import spread
from tablewright.session import ensure_checkpoint_dir

VALUE_COUNTS = "`from` int, `to` int, value long, n long, most long"


def column_dependencies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """How far each column determines each other one: ``determinant, dependent, row_count, violating_rows``.

    Rows with a null in either column are skipped.  ``violating_rows`` is the smallest number of
    rows to remove so that no determinant value has two dependent values: for each determinant
    value, all rows but those with its most frequent dependent value.

    No row is expanded into its pairs of columns.  For columns with few values, tasks count equal
    pairs of values before they move.  For each column with many, rows are dealt out by its value, so
    that a task sees all rows of a value; values that very many rows share are counted like few ones.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    columns = list(types) if columns is None else list(columns)
    pairs = list(combinations(range(len(columns)), 2))
    exact = lambda c: col(c) if types[c] in tuples.PLAIN else value_text(col(c), types[c]).cast("string")
    table = spread(df.select(*[exact(c).alias(f"c{i}") for i, c in enumerate(columns)]))
    parts = _value_counts(table) if pairs else []
    # A row without a value stands for all values of a task.
    counts = reduce(DataFrame.unionAll, parts, df.sparkSession.createDataFrame([], VALUE_COUNTS))
    single = counts.where("value is not null").groupBy("from", "to", "value").agg(F.sum("n").alias("n"), F.max("most").alias("most"))
    found = (
        single.unionAll(counts.where("value is null").select("from", "to", "value", "n", "most"))
        .groupBy("from", "to")
        .agg(F.sum("n").alias("row_count"), F.sum(F.col("n") - F.col("most")).alias("violating_rows"))
    )
    # One row for each ordered pair of columns.
    ways = [(a, b, columns[a], columns[b]) for p in pairs for a, b in (p, p[::-1])]
    named = df.sparkSession.createDataFrame(ways, "from int, to int, determinant string, dependent string")
    return named.join(found, ["from", "to"], "left").select(
        "determinant", "dependent", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "violating_rows")]
    )


def _value_counts(table: DataFrame) -> list[DataFrame]:
    """Rows of ``VALUE_COUNTS`` for all pairs of the columns ``c0``, ``c1`` and so on.

    ``n`` rows have the value in the column ``from`` and some value in ``to``; ``most`` of them share one.
    """
    ensure_checkpoint_dir(table.sparkSession)
    place = {c: i for i, c in enumerate(table.columns)}
    about = table.agg(F.count(F.lit(1)).alias("rows"), *[F.approx_count_distinct(c).alias(c) for c in place]).first()
    wide = [c for c in place if about[c] >= tuples.ANCHOR_VALUES]
    values = tuples.value_sets(table, [c for c in place if c not in wide])
    parts = [_both_ways(table, list(combinations(values, 2)), values, place)] if len(values) > 1 else []
    tasks = max(1, -(-about["rows"] // tuples.PART_ROWS), table.sparkSession.sparkContext.defaultParallelism)
    for one in wide:
        held = table.where(F.col(one).isNotNull())
        common = held.groupBy(one).count().where(F.col("count") > tuples.COMMON_ROWS).select(one).checkpoint()
        if not common.isEmpty():
            hot = held.join(F.broadcast(common), one, "left_semi")
            held = held.join(F.broadcast(common), one, "left_anti")
            if values:
                parts.append(_both_ways(hot, [(one, c) for c in values], values | tuples.value_sets(common, [one]), place))
            for other in wide:
                if other != one:
                    n = hot.where(F.col(other).isNotNull()).groupBy(one, other).count().groupBy(one).agg(F.sum("count").alias("n"), F.max("count").alias("most"))
                    parts.append(n.select(F.lit(place[one]), F.lit(place[other]), F.lit(None).cast("long"), "n", "most"))
        parts.append(held.select(*place).repartition(tasks, one).mapInArrow(_dealt_counts(one, values, place), VALUE_COUNTS))
    return parts


def _both_ways(table: DataFrame, pairs: Sequence[tuple[str, str]], values: Mapping[str, pa.Array], place: Mapping[str, int]) -> DataFrame:
    """Value counts of pairs of columns whose values are numbered, from the first to the second and back."""
    listed = [(i, place[a], place[b], len(values[b])) for i, (a, b) in enumerate(pairs)]
    sides = F.broadcast(table.sparkSession.createDataFrame(listed, "i int, a int, b int, size long"))
    way = lambda start, end, value: F.struct(F.col(start).alias("from"), F.col(end).alias("to"), F.expr(value).alias("value"))
    counted = tuples.equal_tuples(table, pairs, values).join(sides, "i")
    ways = counted.select(F.explode(F.array(way("a", "b", "code div size"), way("b", "a", "code % size"))).alias("way"), "n")
    return ways.groupBy("way").agg(F.sum("n").alias("n"), F.max("n").alias("most")).select("way.*", "n", "most")


def _dealt_counts(one: str, values: Mapping[str, pa.Array], place: Mapping[str, int]):
    """Value counts between ``one`` and all other columns, for tasks that have all rows of its values."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        local = lambda c: numbers(table.column(c), pc.unique(table.column(c)).drop_null())
        own = local(one)
        for other in place:
            if other == one:
                continue
            code = numbers(table.column(other), values[other]) if other in values else local(other)
            size = int(code.max()) + 1
            if not size:
                continue
            found, n = np.unique((own * size + code)[code >= 0], return_counts=True)
            first = np.flatnonzero(np.diff(found // size, prepend=-1))
            yield _counts(place[one], place[other], [None], [n.sum()], [np.maximum.reduceat(n, first).sum()])
            if other in values:
                total, most = np.zeros(size, np.int64), np.zeros(size, np.int64)
                np.add.at(total, found % size, n)
                np.maximum.at(most, found % size, n)
                there = np.flatnonzero(total)
                yield _counts(place[other], place[one], there, total[there], most[there])

    return count


def _counts(start: int, end: int, value, n, most) -> pa.RecordBatch:
    side = lambda i: pa.array(np.full(len(n), i, np.int32))
    long = lambda v: pa.array(v, pa.int64())
    return pa.RecordBatch.from_arrays([side(start), side(end), long(value), long(n), long(most)], names=["from", "to", "value", "n", "most"])


def foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Which columns could refer to which: one row for each ordered pair of columns of the same type.

    Columns: ``from_column`` and ``to_column`` (``table.column``), ``distinct_count`` (different
    values of the first), ``missing_count`` (those that the second lacks), ``missing_rows`` (rows that
    hold them) and ``to_is_key`` (the second has rows, no null and no value twice).  Nulls are no values.

    All columns are counted in one pass by type and value.  Each value then has one row for every
    column that holds it, gathered in one array whose length is at most the number of columns.
    """
    names = [(t, f.name, f.dataType) for t, df in tables.items() for f in df.schema.fields]
    number = {(t, c): i for i, (t, c, _) in enumerate(names)}
    cells = []
    for table, df in tables.items():
        values = [F.struct(F.lit(number[table, f.name]).alias("c"), value_text(col(f.name), f.dataType).alias("v")) for f in df.schema.fields]
        cells.append(spread(df).select(F.inline(F.array(*values))))
    counted = reduce(DataFrame.unionAll, cells).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    kinds = [k.simpleString() for *_, k in names]
    kind = F.element_at(F.array(*[F.lit(k) for k in kinds]), F.col("c") + 1)
    totals = counted.groupBy("c").agg(
        F.count("v").alias("distinct_count"), (F.max("n") == 1).alias("once"), F.bool_or(F.col("v").isNull()).alias("has_null")
    )
    shared = (
        counted.where("v IS NOT NULL")
        .groupBy(kind.alias("kind"), "v")
        .agg(F.collect_list(F.struct("c", "n")).alias("held"))
        .select(F.explode("held").alias("one"), F.transform("held", lambda h: h["c"]).alias("others"))
        .select("one.*", F.explode("others").alias("other"))
        .groupBy("c", "other")
        .agg(F.count(F.lit(1)).alias("found_count"), F.sum("n").alias("found_rows"))
    )
    # From here on there is one row for each column or pair of columns.
    pairs = [(a, b, ".".join(names[a][:2]), ".".join(names[b][:2])) for a in range(len(names)) for b in range(len(names)) if a != b and kinds[a] == kinds[b]]
    listed = tables[names[0][0]].sparkSession.createDataFrame(pairs, "c int, other int, from_column string, to_column string")
    own = shared.where("c = other").select("c", F.col("found_rows").alias("all_rows"))
    keys = totals.select(F.col("c").alias("other"), (F.col("once") & ~F.col("has_null")).alias("to_is_key"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (
        listed.join(totals.select("c", "distinct_count"), "c", "left")
        .join(own, "c", "left")
        .join(keys, "other", "left")
        .join(shared, ["c", "other"], "left")
        .select(
            "from_column",
            "to_column",
            zero("distinct_count").alias("distinct_count"),
            (zero("distinct_count") - zero("found_count")).alias("missing_count"),
            (zero("all_rows") - zero("found_rows")).alias("missing_rows"),
            F.coalesce("to_is_key", F.lit(False)).alias("to_is_key"),
        )
    )


def spelling_variants(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Values that differ only in letter case or outer spaces: ``column_name, value, row_count, proposed_value``.

    All spellings of such a text are listed; the proposal is the one with the most rows, on a tie
    the first by code point.  Nulls are skipped; text columns are all string columns by default.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns])
    counted = df.select(F.inline(cells)).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    texts = counted.withColumn("text", F.lower(F.trim("value")))
    commonest = F.min_by("value", F.struct(-F.col("row_count"), F.col("value")))
    proposals = texts.groupBy("column_name", "text").agg(commonest.alias("proposed_value"), F.count(F.lit(1)).alias("spellings")).where("spellings > 1")
    return texts.join(proposals, ["column_name", "text"]).select("column_name", "value", "row_count", "proposed_value")
