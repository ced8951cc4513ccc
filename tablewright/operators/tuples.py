"""Exact numbers of different tuples for many column subsets at once.

Rows are dealt out by the value of one column, an anchor.  Tuples that differ in the anchor are
different, so each task counts the tuples of all subsets with that anchor among its own rows, and
the counts add up.  A row therefore moves once for each anchor, however many subsets there are.

Only columns with many values are anchors.  Rows with a value that very many rows share are left
out of the deal; Spark counts their tuples, combining equal ones before they move.

Tuples of columns with few values are numbered.  Each task counts equal ones among its rows, and only
their numbers and counts move, so a row is never expanded into one row for each subset.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import ensure_checkpoint_dir

ANCHOR_VALUES = 10_000  # fewest different values of an anchor
PART_ROWS = 250_000  # rows that a task counts at a time, about
COMMON_ROWS = 250_000  # rows that share a value, from which on it is left out of the deal
COMBINED_ROWS = 1_000_000  # rows among which a task combines equal tuples at a time, about

# Types whose values are equal exactly when Arrow says so (floats have two zeros, texts may have collations).
PLAIN = (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.StringType(), T.DateType(), T.TimestampType(), T.TimestampNTZType(), T.BooleanType())


def anchors(df: DataFrame, distinct: Mapping[str, int]) -> list[str]:
    """The columns to deal rows out by, the one with most values first; none if a column can't be compared by Arrow."""
    if any(f.dataType not in PLAIN for f in df.schema.fields):
        return []
    return sorted((c for c, n in distinct.items() if n >= ANCHOR_VALUES), key=lambda c: -distinct[c])


def anchored_counts(df: DataFrame, subsets: Sequence[tuple[str, ...]], chosen: Sequence[str]) -> dict[tuple[str, ...], int]:
    """The number of different tuples of each subset, rows with a null in it left out.  Each holds one of ``chosen``."""
    ensure_checkpoint_dir(df.sparkSession)
    number = {s: i for i, s in enumerate(subsets)}
    rows = df.count()
    parts = []
    for at, anchor in enumerate(chosen):
        own = [s for s in subsets if next(c for c in chosen if c in s) == anchor]
        if not own:
            continue
        # Columns that were anchors before are in none of these subsets.
        needed = [anchor, *(c for c in df.columns if c not in chosen[: at + 1] and any(c in s for s in own))]
        needed += [c for c in chosen[at + 1 :] if c not in needed and any(c in s for s in own)]
        held = df.select(*needed).where(F.col(anchor).isNotNull())
        # There are at most rows / COMMON_ROWS such values.
        common = held.groupBy(anchor).count().where(F.col("count") > COMMON_ROWS).select(anchor).checkpoint()
        if not common.isEmpty():
            hot = held.join(F.broadcast(common), anchor, "left_semi")
            held = held.join(F.broadcast(common), anchor, "left_anti")
            for start in range(0, len(own), 32):
                batch = own[start : start + 32]
                one = hot.agg(*[F.count_distinct(*s).alias(f"n{number[s]}") for s in batch])
                parts.append(one.select(F.inline(F.array(*[F.struct(F.lit(number[s]).alias("i"), F.col(f"n{number[s]}").alias("n")) for s in batch]))))
        trees = {frozenset(s): number[s] for s in own}
        dealt = held.select(*needed).repartition(max(1, -(-rows // PART_ROWS), df.sparkSession.sparkContext.defaultParallelism), anchor)
        parts.append(dealt.mapInArrow(_counter(trees, needed), "i int, n long"))
    found = reduce(DataFrame.unionAll, parts).groupBy("i").agg(F.sum("n").alias("n")).collect() if parts else []
    counts = {r["i"]: r["n"] for r in found}
    return {s: counts.get(i, 0) for s, i in number.items()}


def value_sets(df: DataFrame, columns: Sequence[str]) -> dict[str, pa.Array]:
    """The different values of columns that have few, nulls left out; a value's place is its number."""
    if not columns:
        return {}
    found = df.agg(*[F.collect_set(c).alias(c) for c in columns]).toArrow()
    return {c: found.column(c).combine_chunks().flatten() for c in columns}


def numbers(column: pa.ChunkedArray, values: pa.Array) -> np.ndarray:
    """The number of each value of ``column``, -1 for those that ``values`` lacks."""
    return pc.index_in(column, value_set=values.cast(column.type)).fill_null(-1).to_numpy().astype(np.int64)


def equal_tuples(df: DataFrame, subsets: Sequence[tuple[str, ...]], values: Mapping[str, pa.Array]) -> DataFrame:
    """``i`` (the place in ``subsets``), ``code`` and ``n`` for every different tuple and its rows.

    The code has the numbers of the tuple's values as its digits, the last column's lowest.  Rows with a
    value that ``values`` lacks, such as null, are left out.
    """

    def counted(table: pa.Table) -> Iterator[pa.RecordBatch]:
        codes = {c: numbers(table.column(c), held) for c, held in values.items()}
        for i, subset in enumerate(subsets):
            there, code = np.ones(table.num_rows, bool), np.zeros(table.num_rows, np.int64)
            for c in subset:
                there &= codes[c] >= 0
                code = code * len(values[c]) + codes[c]
            found, n = np.unique(code[there], return_counts=True)
            yield pa.RecordBatch.from_pydict({"i": pa.array(np.full(len(found), i, np.int32)), "code": found, "n": n})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= COMBINED_ROWS:
                yield from counted(pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            yield from counted(pa.Table.from_batches(held))

    return df.select(*values).mapInArrow(count, "i int, code long, n long").groupBy("i", "code").agg(F.sum("n").alias("n"))


def numbered_counts(df: DataFrame, subsets: Sequence[tuple[str, ...]], distinct: Mapping[str, int]) -> dict[tuple[str, ...], int]:
    """The number of different tuples of those subsets whose columns have few values and fit one number."""
    if any(f.dataType not in PLAIN for f in df.schema.fields):
        return {}
    fits = [s for s in subsets if all(distinct[c] < ANCHOR_VALUES for c in s) and math.prod(distinct[c] for c in s) < 2**62]
    if not fits:
        return {}
    values = value_sets(df, sorted({c for s in fits for c in s}))
    found = {r["i"]: r["count"] for r in equal_tuples(df, fits, values).groupBy("i").count().collect()}
    return {s: found.get(i, 0) for i, s in enumerate(fits)}


def _counter(wanted: Mapping[frozenset, int], names: Sequence[str]):
    """Counts the tuples of the subsets ``wanted``, each with the first of ``names``, among a task's rows."""
    starts = {frozenset(n for n in names[: k + 1] if n in s) for s in wanted for k in range(len(names))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table, codes = pa.Table.from_batches(held), []
        for name in names:
            coded = table.column(name).combine_chunks().dictionary_encode()
            coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
            codes.append((coded.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64), len(coded.dictionary)))
        found = {}

        def extend(subset: frozenset, last: int, rows: np.ndarray, groups: np.ndarray | None, n: int) -> None:
            """``groups`` numbers the tuples of ``rows``; it is None once they are all different."""
            if subset in wanted:
                found[wanted[subset]] = n
            for k in range(last + 1, len(names)):
                longer = subset | {names[k]}
                if longer not in starts:
                    continue
                code, size = codes[k]
                present = code[rows] >= 0
                kept = rows[present]
                if groups is None:
                    extend(longer, k, kept, None, len(kept))
                    continue
                tuples, place = np.unique(groups[present] * size + code[kept], return_inverse=True)
                extend(longer, k, kept, None if len(tuples) == len(kept) else place, len(tuples))

        extend(frozenset(names[:1]), 0, np.arange(table.num_rows), codes[0][0], codes[0][1])
        yield pa.RecordBatch.from_pydict({"i": pa.array(list(found), pa.int32()), "n": pa.array(list(found.values()), pa.int64())})

    return count
