"""Distinct-value profiles of columns and of column combinations.

A profile row counts the different non-null values of a column exactly, next to the table's
row count.  For a combination of columns, a row with a null in any of them is skipped, which
is what ``count(DISTINCT a, b)`` does in Spark.

Every profile is one aggregate over one scan: Catalyst expands each row once per counted
column set, combines values map-side, and shuffles only the distinct values of each
partition.  A hot value therefore costs one row per partition, however many rows hold it.
Combinations are counted in batches of ``sets_per_scan`` subsets, one scan per batch, so the
expansion per row stays bounded however many subsets a table has.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.names import col, column_subsets, combination_label
from tablewright.operators.tuples import anchored_counts, anchors, numbered_counts
from tablewright.functions.values import countable
from tablewright.plans.partitioning import spread
from tablewright.sinks.versions import read_latest, write_version

PROFILE_SCHEMA = "column_name string, distinct_count bigint, total_count bigint"
COMBINATION_SCHEMA = "position int, size int, combination_name string, distinct_count bigint"

DEFAULT_MAX_COMBINATIONS = 4095


def _countable_columns(df: DataFrame, columns: Sequence[str] | None) -> dict[str, Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(types) if columns is None else list(columns)
    missing = [n for n in names if n not in types]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return {n: countable(col(n), types[n]) for n in names}


def column_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column, in table order: ``column_name, distinct_count, total_count``.

    An all-null column counts 0; an empty table still gives one row per column.
    """
    values = _countable_columns(df, columns)
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(values.values())]
    one_row = spread(df).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"_d{i}").alias("distinct_count"),
                F.col("_total").alias("total_count"),
            )
            for i, name in enumerate(values)
        ]
    )
    return one_row.select(F.inline(rows))


def column_counts_by(df: DataFrame, group_by: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """``column_counts`` for each group: the group columns, then the profile columns."""
    group_by = list(group_by)
    names = [n for n in (df.columns if columns is None else columns) if n not in group_by]
    values = _countable_columns(df, names)
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(values.values())]
    grouped = spread(df).groupBy(*[col(g) for g in group_by]).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"_d{i}").alias("distinct_count"),
                F.col("_total").alias("total_count"),
            )
            for i, name in enumerate(values)
        ]
    )
    return grouped.select(*[col(g) for g in group_by], F.inline(rows))


def rank_columns(profile: DataFrame) -> DataFrame:
    """The profile with ``rank``: most distinct values first, ties by name in code point order.

    The profile holds one row per column, so the ranking window runs over a handful of rows.
    """
    order = [F.col("distinct_count").desc(), F.col("column_name").asc()]
    ranked = profile.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "column_name", "distinct_count", "total_count").orderBy("rank")


# log2 of the number of HLL buckets: 2^14 buckets give a relative standard error near 0.8%.
HLL_LG_BUCKETS = 14


def _sketch_input(c: Column, dtype: T.DataType) -> Column:
    """A value the HLL sketch accepts: ints and longs as they are, others hashed.

    Strings are hashed too, because the sketch passes over empty ones.
    """
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return c
    return F.when(c.isNotNull(), F.xxhash64(c))


# Tasks' sketches are merged in so many groups first, then one column or subset at a time.
SKETCH_GROUPS = 1024


def _distinct_estimates(df: DataFrame, inputs: Sequence[Column]) -> DataFrame:
    """``place`` (from 0), ``distinct_estimate`` and ``total_count`` for each of ``inputs``.

    An empty sketch estimates exactly 0 and a sketch holding any value at least 1, so the
    estimate is 0 exactly when every value is null.  No task merges the sketches of all others:
    groups of tasks are merged first, and what is left meets once for each input.
    """
    places = range(len(inputs))
    # Sketch inputs are computed in a code-generated projection; the aggregate only reads them.
    group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("_group")
    values = spread(df).select(group, *[c.alias(f"_v{i}") for i, c in enumerate(inputs)])
    merged = values.groupBy("_group").agg(
        F.count(F.lit(1)).alias("_total"), *[F.hll_sketch_agg(f"_v{i}", HLL_LG_BUCKETS).alias(f"_s{i}") for i in places]
    )
    sketches = merged.select(
        "_total", F.inline(F.array(*[F.struct(F.lit(i).alias("place"), F.col(f"_s{i}").alias("sketch")) for i in places]))
    )
    return sketches.groupBy("place").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_estimate"), F.sum("_total").alias("total_count")
    )


def approx_column_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog sketches) and exact row totals.

    Each sketch is one binary buffer that merges map-side, so the only shuffle carries one
    small sketch per column and task.  An empty table gives a row of zeros per column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    values = {n: _sketch_input(c, types[n]) for n, c in _countable_columns(df, columns).items()}
    names = df.sparkSession.createDataFrame(list(enumerate(values)), "place int, column_name string")
    return names.join(_distinct_estimates(df, list(values.values())), "place", "left").select(
        "column_name",
        F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate"),
        F.coalesce("total_count", F.lit(0)).alias("total_count"),
    )


def _tuple_or_null(values: dict[str, Column], types: dict, subset: Sequence[str]) -> Column:
    """The subset's tuple as one sketchable value, or null when any of its values is null.

    A tuple of several columns is reduced to its 64-bit hash; among a billion tuples the
    chance of any collision is below one in thirty, far inside the sketch's own error.
    """
    cols = [values[n] for n in subset]
    if len(cols) == 1:
        return _sketch_input(cols[0], types[subset[0]])
    all_present = cols[0].isNotNull()
    for c in cols[1:]:
        all_present = all_present & c.isNotNull()
    return F.when(all_present, F.xxhash64(*cols))


def combination_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    max_size: int | None = None,
    max_combinations: int = DEFAULT_MAX_COMBINATIONS,
    sets_per_scan: int = 32,
) -> DataFrame:
    """One row per non-empty column subset: ``position, size, combination_name, distinct_count``.

    Subsets are listed by size, then by column position.  A subset's count is the number of
    different value tuples among rows where all of its columns are non-null.  More subsets than
    ``max_combinations`` is an error, never a silent cut.

    Single columns are counted first.  A column whose values are all different makes the
    tuples of every subset holding it all different too, so such a subset's count is its
    number of complete rows, a plain count.  Subsets with a column of many values are counted
    where its equal values meet (see ``tuples``), which moves each row once for such a column, not
    once for each subset.  The remaining subsets have few tuples, which tasks combine before
    they move.  Values of types that can't be numbered, and subsets with too many possible
    tuples, are counted by Spark in batches of ``sets_per_scan`` per scan.
    """
    values = _countable_columns(df, columns)
    subsets = list(column_subsets(values, max_size, max_combinations))
    spark = df.sparkSession
    if not subsets:
        return spark.createDataFrame([], COMBINATION_SCHEMA)
    names = list(values)
    table = spread(df.select(*[c.alias(f"_c{i}") for i, c in enumerate(values.values())]))
    place = {n: f"_c{i}" for i, n in enumerate(names)}
    cell = {n: F.col(c) for n, c in place.items()}

    def complete(subset):
        present = cell[subset[0]].isNotNull()
        for n in subset[1:]:
            present = present & cell[n].isNotNull()
        return F.count(F.when(present, F.lit(1)))

    everything = [s for _, _, s in subsets]
    singles = [s for s in everything if len(s) == 1]
    first = _distinct_branches(table, [(place[s[0]],) for s in singles], sets_per_scan)
    plain = F.array(*[F.struct(F.lit(-1 - j).alias("i"), F.col(f"_n{j}").alias("n")) for j in range(len(singles))])
    first.append(table.agg(*[complete(s).alias(f"_n{j}") for j, s in enumerate(singles)]).select(F.inline(plain)))
    found = {r["i"]: r["n"] for r in _union(first).collect()}
    counts = {s: found[j] for j, s in enumerate(singles)}
    present = {s: found[-1 - j] for j, s in enumerate(singles)}
    unique = {s[0] for s in singles if counts[s] == present[s]}
    multi = [s for s in everything if len(s) > 1]
    keyed = [s for s in multi if unique.intersection(s)]
    rest = [s for s in multi if not unique.intersection(s)]
    if keyed:
        row = table.agg(*[complete(s).alias(f"_n{j}") for j, s in enumerate(keyed)]).first()
        counts.update({s: row[f"_n{j}"] for j, s in enumerate(keyed)})
    found = _tuple_counts(table, [tuple(place[n] for n in s) for s in rest], {place[n]: counts[n,] for n in names}, sets_per_scan)
    counts.update(zip(rest, found))
    result = [(pos, size, combination_label(s), counts[s]) for pos, size, s in subsets]
    return spark.createDataFrame(result, COMBINATION_SCHEMA)


def _distinct_branches(table: DataFrame, subsets: Sequence[tuple[str, ...]], sets_per_scan: int) -> list[DataFrame]:
    """A branch per batch of distinct counts; rows of ``i`` (the place in ``subsets``) and ``n``."""
    branches = []
    for start in range(0, len(subsets), sets_per_scan):
        batch = subsets[start : start + sets_per_scan]
        aggs = [F.count_distinct(*s).alias(f"_d{j}") for j, s in enumerate(batch)]
        entries = F.array(*[F.struct(F.lit(start + j).alias("i"), F.col(f"_d{j}").alias("n")) for j in range(len(batch))])
        branches.append(table.agg(*aggs).select(F.inline(entries)))
    return branches


def _tuple_counts(table: DataFrame, subsets: list[tuple[str, ...]], distinct: dict[str, int], sets_per_scan: int = 32) -> list[int]:
    """The number of different tuples of each subset; ``distinct`` has that of each column of ``table``."""
    chosen = anchors(table, distinct)
    wide = [s for s in subsets if set(chosen).intersection(s)]
    counts = anchored_counts(table, wide, chosen) if wide else {}
    counts |= numbered_counts(table, [s for s in subsets if s not in counts], distinct)
    narrow = [s for s in subsets if s not in counts]
    if narrow:
        counts |= {narrow[r["i"]]: r["n"] for r in _union(_distinct_branches(table, narrow, sets_per_scan)).collect()}
    return [counts[s] for s in subsets]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_combination_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    max_size: int | None = 3,
    max_combinations: int = DEFAULT_MAX_COMBINATIONS,
) -> DataFrame:
    """Estimated distinct tuples per column subset, skipping rows with a null in the subset.

    Each subset is one HyperLogLog sketch over its tuples, so all subsets are estimated in a
    single aggregate over one scan, with no expansion of rows.
    """
    values = _countable_columns(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    subsets = list(column_subsets(values, max_size, max_combinations))
    estimates = _distinct_estimates(df, [_tuple_or_null(values, types, s) for _, _, s in subsets])
    listed = df.sparkSession.createDataFrame(
        [(i, position, size, combination_label(s)) for i, (position, size, s) in enumerate(subsets)],
        "place int, position int, size int, combination_name string",
    )
    return listed.join(estimates, "place", "left").select(
        "position", "size", "combination_name", F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate")
    )


def min_distinct_combination(counts: DataFrame) -> DataFrame:
    """The subset with the fewest distinct tuples; on a tie the earliest position wins.

    ``counts`` is the output of ``combination_counts``; all its subsets are compared, since
    with nulls a larger subset can count fewer tuples than its parts.
    """
    best = F.min_by(
        F.struct("combination_name", "position", "distinct_count"),
        F.struct("distinct_count", "position"),
    )
    return counts.agg(best.alias("b")).where(F.col("b").isNotNull()).select("b.*")


def candidate_keys(df: DataFrame, columns: Sequence[str] | None = None, max_size: int = 3) -> DataFrame:
    """Minimal column subsets of at most ``max_size`` columns that identify every row.

    A subset is a key when its distinct tuple count (rows with a null in it skipped) equals the
    row count.  A repeated row rules out every subset, so rows are compared whole first.  Then
    subsets are examined one size at a time; columns holding a null, and supersets of keys already
    found, are never counted.
    """
    values = _countable_columns(df, columns)
    names = list(values)
    spark = df.sparkSession
    table = spread(df.select(*[c.alias(f"_c{i}") for i, c in enumerate(values.values())]))
    level1 = table.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(c).alias(f"_n{i}") for i, c in enumerate(table.columns)],
        *[F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(table.columns)],
    ).first()
    total = level1["_total"]
    keys: list[tuple[str, ...]] = []
    if total > 0:
        usable = [n for i, n in enumerate(names) if level1[f"_n{i}"] == total]
        keys = [(n,) for i, n in enumerate(names) if n in usable and level1[f"_d{i}"] == total]
        place = {n: f"_c{i}" for i, n in enumerate(names)}
        distinct = {place[n]: level1[f"_d{names.index(n)}"] for n in usable}
        if not keys and not table.groupBy(*table.columns).count().where("count > 1").isEmpty():
            usable = []
        for size in range(2, max_size + 1):
            pending = [s for s in combinations(usable, size) if not any(set(k) <= set(s) for k in keys)]
            if pending:
                found = _tuple_counts(table.select(*distinct), [tuple(place[n] for n in s) for s in pending], distinct)
                keys += [s for s, n in zip(pending, found) if n == total]
    order = {n: i for i, n in enumerate(names)}
    keys.sort(key=lambda s: (len(s), [order[n] for n in s]))
    return spark.createDataFrame(
        [(combination_label(k), len(k)) for k in keys], "combination_name string, size int"
    )


def save_profile(result: DataFrame, table: str) -> DataFrame:
    """Store a profile as the newest version of ``table``; returns the stored rows.

    Readers of the table (``read_profile``) see only the newest version, so each run replaces
    the previous result entirely; nothing is deleted.
    """
    return result.sparkSession.read.parquet(write_version(result, table))


def read_profile(spark, table: str) -> DataFrame:
    """The current stored profile of ``table``: its newest committed version."""
    return read_latest(spark, table)
