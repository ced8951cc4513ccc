"""Properties checked on generated tables against plain Python."""

from __future__ import annotations

import json
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators import audit as A
from tablewright.operators import export as E
from tablewright.operators import profile as P

CELLS = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
ROWS = st.lists(st.tuples(CELLS, CELLS, st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "é"]))), max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(ROWS)
def test_subset_counts_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "x int, y int, s string")
    got = {r.combination_name: r.distinct_count for r in P.combination_counts(df, sets_per_scan=3).collect()}
    names = ["x", "y", "s"]
    for size in (1, 2, 3):
        for subset in combinations(range(3), size):
            tuples = {tuple(r[i] for i in subset) for r in rows if all(r[i] is not None for i in subset)}
            assert got[", ".join(names[i] for i in subset)] == len(tuples)


@SETTINGS
@given(ROWS)
def test_self_comparison_has_no_changes(spark, rows):
    keyed = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(keyed, "k int, x int, y int, s string")
    assert A.field_changes(df, df, ["k"], null_safe=True).count() == 0


@SETTINGS
@given(ROWS, st.integers(min_value=1, max_value=6), st.integers(min_value=1, max_value=5))
def test_chunks_give_back_the_input(spark, rows, size, partitions):
    df = spark.createDataFrame(rows, "x int, y int, s string").repartition(partitions)
    chunks = E.json_chunks(E.rows_to_json(df, keep=["x"]), "x", size, partitions=partitions).orderBy("chunk_id").collect()
    records = [r for c in chunks for r in json.loads(c.payload)]
    assert sorted(json.dumps(r, sort_keys=True) for r in records) == sorted(
        json.dumps({"s": s, "x": x, "y": y}, sort_keys=True) for x, y, s in rows
    )
    assert all(c.record_count == size for c in chunks[:-1])
    keys = [(r["x"] is not None, r["x"] or 0) for r in records]
    assert keys == sorted(keys)


def test_variant_columns_are_counted_as_json(spark):
    df = spark.createDataFrame([('{"a":1}',), ('{"a": 1}',), ('{"a":2}',), (None,)], "j string")
    df = df.select(F.parse_json("j").alias("v"))
    assert P.column_counts(df).first().distinct_count == 2


def test_select_rows_filters_orders_and_limits(spark):
    df = spark.createDataFrame([(3, "2023-12-13"), (1, "2023-12-13"), (2, "2023-12-14")], "k int, d string")
    got = E.select_rows(df, where=F.col("d") == "2023-12-13", order_by=["k"], limit=1).collect()
    assert [r.k for r in got] == [1]
    assert E.select_rows(df).count() == 3
