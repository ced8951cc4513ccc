"""Global numbering and previous rows without a single-task sort."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablewright.plans import ordering
from tablewright.plans.ordering import number_rows, with_previous


def test_number_rows_matches_sort_with_hot_key(spark):
    # Made-up keys: one value holds a third of the rows, plus nulls and exact repeats.
    rng = random.Random(7)
    rows = [(7, rng.randint(0, 50)) for _ in range(300)] + [(rng.randint(0, 100), rng.randint(0, 5)) for _ in range(600)]
    rows += [(None, 1), (None, None), (3, None)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = number_rows(df, ["k", "v"], partitions=7).orderBy("row_num").collect()
    assert [r.row_num for r in got] == list(range(1, len(rows) + 1))
    key = lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1] is not None, r[1] if r[1] is not None else 0)
    assert [(r.k, r.v) for r in got] == sorted(rows, key=key)


def test_number_rows_spreads_a_hot_key(spark):
    df = spark.range(4000).select(F.lit(1).alias("k"), F.col("id").alias("v"))
    numbered = number_rows(df, ["k"], partitions=8)
    sizes = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, ["k"]).count() == 0


def test_with_previous_crosses_ranges(spark):
    rows = [(i // 10, i) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = with_previous(df, ["g", "v"], ["g", "v"], partitions=9).collect()
    by_v = {r.v: r for r in got}
    assert not by_v[0].prev_exists and by_v[0].prev_v is None
    for v in range(1, 200):
        assert by_v[v].prev_exists and by_v[v].prev_v == v - 1 and by_v[v].prev_g == (v - 1) // 10


def test_spread_leaves_partitioned_input_alone(spark):
    from tablewright.plans.partitioning import spread

    many = spark.range(100).repartition(16)
    assert spread(many, 8) is many
    few = spark.range(100).coalesce(1)
    assert spread(few, 8).rdd.getNumPartitions() == 8


def test_history_plan_has_no_single_partition(spark):
    from tablewright.operators.audit import history_changes

    rows = [(v, v % 3, v) for v in range(60)]
    df = spark.createDataFrame(rows, "version_id long, id long, n int")
    changes = history_changes(df, ["id"], ["version_id"], ["n"], carry=["version_id"])
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert changes.count() == 57


@pytest.mark.parametrize("few", [100_000, 0])
def test_number_within_moves_no_group_to_one_task(spark, monkeypatch, few):
    monkeypatch.setattr(ordering, "BROADCAST_STARTS", few)
    rows = [(None if i % 10 == 1 else "b" if i % 10 == 2 else "a", i) for i in range(1000)]
    numbered = ordering.number_within(spark.createDataFrame(rows, "g string, v long"), "g", ["v"], partitions=6)
    assert numbered.columns == ["g", "v", "row_num"]
    if few:  # otherwise Spark may put so few shuffled rows together
        assert numbered.where("g = 'a'").select(F.spark_partition_id()).distinct().count() > 1
    seen = {}
    for g, v in sorted(rows, key=lambda r: r[1]):
        seen.setdefault(g, []).append(v)
    assert sorted(map(tuple, numbered.collect()), key=str) == sorted(((g, v, i + 1) for g, vs in seen.items() for i, v in enumerate(vs)), key=str)
