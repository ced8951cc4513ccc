"""Column and combination profiles: null rules, order, limits, keys and estimates."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tablewright.jobs import profile as jobs
from tablewright.operators import profile as P
from tablewright.operators import tuples

# Made-up rows: three columns, the third always null, with repeated and partly null tuples.
ABC_ROWS = [(1, "x", None), (1, "y", None), (2, None, None), (2, "x", None), (None, "x", None), (1, "x", None)]
ABC_SCHEMA = "a int, b string, c string"


def test_column_counts_skip_nulls(spark):
    df = spark.createDataFrame(ABC_ROWS, ABC_SCHEMA)
    got = [tuple(r) for r in P.column_counts(df).collect()]
    assert got == [("a", 2, 6), ("b", 2, 6), ("c", 0, 6)]


def test_column_counts_empty_table(spark):
    df = spark.createDataFrame([], ABC_SCHEMA)
    got = [tuple(r) for r in P.column_counts(df).collect()]
    assert got == [("a", 0, 0), ("b", 0, 0), ("c", 0, 0)]


def test_column_counts_odd_names(spark):
    df = spark.createDataFrame([(1, 2, 3), (1, 5, 3)], "`a.b` int, `c d` int, `e``f` int")
    got = {r.column_name: r.distinct_count for r in P.column_counts(df).collect()}
    assert got == {"a.b": 1, "c d": 2, "e`f": 1}


def test_column_counts_case_and_spaces_are_values(spark):
    df = spark.createDataFrame([("Ann",), ("ann",), ("Ann ",), (None,)], "n string")
    assert P.column_counts(df).first().distinct_count == 3


def test_rank_columns_ties_by_name(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 2, 1)], "b int, a int, c int")
    got = [(r.rank, r.column_name) for r in P.rank_columns(P.column_counts(df)).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_combination_counts_null_rule_and_order(spark):
    df = spark.createDataFrame(ABC_ROWS, ABC_SCHEMA)
    got = [tuple(r) for r in P.combination_counts(df).orderBy("position").collect()]
    assert got == [
        (1, 1, "a", 2), (2, 1, "b", 2), (3, 1, "c", 0),
        (4, 2, "a, b", 3), (5, 2, "a, c", 0), (6, 2, "b, c", 0), (7, 3, "a, b, c", 0),
    ]


def test_combination_counts_batches_agree(spark):
    df = spark.createDataFrame(ABC_ROWS, ABC_SCHEMA)
    one = sorted(tuple(r) for r in P.combination_counts(df, sets_per_scan=1).collect())
    many = sorted(tuple(r) for r in P.combination_counts(df, sets_per_scan=64).collect())
    assert one == many


def test_combination_counts_empty_table(spark):
    df = spark.createDataFrame([], ABC_SCHEMA)
    got = [r.distinct_count for r in P.combination_counts(df).collect()]
    assert got == [0] * 7


def test_combination_limit_fails_instead_of_truncating(spark):
    df = spark.createDataFrame([tuple(range(13))], ", ".join(f"c{i} int" for i in range(13)))
    with pytest.raises(ValueError, match="exceed"):
        P.combination_counts(df)
    assert P.combination_counts(df, max_size=2).count() == 13 + 78


def test_min_combination_first_of_ties(spark):
    df = spark.createDataFrame(ABC_ROWS, ABC_SCHEMA)
    best = P.min_distinct_combination(P.combination_counts(df)).collect()
    assert [tuple(r) for r in best] == [("c", 3, 0)]


def test_min_combination_pair_can_win(spark):
    # A pair with fewer complete tuples than either of its columns.
    df = spark.createDataFrame([(1, None), (2, None), (None, "x"), (None, "y"), (1, "x")], "a int, b string")
    best = P.min_distinct_combination(P.combination_counts(df)).first()
    assert (best.combination_name, best.distinct_count) == ("a, b", 1)


def test_candidate_keys_minimal(spark):
    rows = [(1, "a", 1, "p"), (2, "a", 2, "p"), (3, "b", 1, "q"), (4, "b", 2, None)]
    df = spark.createDataFrame(rows, "id int, g string, h int, n string")
    got = sorted(tuple(r) for r in P.candidate_keys(df).collect())
    assert got == [("g, h", 2), ("id", 1)]


def test_candidate_keys_none_with_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "id int, g string")
    assert P.candidate_keys(df).count() == 0
    assert P.candidate_keys(spark.createDataFrame([], "id int")).count() == 0


def test_approx_counts_close_and_zero(spark, sf001):
    df = spark.read.parquet(f"{sf001}/vehicle_volume.parquet")
    exact = {r.column_name: r.distinct_count for r in P.column_counts(df).collect()}
    for r in P.approx_column_counts(df).collect():
        want = exact[r.column_name]
        assert (r.distinct_estimate == 0) == (want == 0)
        assert abs(r.distinct_estimate - want) <= 0.05 * want


def test_approx_combinations_close(spark, sf001):
    df = spark.read.parquet(f"{sf001}/vehicle_volume.parquet")
    exact = {r.combination_name: r.distinct_count for r in P.combination_counts(df, max_size=2).collect()}
    approx = P.approx_combination_counts(df, max_size=2).collect()
    assert len(approx) == len(exact) == 105
    for r in approx:
        want = exact[r.combination_name]
        assert abs(r.distinct_estimate - want) <= 0.05 * want


def test_save_profile_replaces(spark, scratch):
    df = spark.createDataFrame(ABC_ROWS, ABC_SCHEMA)
    path = f"{scratch}/profile"
    P.save_profile(P.column_counts(df), path)
    stored = P.save_profile(P.column_counts(df.select("a")), path)
    assert [r.column_name for r in stored.collect()] == ["a"]
    assert [r.column_name for r in P.read_profile(spark, path).collect()] == ["a"]


def test_profile_per_group(spark):
    df = spark.createDataFrame([("d1", 1), ("d1", 1), ("d2", 2), ("d2", None)], "g string, v int")
    got = sorted(tuple(r) for r in P.column_counts_by(df, ["g"]).collect())
    assert got == [("d1", "v", 1, 2), ("d2", "v", 1, 2)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.column_distinct_profile, jobs.VOLUME_COLUMN_PROFILE_SQL),
        (jobs.column_profile_ranked, jobs.VOLUME_COLUMN_RANKING_SQL),
        (jobs.versions_column_profile, jobs.VERSIONS_COLUMN_PROFILE_SQL),
        (jobs.column_profile_per_load, jobs.VOLUME_PROFILE_PER_LOAD_SQL),
        (jobs.combination_distinct_profile, jobs.EMPLOYEE_COMBINATION_PROFILE_SQL),
        (jobs.versions_combination_profile, jobs.VERSIONS_COMBINATION_PROFILE_SQL),
        (jobs.volume_combination_profile, jobs.VOLUME_PAIR_PROFILE_SQL),
        (jobs.min_distinct_combination, jobs.EMPLOYEE_MIN_COMBINATION_SQL),
        (jobs.candidate_keys_employee, jobs.EMPLOYEE_CANDIDATE_KEYS_SQL),
        (jobs.candidate_keys_volume, jobs.VOLUME_CANDIDATE_KEYS_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_jobs_match_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def test_profile_reads_table_once(spark, sf001):
    df = spark.read.parquet(f"{sf001}/vehicle_volume.parquet")
    plan = P.column_counts(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_key_column_shortcut_matches_brute_force(spark):
    # Made-up rows: a key column with an exact repeated row, nulls in every other column.
    rows = [(1, "a", 5, None), (1, "a", 5, None), (2, None, 5, "x"), (3, "b", None, "x"), (4, "b", 6, "y"),
            (None, "c", 6, "y"), (5, "c", 6, None)]
    df = spark.createDataFrame(rows, "k int, s string, n int, t string")
    got = {r.combination_name: r.distinct_count for r in P.combination_counts(df).collect()}
    names = ["k", "s", "n", "t"]
    from itertools import combinations

    for size in range(1, 5):
        for subset in combinations(range(4), size):
            tuples = {tuple(r[i] for i in subset) for r in rows if all(r[i] is not None for i in subset)}
            assert got[", ".join(names[i] for i in subset)] == len(tuples), subset


def test_estimates_count_the_empty_string(spark):
    from tablewright.operators.profile import approx_column_counts

    rows = spark.createDataFrame([("", ""), ("", "x"), ("", "y")], "only string, several string")
    found = {r.column_name: round(r.distinct_estimate) for r in approx_column_counts(rows).collect()}
    assert found == {"only": 1, "several": 3}


def test_estimates_of_an_empty_table(spark):
    nothing = spark.createDataFrame([], ABC_SCHEMA)
    assert sorted(map(tuple, P.approx_column_counts(nothing).collect())) == [("a", 0.0, 0), ("b", 0.0, 0), ("c", 0.0, 0)]
    assert {r.distinct_estimate for r in P.approx_combination_counts(nothing).collect()} == {0.0}


def test_tuples_are_counted_where_equal_values_meet(spark, monkeypatch):
    rng = random.Random(5)
    pick = lambda n: None if rng.random() < 0.1 else rng.randrange(n)
    rows = [(pick(300), None if i % 7 == 0 else f"t{pick(60)}", pick(3), 1 if i % 3 == 0 else pick(200)) for i in range(400)]
    df = spark.createDataFrame(rows + rows[:50], "a long, b string, c int, d long")
    expected = {
        ", ".join("abcd"[i] for i in s): len({tuple(r[i] for i in s) for r in rows if all(r[i] is not None for i in s)})
        for n in range(1, 5)
        for s in itertools.combinations(range(4), n)
    }
    for name, value in {"ANCHOR_VALUES": 50, "PART_ROWS": 100, "COMMON_ROWS": 60}.items():
        monkeypatch.setattr(tuples, name, value)
    dealt = []
    monkeypatch.setattr(P, "anchored_counts", lambda df, subsets, chosen: dealt.extend(subsets) or tuples.anchored_counts(df, subsets, chosen))
    assert {r.combination_name: r.distinct_count for r in P.combination_counts(df).collect()} == expected
    assert len(dealt) == 11  # all subsets of several columns hold one with many values


def test_a_repeated_row_ends_the_search_for_keys(spark, monkeypatch):
    df = spark.createDataFrame([(i // 10, i % 10, i % 7) for i in range(100)], "a int, b int, c int")
    assert [r.combination_name for r in P.candidate_keys(df).collect()] == ["a, b"]
    monkeypatch.setattr(P, "_tuple_counts", None)
    assert P.candidate_keys(df.union(df.limit(1))).isEmpty()


def test_tuples_of_few_values_are_numbered(spark, monkeypatch):
    monkeypatch.setattr(P, "_distinct_branches", lambda table, subsets, n, f=P._distinct_branches: f(table, [s for s in subsets if len(s) == 1], n))
    rows = [(i % 3, "xyz"[i % 2], None if i % 5 else i % 4) for i in range(90)]
    found = P.combination_counts(spark.createDataFrame(rows, "a int, b string, c int")).collect()
    assert {r.combination_name: r.distinct_count for r in found if r.size > 1} == {"a, b": 6, "a, c": 12, "b, c": 4, "a, b, c": 12}
