"""Field-level audits: null rules, collations, moved keys, history and merges."""

from __future__ import annotations

import datetime

import pytest

from oracle import assert_same
from tablewright.jobs import audit as jobs
from tablewright.operators import audit as A

SCHEMA = "Id int, Name string, Salary int, Gender string, DepartmentId int"
# Made-up employees: one change per case, including nulls, case and trailing space, a moved key.
BEFORE = [
    (1, "Ada", 100, "F", 10), (2, "Ben", 200, "M", 10), (3, "Cy", 300, None, 20),
    (4, "Di", 400, "F", 20), (5, "eve", 500, "F", 30), (6, "Fay", 600, "F", 30), (7, "Gus", 700, "M", 40),
]
AFTER = [
    (1, "Ada", 150, "F", 10), (2, "Benn", 200, "M", 11), (3, "Cy", 300, "X", 20),
    (4, "Di", None, "F", 20), (5, "EVE ", 500, "F", 30), (6, "Fay", 600, "F", 30), (8, "Gus", 750, "M", 40),
]
WATCHED = ["Name", "Salary", "Gender", "DepartmentId"]
RUN = "2024-03-02 00:00:00"


@pytest.fixture()
def images(spark):
    return spark.createDataFrame(BEFORE, SCHEMA), spark.createDataFrame(AFTER, SCHEMA)


def _changes(df):
    return sorted((r.Id, r.field, r.old_value, r.new_value) for r in df.collect())


def test_field_changes_default(images):
    got = A.field_changes(*images, ["Id"], WATCHED, modified_at=RUN)
    assert _changes(got) == [
        (1, "Salary", "100", "150"), (2, "DepartmentId", "10", "11"), (2, "Name", "Ben", "Benn"), (5, "Name", "eve", "EVE "),
    ]
    assert {r.modified_at for r in got.collect()} == {datetime.datetime(2024, 3, 2)}


def test_field_changes_null_safe(images):
    got = _changes(A.field_changes(*images, ["Id"], WATCHED, modified_at=RUN, null_safe=True))
    assert (3, "Gender", None, "X") in got and (4, "Salary", "400", None) in got
    assert len(got) == 6


def test_field_changes_collation(images):
    got = _changes(A.field_changes(*images, ["Id"], WATCHED, modified_at=RUN, collation="UTF8_LCASE_RTRIM"))
    assert [g[0] for g in got] == [1, 2, 2]


def test_case_blind_keeps_leading_spaces(spark):
    before = spark.createDataFrame([(1, " eve"), (2, "eve")], "Id int, Name string")
    after = spark.createDataFrame([(1, "eve"), (2, "EVE  ")], "Id int, Name string")
    got = _changes(A.field_changes(before, after, ["Id"], ["Name"], collation="UTF8_LCASE_RTRIM"))
    assert got == [(1, "Name", " eve", "eve")]


def test_changed_rows(images):
    got = A.changed_rows(*images, ["Id"], WATCHED)
    assert sorted(r.Id for r in got.collect()) == [1, 2, 5]
    assert got.columns[:3] == ["Id", "old_Name", "new_Name"]


def test_audit_all_columns_brackets(images):
    got = A.audit_all_columns(*images, ["Id"], exclude=["Gender"], modified_at=RUN)
    assert sorted({r.field for r in got.collect()}) == ["[DepartmentId]", "[Name]", "[Salary]"]


def test_no_keys_is_an_error(images):
    with pytest.raises(ValueError):
        A.field_changes(*images, [], WATCHED)


def test_self_comparison_is_empty(images):
    before, _ = images
    assert A.field_changes(before, before, ["Id"], WATCHED, null_safe=True).count() == 0


def test_composite_keys_and_repeats_multiply(spark):
    before = spark.createDataFrame([(1, "a", 5), (1, "a", 6)], "k1 int, k2 string, v int")
    after = spark.createDataFrame([(1, "a", 7), (None, "a", 1)], "k1 int, k2 string, v int")
    got = A.field_changes(before, after, ["k1", "k2"], ["v"])
    assert sorted(r.old_value for r in got.collect()) == ["5", "6"]


def test_key_violations(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, s string")
    got = sorted((r.k, r.s, r.row_count, r.has_null_key) for r in A.key_violations(df, ["k", "s"]).collect())
    assert got == [(1, "a", 2, False), (2, None, 1, True)]


def test_history_changes_brute_force(spark):
    # Made-up versions: ties on time broken by version id, a repeated delivery, nulls.
    rows = [
        (1, 10, "2024-01-01 00:00:00", "a", 1), (2, 10, "2024-01-02 00:00:00", "b", 1),
        (3, 10, "2024-01-02 00:00:00", "b", None), (3, 10, "2024-01-02 00:00:00", "b", None),
        (4, 10, "2024-01-03 00:00:00", "c", 2), (5, 20, "2024-01-01 00:00:00", None, 1),
        (6, 20, "2024-01-01 00:00:00", "z", 1),
    ]
    df = spark.createDataFrame(rows, "version_id long, id long, changed_at string, name string, n int")
    df = df.selectExpr("version_id", "id", "cast(changed_at as timestamp_ntz) changed_at", "name", "n")
    for null_safe in (False, True):
        got = A.history_changes(df, ["id"], ["changed_at", "version_id"], ["name", "n"], carry=["version_id"],
                                modified_at="changed_at", null_safe=null_safe, partitions=3)
        got = sorted((r.version_id, r.field, r.old_value, r.new_value) for r in got.collect())
        want = []
        ordered = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
        for prev, cur in zip(ordered, ordered[1:]):
            if prev[1] != cur[1]:
                continue
            for i, name in ((3, "name"), (4, "n")):
                a, b = prev[i], cur[i]
                differ = (a != b) if null_safe else (a is not None and b is not None and a != b)
                if differ:
                    want.append((cur[0], name, None if a is None else str(a), None if b is None else str(b)))
        assert got == sorted(want, key=lambda x: (x[0], x[1]))


def test_upsert_merge(spark):
    snapshot = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "id long, name string, n int")
    versions = spark.createDataFrame(
        [(1, 5, None, 9), (1, 4, "old", 8), (3, 1, "new", 7)], "id long, version_id long, name string, n int"
    )
    got = sorted(tuple(r) for r in A.upsert_merge(snapshot, versions, ["id"], ["version_id"], ["name", "n"]).collect())
    assert got == [(1, None, 9), (2, "b", 2), (3, "new", 7)]


def test_append_audit_log_keeps_rows(spark, images, scratch):
    changes = A.field_changes(*images, ["Id"], WATCHED, modified_at=RUN)
    A.append_audit_log(changes, f"{scratch}/log")
    A.append_audit_log(changes, f"{scratch}/log")
    assert spark.read.parquet(f"{scratch}/log").count() == 8


CASES = [
    (jobs.changed_employee_rows, jobs.CHANGED_EMPLOYEE_ROWS_SQL),
    (jobs.employee_field_changes, jobs.EMPLOYEE_FIELD_CHANGES_SQL),
    (jobs.employee_field_changes_null_safe, jobs.EMPLOYEE_FIELD_CHANGES_NULL_SAFE_SQL),
    (jobs.employee_field_changes_case_blind, jobs.EMPLOYEE_FIELD_CHANGES_CASE_BLIND_SQL),
    (jobs.dynamic_column_audit, jobs.DYNAMIC_COLUMN_AUDIT_SQL),
    (jobs.employee_update_audit, jobs.EMPLOYEE_FIELD_CHANGES_SQL),
    (jobs.employee_upsert_merge, jobs.EMPLOYEE_UPSERT_MERGE_SQL),
    (jobs.volume_key_violations, jobs.VOLUME_KEY_VIOLATIONS_SQL),
    (jobs.version_key_violations, jobs.VERSION_KEY_VIOLATIONS_SQL),
    (jobs.feed_key_violations, jobs.FEED_KEY_VIOLATIONS_SQL),
    (jobs.volume_load_audit, jobs.VOLUME_LOAD_AUDIT_SQL),
    (jobs.volume_revision_history, jobs.VOLUME_REVISION_HISTORY_SQL),
    (jobs.employee_history_changes, jobs.EMPLOYEE_HISTORY_CHANGES_SQL),
    (jobs.employee_history_changes_null_safe, jobs.EMPLOYEE_HISTORY_CHANGES_NULL_SAFE_SQL),
    (jobs.feed_field_changes, jobs.FEED_FIELD_CHANGES_SQL),
]


@pytest.mark.parametrize("job, sql", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_jobs_match_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def test_audit_is_one_join(spark, sf001):
    before = spark.read.parquet(f"{sf001}/employee.parquet")
    after = spark.read.parquet(f"{sf001}/employee_new.parquet")
    plan = A.field_changes(before, after, ["id"], ["name", "salary", "gender", "department_id"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Join") == 1 and "Generate" in text


def test_repeated_rows_of_a_key_are_not_paired(spark):
    # Made-up images: a hundred thousand equal rows on each side of one key would make ten billion pairs.
    image = lambda v: spark.range(100_000).selectExpr("1 AS k", f"{v} AS v", "'same' AS s", "cast(null AS int) AS n")
    assert [tuple(r)[:1] + tuple(r)[2:] for r in A.distinct_field_changes(image(5), image(6), ["k"]).collect()] == [(1, "v", "5", "6")]


def test_microseconds_are_logged(spark):
    image = lambda t: spark.createDataFrame([(1, t)], "k int, t string").selectExpr("k", "cast(t AS timestamp_ntz) AS t")
    found = A.field_changes(image("2024-01-01 00:00:00.5"), image("2024-01-01 00:00:00.500001"), ["k"]).first()
    assert (found.old_value, found.new_value) == ("2024-01-01 00:00:00.500", "2024-01-01 00:00:00.500001")


def test_runs_append_to_a_named_log(spark, sf0001, scratch):
    once = jobs.employee_update_audit(spark, sf0001, f"{scratch}/log").count()
    assert jobs.employee_update_audit(spark, sf0001, f"{scratch}/log").count() == 2 * once


def test_numbers_keep_all_digits(spark):
    from pyspark.sql import functions as F

    from tablewright.functions.values import plain_number_text

    want = {1e30: "1" + "0" * 30 + ".0", 1e-12: "0.000000000001", -1.25e-7: "-0.000000125", 26.3: "26.3", 123456789.5: "123456789.5", 0.0: "0.0"}
    rows = spark.createDataFrame([(x,) for x in want], "x double").select("x", plain_number_text(F.col("x")).alias("text"))
    assert {r.x: r.text for r in rows.collect()} == want
