"""Undone periods and repaired audit logs, against SQL and plain loops."""

from __future__ import annotations

import datetime
import random

import pytest

from oracle import assert_same
from tablewright.jobs import audit
from tablewright.operators import repair
from tablewright.operators.audit import history_changes

CASES = [
    (audit.employee_change_undo, audit.EMPLOYEE_CHANGE_UNDO_SQL),
    (audit.employee_audit_repair, audit.EMPLOYEE_AUDIT_REPAIR_SQL),
]
DAY = datetime.datetime(2024, 1, 1)


@pytest.mark.parametrize("job, sql", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def made_up_versions(spark):
    """Versions of which one key holds two thirds, some delivered late or twice, with ties and nulls."""
    draw = random.Random(7)
    rows = []
    for i in range(1500):
        day = draw.randint(0, 300)
        late = draw.choice([0, 0, 0, 40])
        rows.append((i, 7 if i % 3 else draw.randint(1, 40), DAY + datetime.timedelta(day), DAY + datetime.timedelta(day + late), draw.choice([None, "a", "b"]), draw.randint(1, 3)))
    schema = "version_id long, id long, changed_at timestamp_ntz, loaded_at timestamp_ntz, name string, pay int"
    return rows, spark.createDataFrame(rows + rows[::5], schema).repartition(5)


def test_undo_judges_each_field_alone(spark):
    rows, versions = made_up_versions(spark)
    start, end = DAY + datetime.timedelta(250), DAY + datetime.timedelta(299)
    found = repair.undo_period(versions, ["id"], "changed_at", "version_id", ["name", "pay"], str(start), str(end)).collect()
    expected = {}
    for key in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        fields = []
        for c in (4, 5):
            changes = [(b[2], a[c]) for a, b in zip(own, own[1:]) if a[c] != b[c]]
            faulty = [old for at, old in changes if start <= at < end]
            fields.append(faulty[0] if changes and start <= changes[-1][0] < end else own[-1][c])
        expected[key] = (tuple(own[-1][4:]), tuple(fields))
    assert {r.id: (tuple(r.newest), tuple(r.corrected)) for r in found} == expected
    assert any(newest != corrected for newest, corrected in expected.values())


def test_repairs_turn_the_written_log_into_the_true_one(spark):
    rows, versions = made_up_versions(spark)
    taken = repair.taken_on_arrival(versions, ["id"], "loaded_at", "changed_at", "version_id")
    expected, newest = set(), {}
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        if r[1] not in newest or (r[2], r[0]) > newest[r[1]]:
            newest[r[1]] = (r[2], r[0])
            expected.add(r[0])
    assert sorted(r.version_id for r in taken.collect()) == sorted(expected)
    log = lambda df: history_changes(df, ["id"], ["changed_at", "version_id"], ["name", "pay"], carry=["version_id"], modified_at="changed_at")
    written, true = log(taken), log(versions)
    repairs = repair.log_repairs(written, true)
    assert {r.action for r in repairs.collect()} == {"add", "remove"}
    assert sorted(map(tuple, repair.repaired_log(written, repairs).collect())) == sorted(map(tuple, true.collect()))


def test_corrections_are_logged_and_stored(spark, odd, scratch):
    for runs in (1, 2):
        result = audit.employee_change_undo(spark, odd, f"{scratch}/employees", f"{scratch}/log")
        entries = spark.read.parquet(f"{scratch}/log")
        assert entries.columns == ["id", "modified_at", "field", "old_value", "new_value"]
        assert entries.count() == runs * entries.drop("modified_at").distinct().count()
    assert result.columns == ["id", *audit.EMPLOYEE_WATCHED]


def test_empty_history(spark):
    none = spark.createDataFrame([], "version_id long, id long, changed_at timestamp_ntz, loaded_at timestamp_ntz, name string")
    assert repair.undo_period(none, ["id"], "changed_at", "version_id", ["name"], "2024-01-01", "2024-02-01").count() == 0
    assert repair.taken_on_arrival(none, ["id"], "loaded_at", "changed_at", "version_id").count() == 0
