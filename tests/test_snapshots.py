"""Merged snapshots, validity periods, unlogged changes and deltas, against SQL and plain loops."""

from __future__ import annotations

import json
import random

import pytest

from oracle import assert_same
from tablewright.jobs import audit, export, profile
from tablewright.operators import relations, snapshots
from tablewright.operators.export import grouped_chunks, new_or_changed

CASES = [
    (audit.feed_upsert_snapshot, audit.FEED_UPSERT_SNAPSHOT_SQL),
    (audit.employee_validity_history, audit.EMPLOYEE_VALIDITY_HISTORY_SQL),
    (audit.employee_unlogged_changes, audit.EMPLOYEE_UNLOGGED_CHANGES_SQL),
    (export.volume_delta_export, export.VOLUME_DELTA_EXPORT_SQL),
    (profile.column_dependencies, profile.COLUMN_DEPENDENCIES_SQL),
    (profile.text_spelling_variants, profile.TEXT_SPELLING_VARIANTS_SQL),
    (profile.volume_late_rows, profile.VOLUME_LATE_ROWS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def test_feed_moves_ties_and_repeats(spark):
    # Made-up events, delivered out of order and twice: a move, a later reuse of the old id, a null id.
    image = "struct<id:long,name:string>"
    feed = [
        (5, 9, (3, "c"), (4, "moved")), (1, 1, (1, "a"), (1, "late")), (2, 7, (1, "x"), (1, None)),
        (4, 9, (3, "c"), (3, "earlier of a tie")), (6, 10, (2, "b"), (5, "b")), (7, 11, (9, "n"), (2, "again")),
        (8, 12, (None, "n"), (6, "from nowhere")), (8, 12, (None, "n"), (6, "from nowhere")), (9, 13, (7, "g"), (None, "lost")),
    ]
    events = spark.createDataFrame(feed, f"change_id long, at int, before {image}, after {image}").repartition(4)
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (7, "g"), (8, None)], "id long, name string")
    once = snapshots.apply_feed(before, events, "before", "after", ["id"], ["at", "change_id"])
    expected = {(1, None), (2, "again"), (4, "moved"), (5, "b"), (6, "from nowhere"), (8, None)}
    assert sorted(once.collect()) == sorted(once.distinct().collect()) and {tuple(r) for r in once.collect()} == expected
    twice = snapshots.apply_feed(once, events, "before", "after", ["id"], ["at", "change_id"])
    assert {tuple(r) for r in twice.collect()} == expected


def test_periods_of_a_key_with_most_versions(spark):
    draw = random.Random(4)
    rows = [(7 if i % 3 else draw.randint(1, 9), draw.randint(0, 1500), i, draw.choice([None, "a", "b"])) for i in range(3000)]
    versions = spark.createDataFrame(rows, "id int, at int, version int, name string").repartition(5)
    found = snapshots.validity_periods(versions, ["id"], "at", "version", ["name"]).collect()
    expected = []
    for key in {r[0] for r in rows}:
        newest = {}
        for _, at, version, name in sorted((r for r in rows if r[0] == key), key=lambda r: r[2]):
            newest[at] = name
        starts = [(at, name) for i, (at, name) in enumerate(sorted(newest.items(), key=lambda x: x[0]))
                  if i == 0 or name != sorted(newest.items(), key=lambda x: x[0])[i - 1][1]]
        expected += [(key, at, following, name) for (at, name), following in zip(starts, [*[s[0] for s in starts[1:]], None])]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_unlogged_changes_match_only_unique_rows(spark):
    schema = "id int, name string, pay int"
    before = spark.createDataFrame([(1, "kept", 1), (2, None, 5), (3, "twin", 1), (4, "twin", 1), (5, "solo", 2)], schema)
    after = spark.createDataFrame([(1, "new", 2), (12, None, 5), (13, "twin", 1), (15, "Solo", 2)], schema)
    found = snapshots.unlogged_changes(before, after, "id", ["name", "pay"]).collect()
    assert {tuple(r) for r in found} == {
        ("moved", 2, 12, None, 5), ("deleted", 3, None, "twin", 1), ("deleted", 4, None, "twin", 1), ("deleted", 5, None, "solo", 2),
        ("inserted", None, 13, "twin", 1), ("inserted", None, 15, "Solo", 2),
    }


def test_delta_chunks_restart_for_each_load(spark):
    rows = [(1, 1, load, v) for load, v in [(1, 5), (2, 5), (3, 6), (3, 6), (4, None), (5, None), (6, 6)]] + [(2, None, 1, 1), (2, None, 2, 1)]
    df = spark.createDataFrame(rows, "k int, m int, load int, v int")
    delta = new_or_changed(df, ["k", "m"], ["load"])
    assert sorted((r.k, r.load) for r in delta.collect()) == [(1, 1), (1, 3), (1, 4), (1, 6), (2, 1)]
    found = grouped_chunks(spark.createDataFrame([(i % 2, i) for i in range(9)], "load int, k int"), "load", "k", 2).collect()
    numbers = {(r.load, r.chunk_id): [x["k"] for x in json.loads(r.payload)] for r in found}
    assert numbers == {(0, 0): [0, 2], (0, 1): [4, 6], (0, 2): [8], (1, 0): [1, 3], (1, 1): [5, 7]}


def test_foreign_keys(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (None, "x"), (2, None)], "id int, name string")
    b = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "id int, big int")
    empty = spark.createDataFrame([], "id int")
    tables = {"a": a, "b": b, "e": empty}
    found = {(r[0], r[1]): tuple(r)[2:] for r in relations.foreign_keys(tables).collect()}
    values = {f"{t}.{c}": [r[0] for r in df.select(c).collect()] for t, df in tables.items() for c, kind in df.dtypes if kind == "int"}
    expected = {}
    for x, held in values.items():
        for y, other in values.items():
            if x != y:
                own = {v for v in held if v is not None}
                gone = own - set(other)
                expected[x, y] = (len(own), len(gone), sum(v in gone for v in held), bool(other) and None not in other and len(set(other)) == len(other))
    assert found == expected


def test_dependencies_of_an_empty_table(spark):
    found = relations.column_dependencies(spark.createDataFrame([], "a int, b int, c string")).collect()
    assert len(found) == 6 and all((r.row_count, r.violating_rows) == (0, 0) for r in found)
