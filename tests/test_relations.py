"""Dependencies between columns against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tablewright.operators import relations as R
from tablewright.operators import tuples


def violations(rows, a, b):
    held = defaultdict(Counter)
    for r in rows:
        if r[a] is not None and r[b] is not None:
            held[r[a]][r[b]] += 1
    return sum(sum(c.values()) for c in held.values()), sum(sum(c.values()) - max(c.values()) for c in held.values())


def test_dependencies_of_columns_with_few_many_and_common_values(spark, monkeypatch):
    for name, value in {"ANCHOR_VALUES": 50, "PART_ROWS": 100, "COMMON_ROWS": 60, "COMBINED_ROWS": 70}.items():
        monkeypatch.setattr(tuples, name, value)
    rng = random.Random(3)
    pick = lambda n: None if rng.random() < 0.1 else rng.randrange(n)
    rows = [(pick(300), None if i % 7 == 0 else f"t{pick(9)}", pick(3), 1 if i % 3 == 0 else pick(200), None, i / 4) for i in range(500)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "a long, b string, c int, d long, e date, f double")
    got = {(r.determinant, r.dependent): (r.row_count, r.violating_rows) for r in R.column_dependencies(df).collect()}
    names = df.columns
    assert got == {(x, y): violations(rows, i, j) for i, x in enumerate(names) for j, y in enumerate(names) if i != j}
    # No step expands a row into its pairs of columns.
    assert "Generate explode(array(CASE" not in R.column_dependencies(df)._jdf.queryExecution().toString()
