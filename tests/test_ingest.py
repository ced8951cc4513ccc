"""CSV dialects, numbered lines, type inference and Parquet layouts."""

from __future__ import annotations

import datetime
import os

import pyarrow.parquet as pq
import pytest

from oracle import assert_same
from tablewright.jobs import ingest as jobs


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


# Made-up people: spaces kept, an empty field, a quoted comma, an extra field, a short row,
# a blank line and a line ending in a carriage return.
PEOPLE = 'id,name,city\n1, Ada ,Oslo\n2,,Rome\n3,"Lee, Jo",Lima\n4,Kim,Bern,extra\n\n5,"Ann ""A""",Nice\r\n6,Short\n'


def test_bounded_files_job(spark, sf001):
    files = jobs.parquet_bounded_files(spark, sf001).collect()
    assert all(1 <= r.row_count <= 1000 for r in files)
    assert sum(r.row_count for r in files) == spark.read.parquet(f"{sf001}/employee.parquet").count()


def test_row_group_layout_job(spark, sf001):
    groups = jobs.parquet_row_group_layout(spark, sf001).collect()
    assert all(1 <= r.row_count <= 5000 and r.codec == "SNAPPY" for r in groups)
    assert sum(r.row_count for r in groups) == spark.read.parquet(f"{sf001}/employee_versions.parquet").count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_single_file_job(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(jobs.parquet_single_file(spark, folder), folder, jobs.VERSIONS_ROWS_SQL)


def test_versions_never_delete(spark, scratch):
    from tablewright.sinks.versions import latest_version, read_latest, write_once, write_version

    first = write_version(spark.range(3), f"{scratch}/t")
    second = write_version(spark.range(5), f"{scratch}/t")
    assert latest_version(spark, f"{scratch}/t") == second
    assert read_latest(spark, f"{scratch}/t").count() == 5
    assert spark.read.parquet(first).count() == 3
    assert write_once(spark.range(2), f"{scratch}/b=1") is True
    assert write_once(spark.range(7), f"{scratch}/b=1") is False
    broken = spark.range(0, 9, 1, 3).selectExpr("if(id = 8, raise_error('broken off'), id) AS id")
    with pytest.raises(Exception, match="broken off"):
        write_once(broken, f"{scratch}/b=2")
    assert write_once(spark.range(3), f"{scratch}/b=2") is True
    assert spark.read.parquet(f"{scratch}/b=2").count() == 3
    assert spark.read.parquet(f"{scratch}/b=1").count() == 2
