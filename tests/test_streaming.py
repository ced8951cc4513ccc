"""Streams agree with their batch counterparts and survive a stop and restart."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tablewright.jobs.streaming import upsert_stream_audit
from tablewright.operators import audit as A
from tablewright.operators import profile as P
from tablewright.streaming.audit import feed_changes, read_upsert_log, start_upsert_audit
from tablewright.streaming.csv import stream_csv_strings
from tablewright.streaming.export import start_json_export
from tablewright.streaming.profile import read_profile, start_profile
from tablewright.streaming.runner import run_to_end, start

WATCHED = ["name", "salary", "gender", "department_id"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split(df, order):
    ordered = df.orderBy(*order).collect()
    half = len(ordered) // 2
    schema = df.schema
    return df.sparkSession.createDataFrame(ordered[:half], schema), df.sparkSession.createDataFrame(ordered[half:], schema)


def test_feed_stream_restart(spark, sf001, scratch):
    feed = spark.read.parquet(f"{sf001}/employee_feed.parquet")
    first, second = _split(feed, ["change_id"])
    source, log, cp = f"{scratch}/in", f"{scratch}/log", f"{scratch}/cp"
    first.write.parquet(source)

    def run():
        stream = spark.readStream.schema(feed.schema).parquet(source)
        changes = feed_changes(stream, "before", "after", ["id"], WATCHED, "change_id", "modified_at")
        run_to_end(start(changes, cp, log))

    run()
    # The second delivery repeats a few events of the first.
    second.unionByName(first.limit(5)).write.mode("append").parquet(source)
    run()
    batch = A.image_changes(feed, "before", "after", ["id"], WATCHED, carry=["change_id"],
                            modified_at=F.col("modified_at")).distinct()
    assert _rows(spark.read.parquet(log)) == _rows(batch)


def test_upsert_stream_restart(spark, sf001, scratch):
    versions = spark.read.parquet(f"{sf001}/employee_versions.parquet")
    first, second = _split(versions, ["loaded_at", "version_id"])
    folder = f"{scratch}/in"
    first.write.parquet(f"{folder}/employee_versions.parquet")
    run = lambda: upsert_stream_audit(spark, folder, f"{scratch}/audit", f"{scratch}/cp")
    run()
    second.write.mode("append").parquet(f"{folder}/employee_versions.parquet")
    twice = _rows(run())
    assert twice == _rows(run()) == _rows(upsert_stream_audit(spark, folder))


def test_upsert_batches_equal_a_plain_loop(spark, scratch):
    # Made-up arrivals: one id with most rows, late and repeated ones, nulls; three micro-batches.
    draw = random.Random(2)
    rows = [(7 if i % 4 else draw.randint(1, 5), draw.randint(0, 900), i, draw.choice(["a", "b", None]), draw.choice([1, 2])) for i in range(1200)]
    rows.sort(key=lambda r: r[2])
    schema = "id long, changed int, arrived int, name string, n int"
    frame = lambda part: spark.createDataFrame(part, schema).withColumn("at", F.timestamp_seconds("changed").cast("timestamp_ntz"))
    for i in range(3):
        frame(rows[400 * i : 400 * i + 400]).repartition(3).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(frame(rows[:1]).schema).parquet(f"{scratch}/in")
        run_to_end(start_upsert_audit(stream, f"{scratch}/audit", f"{scratch}/cp", ["id"], ["changed"], ["arrived"], ["name", "n"], ["arrived"], "at"))
    last, expected = {}, []
    for key, changed, arrived, name, n in rows:
        before = last.get(key)
        if before is None or changed > before[0]:
            last[key] = (changed, name, n)
            if before:
                expected += [(key, arrived, f, str(o), str(v)) for f, o, v in (("name", before[1], name), ("n", before[2], n)) if None not in (o, v) and o != v]
    found = [(r.id, r.arrived, r.field, r.old_value, r.new_value) for r in read_upsert_log(spark, f"{scratch}/audit").collect()]
    assert sorted(found) == sorted(expected)


def test_stream_profile_restart(spark, sf001, scratch):
    versions = spark.read.parquet(f"{sf001}/employee_versions.parquet")
    first, second = _split(versions, ["version_id"])
    source = f"{scratch}/in"
    first.write.parquet(source)

    def run():
        stream = spark.readStream.schema(versions.schema).parquet(source)
        for q in start_profile(stream, f"{scratch}/tables", f"{scratch}/cp"):
            run_to_end(q)

    run()
    second.write.mode("append").parquet(source)
    run()
    got = _rows(read_profile(spark, f"{scratch}/tables", versions.columns))
    assert got == _rows(P.column_counts(versions))


def test_csv_stream_restart(spark, scratch):
    folder = f"{scratch}/drop"
    os.makedirs(folder)
    # Made-up extracts arriving in two rounds.
    with open(f"{folder}/extract_1.csv", "w", newline="") as fh:
        fh.write('Id,Name\n1,"A, B"\n2,\n')
    columns = ["Id", "Name"]

    def run():
        stream = stream_csv_strings(spark, folder, columns, glob="extract_*.csv", prefix="hr/")
        run_to_end(start(stream, f"{scratch}/cp", f"{scratch}/out"))

    run()
    with open(f"{folder}/extract_2.csv", "w", newline="") as fh:
        fh.write("Id,Name\n3,C\r\n")
    run()
    assert _rows(spark.read.parquet(f"{scratch}/out")) == [
        ("hr/extract_1.csv", "1", "A, B"), ("hr/extract_1.csv", "2", ""), ("hr/extract_2.csv", "3", "C")
    ]


def test_json_stream_export(spark, sf001, scratch):
    volume = spark.read.parquet(f"{sf001}/vehicle_volume.parquet")
    first, second = _split(volume, ["FROM_DB_DATE"])
    source = f"{scratch}/in"
    first.write.parquet(source)

    def run():
        stream = spark.readStream.schema(volume.schema).parquet(source)
        run_to_end(start_json_export(stream, f"{scratch}/docs", f"{scratch}/cp",
                                     "VEHICLE_ID", size=2000))

    run()
    second.write.mode("append").parquet(source)
    run()
    docs = spark.read.parquet(f"{scratch}/docs")
    assert docs.agg(F.sum("record_count")).first()[0] == volume.count()
    assert docs.select("epoch").distinct().count() == 2
    assert docs.where(F.col("record_count") > 2000).count() == 0
