"""Streams over tables in several files, with events out of order."""

from __future__ import annotations

from tablewright.operators.audit import image_changes
from tablewright.sources.tables import read_table, stream_table
from tablewright.streaming.audit import feed_changes


def test_feed_in_a_folder_of_files_loses_no_event(spark, odd, scratch):
    from pyspark.sql import functions as F

    feed = read_table(spark, odd, "employee_feed")
    feed.orderBy(F.xxhash64("change_id")).repartition(4).write.parquet(f"{scratch}/employee_feed.parquet")
    options = dict(old="before", new="after", keys=["id"], columns=["name", "salary", "gender", "department_id"])
    stream = stream_table(spark, scratch, "employee_feed", max_files_per_trigger=1)
    changes = feed_changes(stream, event_id="change_id", event_time="modified_at", **options)
    query = changes.writeStream.format("memory").queryName("feed_log").option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start()
    query.awaitTermination()
    want = image_changes(feed.dropDuplicates(["change_id"]), carry=["change_id"], modified_at=F.col("modified_at"), **options)
    assert spark.table("feed_log").count() == want.count() > 0
