"""Streaming jobs over the tables of a folder, each run to the end of the available input.

Each job starts its query with an ``availableNow`` trigger, waits for it, and returns the
content of its sink.  With the paths of a lasting sink and checkpoint, a later run goes on where the
last one stopped; without them both are fresh folders under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.audit import EMPLOYEE_KEY, EMPLOYEE_WATCHED
from tablewright.session import new_output_path
from tablewright.sources.tables import stream_table
from tablewright.streaming.audit import feed_changes, read_upsert_log, start_upsert_audit
from tablewright.streaming.export import start_json_export
from tablewright.streaming.profile import read_profile, start_profile
from tablewright.streaming.runner import run_to_end, start

# Files per micro-batch: bounds how many rows, and rows of one key, a batch (and a state
# update) holds when a backlog is caught up.
MAX_FILES_PER_BATCH = 1000


def feed_stream_audit(spark: SparkSession, folder: str, log: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """The before/after change feed audited as a stream into a lasting audit log."""
    feed = stream_table(spark, folder, "employee_feed", MAX_FILES_PER_BATCH)
    changes = feed_changes(feed, "before", "after", EMPLOYEE_KEY, EMPLOYEE_WATCHED, "change_id", "modified_at")
    log = log or new_output_path(spark, "feed_audit_log")
    run_to_end(start(changes, checkpoint or new_output_path(spark, "feed_audit_checkpoint"), log))
    return spark.read.parquet(log)


def upsert_stream_audit(spark: SparkSession, folder: str, tables: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """New employee row images audited as a stream, each id's last applied image kept in a table."""
    tables = tables or new_output_path(spark, "upsert_audit")
    query = start_upsert_audit(
        stream_table(spark, folder, "employee_versions", MAX_FILES_PER_BATCH),
        tables,
        checkpoint or new_output_path(spark, "upsert_audit_checkpoint"),
        EMPLOYEE_KEY,
        order_by=("changed_at", "version_id"),
        arrival_by=("loaded_at", "version_id"),
        columns=EMPLOYEE_WATCHED,
        carry=["version_id"],
        modified_at="changed_at",
    )
    run_to_end(query)
    return read_upsert_log(spark, tables)


def stream_column_profile(spark: SparkSession, folder: str, tables: str | None = None, checkpoints: str | None = None) -> DataFrame:
    """A running exact column profile of the version history read as a stream."""
    versions = stream_table(spark, folder, "employee_versions", MAX_FILES_PER_BATCH)
    tables = tables or new_output_path(spark, "stream_profile")
    for query in start_profile(versions, tables, checkpoints or new_output_path(spark, "stream_profile_checkpoint")):
        run_to_end(query)
    return read_profile(spark, tables, versions.columns)


def stream_json_export(spark: SparkSession, folder: str, documents: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Newly arriving volume rows exported as JSON chunks appended to the document table."""
    volume = stream_table(spark, folder, "vehicle_volume", MAX_FILES_PER_BATCH)
    documents = documents or new_output_path(spark, "stream_documents")
    query = start_json_export(
        volume,
        documents,
        checkpoint or new_output_path(spark, "stream_documents_checkpoint"),
        order_col="VEHICLE_ID",
    )
    run_to_end(query)
    return spark.read.parquet(documents)


# Rows applied in arrival order only when newer (changed_at, version_id) than every row that
# arrived before them; each applied row against the applied row before it.
UPSERT_STREAM_AUDIT_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, version_id) AS arrival FROM employee_versions
),
m AS (
  SELECT *, max({'t': changed_at, 'v': version_id}) OVER (
           PARTITION BY id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM v
),
applied AS (SELECT * FROM m WHERE seen IS NULL OR {'t': changed_at, 'v': version_id} > seen),
p AS (
  SELECT id, version_id, changed_at, lag(true) OVER w AS has_prev,
    lag(name) OVER w AS o_name, name AS n_name, lag(salary) OVER w AS o_salary, salary AS n_salary,
    lag(gender) OVER w AS o_gender, gender AS n_gender, lag(department_id) OVER w AS o_department_id,
    department_id AS n_department_id
  FROM applied WINDOW w AS (PARTITION BY id ORDER BY arrival)
)
SELECT id, version_id, changed_at AS modified_at, 'name' AS field, o_name AS old_value, n_name AS new_value FROM p WHERE has_prev AND o_name <> n_name
UNION ALL SELECT id, version_id, changed_at, 'salary', CAST(o_salary AS VARCHAR), CAST(n_salary AS VARCHAR) FROM p WHERE has_prev AND o_salary <> n_salary
UNION ALL SELECT id, version_id, changed_at, 'gender', o_gender, n_gender FROM p WHERE has_prev AND o_gender <> n_gender
UNION ALL SELECT id, version_id, changed_at, 'department_id', CAST(o_department_id AS VARCHAR), CAST(n_department_id AS VARCHAR) FROM p WHERE has_prev AND o_department_id <> n_department_id
"""
