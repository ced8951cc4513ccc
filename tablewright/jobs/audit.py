"""Audit jobs: employee snapshots, version history, change feed and weekly volume loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import audit as A
from tablewright.operators import repair as R
from tablewright.operators import snapshots as S
from tablewright.session import ensure_checkpoint_dir, new_output_path
from tablewright.sinks.versions import write_version
from tablewright.sources.tables import read_table

EMPLOYEE_KEY = ["id"]
# The employee columns an update trigger watches.
EMPLOYEE_WATCHED = ["name", "salary", "gender", "department_id"]
# The time stamped on every row of a snapshot audit run.
SNAPSHOT_RUN_TIME = "2024-03-02 00:00:00"

# Natural key of a volume forecast, and the load-bookkeeping columns that are never audited.
VOLUME_KEY = ["VEHICLE_ID", "SALES_ISO2_COUNTRY_CODE", "VEHICLE_SALES_PERIOD_DATE"]
VOLUME_LOAD_COLUMNS = ["FILE_DATE", "FROM_DB_DATE", "TO_DB_DATE"]
# The last two weekly loads, compared by the load audit.
PREVIOUS_LOAD = "2024-12-18"
LATEST_LOAD = "2024-12-25"
# The month whose changes to employees were faulty, its end excluded.
FAULTY_PERIOD = ("2024-03-01 00:00:00", "2024-04-01 00:00:00")


def _snapshots(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "employee"), read_table(spark, folder, "employee_new")


def changed_employee_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose watched fields changed, old and new values side by side."""
    before, after = _snapshots(spark, folder)
    return A.changed_rows(before, after, EMPLOYEE_KEY, EMPLOYEE_WATCHED)


def employee_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per changed employee field; changes to or from null are not logged."""
    before, after = _snapshots(spark, folder)
    return A.field_changes(before, after, EMPLOYEE_KEY, EMPLOYEE_WATCHED, modified_at=SNAPSHOT_RUN_TIME)


def employee_field_changes_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The employee audit that also logs values set to or from null."""
    before, after = _snapshots(spark, folder)
    return A.field_changes(
        before, after, EMPLOYEE_KEY, EMPLOYEE_WATCHED, modified_at=SNAPSHOT_RUN_TIME, null_safe=True
    )


def employee_field_changes_case_blind(spark: SparkSession, folder: str) -> DataFrame:
    """The employee audit ignoring letter case and trailing spaces in strings."""
    before, after = _snapshots(spark, folder)
    return A.field_changes(
        before, after, EMPLOYEE_KEY, EMPLOYEE_WATCHED, modified_at=SNAPSHOT_RUN_TIME, collation="UTF8_LCASE_RTRIM"
    )


def dynamic_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-key employee column, found in the schema, audited with bracketed names."""
    before, after = _snapshots(spark, folder)
    return A.audit_all_columns(before, after, EMPLOYEE_KEY, exclude=(), modified_at=SNAPSHOT_RUN_TIME)


def employee_update_audit(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Append the employee field changes to the audit log at ``log``; returns the log's content.

    Every run appends; without a path the log is a new one.
    """
    before, after = _snapshots(spark, folder)
    changes = A.field_changes(before, after, EMPLOYEE_KEY, EMPLOYEE_WATCHED, modified_at=SNAPSHOT_RUN_TIME)
    log = log or new_output_path(spark, "audit_log")
    A.append_audit_log(changes, log)
    return spark.read.parquet(log)


def employee_upsert_merge(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The snapshot with each employee's newest version applied, stored as the newest version of ``table``."""
    merged = A.upsert_merge(
        read_table(spark, folder, "employee"),
        read_table(spark, folder, "employee_versions"),
        EMPLOYEE_KEY,
        ["changed_at", "version_id"],
        EMPLOYEE_WATCHED,
    )
    table = table or new_output_path(spark, "employee_snapshot")
    return spark.read.parquet(write_version(merged, table))


def volume_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Natural-key values of the volume fact that are null or repeated."""
    return A.key_violations(read_table(spark, folder, "vehicle_volume"), [*VOLUME_KEY, "FILE_DATE"])


def version_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Version ids of the employee history that are null or delivered more than once."""
    return A.key_violations(read_table(spark, folder, "employee_versions"), ["version_id"])


def feed_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Change ids of the change feed that are null or delivered more than once."""
    return A.key_violations(read_table(spark, folder, "employee_feed"), ["change_id"])


def _volume_watched(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in VOLUME_KEY and c not in VOLUME_LOAD_COLUMNS]


def volume_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Field changes of volume forecasts between the last two weekly loads."""
    volume = read_table(spark, folder, "vehicle_volume")
    before = volume.where(F.col("FILE_DATE") == F.lit(PREVIOUS_LOAD).cast("date"))
    after = volume.where(F.col("FILE_DATE") == F.lit(LATEST_LOAD).cast("date"))
    return A.distinct_field_changes(before, after, VOLUME_KEY, _volume_watched(volume), modified_at=LATEST_LOAD)


def volume_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Field-level revision log of every vehicle, market and period across all weekly loads."""
    volume = read_table(spark, folder, "vehicle_volume")
    watched = _volume_watched(volume)
    keyed = volume.where(F.col("VEHICLE_ID").isNotNull() & F.col("SALES_ISO2_COUNTRY_CODE").isNotNull()
                         & F.col("VEHICLE_SALES_PERIOD_DATE").isNotNull())
    return A.history_changes(
        keyed,
        VOLUME_KEY,
        order_by=[*VOLUME_LOAD_COLUMNS, *watched],
        columns=watched,
        carry=["FILE_DATE"],
        modified_at="FROM_DB_DATE",
    )


def _version_log(versions: DataFrame, null_safe: bool = False) -> DataFrame:
    return A.history_changes(
        versions,
        EMPLOYEE_KEY,
        order_by=["changed_at", "version_id"],
        columns=EMPLOYEE_WATCHED,
        carry=["version_id"],
        modified_at="changed_at",
        null_safe=null_safe,
    )


def employee_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log rebuilt from the employee version history."""
    return _version_log(read_table(spark, folder, "employee_versions"))


def employee_history_changes_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The rebuilt audit log, also logging values set to or from null."""
    return _version_log(read_table(spark, folder, "employee_versions"), null_safe=True)


def feed_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Field changes of a feed of before and after images; repeated deliveries log once."""
    feed = read_table(spark, folder, "employee_feed")
    changes = A.image_changes(
        feed, "before", "after", EMPLOYEE_KEY, EMPLOYEE_WATCHED, carry=["change_id"], modified_at=F.col("modified_at")
    )
    return changes.distinct()


def feed_upsert_snapshot(spark: SparkSession, folder: str, snapshots: str | None = None) -> DataFrame:
    """The employee snapshot with the change feed applied, stored as the newest version of ``snapshots``."""
    employee, feed = read_table(spark, folder, "employee"), read_table(spark, folder, "employee_feed")
    merged = S.apply_feed(employee, feed, "before", "after", EMPLOYEE_KEY, ["modified_at", "change_id"])
    return spark.read.parquet(write_version(merged, snapshots or new_output_path(spark, "feed_snapshot")))


def employee_validity_history(spark: SparkSession, folder: str) -> DataFrame:
    """The version history as a dimension table: one row per employee and period without a change."""
    versions = read_table(spark, folder, "employee_versions")
    return S.validity_periods(versions, EMPLOYEE_KEY, "changed_at", "version_id", EMPLOYEE_WATCHED)


def employee_unlogged_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Employees that were inserted, deleted or moved to another id, which an update audit never logs."""
    return S.unlogged_changes(*_snapshots(spark, folder), "id", EMPLOYEE_WATCHED)


def employee_change_undo(spark: SparkSession, folder: str, snapshots: str | None = None, log: str | None = None) -> DataFrame:
    """Employees without the changes of one faulty month; what was changed again later stays.

    The result is the newest version of ``snapshots``; every corrected field is appended to ``log``.
    """
    ensure_checkpoint_dir(spark)
    versions = read_table(spark, folder, "employee_versions")
    undone = R.undo_period(versions, EMPLOYEE_KEY, "changed_at", "version_id", EMPLOYEE_WATCHED, *FAULTY_PERIOD)
    images = undone.select(*[F.struct("id", f"{c}.*").alias(c) for c in ("newest", "corrected")]).checkpoint()
    stored = write_version(images.select("corrected.*"), snapshots or new_output_path(spark, "undone_changes"))
    corrections = A.image_changes(images, "newest", "corrected", EMPLOYEE_KEY, EMPLOYEE_WATCHED, null_safe=True)
    A.append_audit_log(corrections, log or new_output_path(spark, "audit_log"))
    return spark.read.parquet(stored)


def employee_audit_repair(spark: SparkSession, folder: str, logs: str | None = None) -> DataFrame:
    """What to remove from and add to an audit log that was written as versions arrived, some of them late.

    The repaired log is stored as the newest version of ``logs``.
    """
    versions = read_table(spark, folder, "employee_versions")
    written = _version_log(R.taken_on_arrival(versions, EMPLOYEE_KEY, "loaded_at", "changed_at", "version_id"))
    repairs = R.log_repairs(written, _version_log(versions))
    write_version(R.repaired_log(written, repairs), logs or new_output_path(spark, "repaired_log"))
    return repairs


_SNAPSHOT_PAIRS = """
WITH j AS (
  SELECT b.id, b.name AS o_name, a.name AS n_name, b.salary AS o_salary, a.salary AS n_salary,
         b.gender AS o_gender, a.gender AS n_gender, b.department_id AS o_department_id, a.department_id AS n_department_id
  FROM employee b JOIN employee_new a ON a.id = b.id
)
"""

# Employees with a watched field holding two different non-null values.
CHANGED_EMPLOYEE_ROWS_SQL = _SNAPSHOT_PAIRS + """
SELECT id, o_name AS old_name, n_name AS new_name, o_salary AS old_salary, n_salary AS new_salary,
       o_gender AS old_gender, n_gender AS new_gender, o_department_id AS old_department_id,
       n_department_id AS new_department_id
FROM j WHERE o_name <> n_name OR o_salary <> n_salary OR o_gender <> n_gender OR o_department_id <> n_department_id
"""

# One row per changed field, both values non-null, exact comparison.
EMPLOYEE_FIELD_CHANGES_SQL = _SNAPSHOT_PAIRS + """
SELECT id, TIMESTAMP '2024-03-02 00:00:00' AS modified_at, 'name' AS field, o_name AS old_value, n_name AS new_value FROM j WHERE o_name <> n_name
UNION ALL SELECT id, TIMESTAMP '2024-03-02 00:00:00', 'salary', CAST(o_salary AS VARCHAR), CAST(n_salary AS VARCHAR) FROM j WHERE o_salary <> n_salary
UNION ALL SELECT id, TIMESTAMP '2024-03-02 00:00:00', 'gender', o_gender, n_gender FROM j WHERE o_gender <> n_gender
UNION ALL SELECT id, TIMESTAMP '2024-03-02 00:00:00', 'department_id', CAST(o_department_id AS VARCHAR), CAST(n_department_id AS VARCHAR) FROM j WHERE o_department_id <> n_department_id
"""

# The same with null equal to null and different from any value.
EMPLOYEE_FIELD_CHANGES_NULL_SAFE_SQL = EMPLOYEE_FIELD_CHANGES_SQL.replace(" <> ", " IS DISTINCT FROM ")

# The same, comparing strings without letter case and trailing spaces.
EMPLOYEE_FIELD_CHANGES_CASE_BLIND_SQL = _SNAPSHOT_PAIRS + """
SELECT id, TIMESTAMP '2024-03-02 00:00:00' AS modified_at, 'name' AS field, o_name AS old_value, n_name AS new_value FROM j
  WHERE lower(rtrim(o_name, ' ')) <> lower(rtrim(n_name, ' '))
UNION ALL SELECT id, TIMESTAMP '2024-03-02 00:00:00', 'salary', CAST(o_salary AS VARCHAR), CAST(n_salary AS VARCHAR) FROM j WHERE o_salary <> n_salary
UNION ALL SELECT id, TIMESTAMP '2024-03-02 00:00:00', 'gender', o_gender, n_gender FROM j
  WHERE lower(rtrim(o_gender, ' ')) <> lower(rtrim(n_gender, ' '))
UNION ALL SELECT id, TIMESTAMP '2024-03-02 00:00:00', 'department_id', CAST(o_department_id AS VARCHAR), CAST(n_department_id AS VARCHAR) FROM j WHERE o_department_id <> n_department_id
"""

# Every non-key column, labelled in square brackets, without repeated rows.
DYNAMIC_COLUMN_AUDIT_SQL = (
    "SELECT DISTINCT id, modified_at, '[' || field || ']' AS field, old_value, new_value FROM ("
    + EMPLOYEE_FIELD_CHANGES_SQL
    + ") c"
)

# Each id's newest version (latest changed_at, then version_id) replaces its snapshot row.
EMPLOYEE_UPSERT_MERGE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, version_id DESC) AS rn FROM employee_versions
),
newest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT coalesce(n.id, e.id) AS id,
       CASE WHEN n.id IS NOT NULL THEN n.name ELSE e.name END AS name,
       CASE WHEN n.id IS NOT NULL THEN n.salary ELSE e.salary END AS salary,
       CASE WHEN n.id IS NOT NULL THEN n.gender ELSE e.gender END AS gender,
       CASE WHEN n.id IS NOT NULL THEN n.department_id ELSE e.department_id END AS department_id
FROM employee e FULL OUTER JOIN newest n ON e.id = n.id
"""

# Volume natural-key values with a null part or held by two or more rows.
VOLUME_KEY_VIOLATIONS_SQL = """
SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, FILE_DATE, count(*) AS row_count,
       (VEHICLE_ID IS NULL OR SALES_ISO2_COUNTRY_CODE IS NULL OR VEHICLE_SALES_PERIOD_DATE IS NULL OR FILE_DATE IS NULL)
         AS has_null_key
FROM vehicle_volume
GROUP BY VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, FILE_DATE
HAVING count(*) > 1 OR bool_or(VEHICLE_ID IS NULL OR SALES_ISO2_COUNTRY_CODE IS NULL
                               OR VEHICLE_SALES_PERIOD_DATE IS NULL OR FILE_DATE IS NULL)
"""

# Version ids that are null or delivered more than once.
VERSION_KEY_VIOLATIONS_SQL = """
SELECT version_id, count(*) AS row_count, version_id IS NULL AS has_null_key
FROM employee_versions GROUP BY version_id HAVING count(*) > 1 OR version_id IS NULL
"""

# Change ids that are null or delivered more than once.
FEED_KEY_VIOLATIONS_SQL = """
SELECT change_id, count(*) AS row_count, change_id IS NULL AS has_null_key
FROM employee_feed GROUP BY change_id HAVING count(*) > 1 OR change_id IS NULL
"""

# Every before row of the previous load against every after row of the same key in the latest.
VOLUME_LOAD_AUDIT_SQL = """
WITH b AS (SELECT * FROM vehicle_volume WHERE FILE_DATE = DATE '2024-12-18'),
a AS (SELECT * FROM vehicle_volume WHERE FILE_DATE = DATE '2024-12-25'),
j AS (
  SELECT b.VEHICLE_ID, b.SALES_ISO2_COUNTRY_CODE, b.VEHICLE_SALES_PERIOD_DATE,
    b.VEHICLE_SALES_REGIONAL_ORIGIN AS o1, a.VEHICLE_SALES_REGIONAL_ORIGIN AS n1,
    b.VEHICLE_SALES_LAST_ACTUAL_DATE AS o2, a.VEHICLE_SALES_LAST_ACTUAL_DATE AS n2,
    b.VEHICLE_SALES_FORECAST_PUBLISHED_DATE AS o3, a.VEHICLE_SALES_FORECAST_PUBLISHED_DATE AS n3,
    b.VEHICLE_SALES_MONTHS_IN_MARKET AS o4, a.VEHICLE_SALES_MONTHS_IN_MARKET AS n4,
    b.VEHICLE_SALES_EOS AS o5, a.VEHICLE_SALES_EOS AS n5,
    b.VEHICLE_SALES_SOS AS o6, a.VEHICLE_SALES_SOS AS n6,
    b.VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS AS o7, a.VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS AS n7,
    b.VEHICLE_SALES_VOLUME AS o8, a.VEHICLE_SALES_VOLUME AS n8
  FROM b JOIN a ON a.VEHICLE_ID = b.VEHICLE_ID AND a.SALES_ISO2_COUNTRY_CODE = b.SALES_ISO2_COUNTRY_CODE
              AND a.VEHICLE_SALES_PERIOD_DATE = b.VEHICLE_SALES_PERIOD_DATE
)
SELECT DISTINCT * FROM (
  SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, TIMESTAMP '2024-12-25 00:00:00' AS modified_at,
         'VEHICLE_SALES_REGIONAL_ORIGIN' AS field, o1 AS old_value, n1 AS new_value FROM j WHERE o1 <> n1
  UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, TIMESTAMP '2024-12-25 00:00:00',
         'VEHICLE_SALES_LAST_ACTUAL_DATE', CAST(o2 AS VARCHAR), CAST(n2 AS VARCHAR) FROM j WHERE o2 <> n2
  UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, TIMESTAMP '2024-12-25 00:00:00',
         'VEHICLE_SALES_FORECAST_PUBLISHED_DATE', CAST(o3 AS VARCHAR), CAST(n3 AS VARCHAR) FROM j WHERE o3 <> n3
  UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, TIMESTAMP '2024-12-25 00:00:00',
         'VEHICLE_SALES_MONTHS_IN_MARKET', CAST(o4 AS VARCHAR), CAST(n4 AS VARCHAR) FROM j WHERE o4 <> n4
  UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, TIMESTAMP '2024-12-25 00:00:00',
         'VEHICLE_SALES_EOS', CAST(o5 AS VARCHAR), CAST(n5 AS VARCHAR) FROM j WHERE o5 <> n5
  UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, TIMESTAMP '2024-12-25 00:00:00',
         'VEHICLE_SALES_SOS', CAST(o6 AS VARCHAR), CAST(n6 AS VARCHAR) FROM j WHERE o6 <> n6
  UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, TIMESTAMP '2024-12-25 00:00:00',
         'VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS', CAST(o7 AS VARCHAR), CAST(n7 AS VARCHAR) FROM j WHERE o7 <> n7
  UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, TIMESTAMP '2024-12-25 00:00:00',
         'VEHICLE_SALES_VOLUME', CAST(o8 AS VARCHAR), CAST(n8 AS VARCHAR) FROM j WHERE o8 <> n8
) c
"""

# Each key's rows in load order compared with the row before; the first row logs nothing.
VOLUME_REVISION_HISTORY_SQL = """
WITH v AS (
  SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, FILE_DATE, FROM_DB_DATE,
    lag(true) OVER w AS has_prev,
    lag(VEHICLE_SALES_REGIONAL_ORIGIN) OVER w AS o1, VEHICLE_SALES_REGIONAL_ORIGIN AS n1,
    lag(VEHICLE_SALES_LAST_ACTUAL_DATE) OVER w AS o2, VEHICLE_SALES_LAST_ACTUAL_DATE AS n2,
    lag(VEHICLE_SALES_FORECAST_PUBLISHED_DATE) OVER w AS o3, VEHICLE_SALES_FORECAST_PUBLISHED_DATE AS n3,
    lag(VEHICLE_SALES_MONTHS_IN_MARKET) OVER w AS o4, VEHICLE_SALES_MONTHS_IN_MARKET AS n4,
    lag(VEHICLE_SALES_EOS) OVER w AS o5, VEHICLE_SALES_EOS AS n5,
    lag(VEHICLE_SALES_SOS) OVER w AS o6, VEHICLE_SALES_SOS AS n6,
    lag(VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS) OVER w AS o7, VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS AS n7,
    lag(VEHICLE_SALES_VOLUME) OVER w AS o8, VEHICLE_SALES_VOLUME AS n8
  FROM vehicle_volume
  WHERE VEHICLE_ID IS NOT NULL AND SALES_ISO2_COUNTRY_CODE IS NOT NULL AND VEHICLE_SALES_PERIOD_DATE IS NOT NULL
  WINDOW w AS (PARTITION BY VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE
               ORDER BY FILE_DATE NULLS FIRST, FROM_DB_DATE NULLS FIRST, TO_DB_DATE NULLS FIRST,
                        VEHICLE_SALES_REGIONAL_ORIGIN NULLS FIRST, VEHICLE_SALES_LAST_ACTUAL_DATE NULLS FIRST,
                        VEHICLE_SALES_FORECAST_PUBLISHED_DATE NULLS FIRST, VEHICLE_SALES_MONTHS_IN_MARKET NULLS FIRST,
                        VEHICLE_SALES_EOS NULLS FIRST, VEHICLE_SALES_SOS NULLS FIRST,
                        VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS NULLS FIRST, VEHICLE_SALES_VOLUME NULLS FIRST)
)
SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, FILE_DATE, FROM_DB_DATE AS modified_at,
       'VEHICLE_SALES_REGIONAL_ORIGIN' AS field, o1 AS old_value, n1 AS new_value FROM v WHERE has_prev AND o1 <> n1
UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, FILE_DATE, FROM_DB_DATE,
       'VEHICLE_SALES_LAST_ACTUAL_DATE', CAST(o2 AS VARCHAR), CAST(n2 AS VARCHAR) FROM v WHERE has_prev AND o2 <> n2
UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, FILE_DATE, FROM_DB_DATE,
       'VEHICLE_SALES_FORECAST_PUBLISHED_DATE', CAST(o3 AS VARCHAR), CAST(n3 AS VARCHAR) FROM v WHERE has_prev AND o3 <> n3
UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, FILE_DATE, FROM_DB_DATE,
       'VEHICLE_SALES_MONTHS_IN_MARKET', CAST(o4 AS VARCHAR), CAST(n4 AS VARCHAR) FROM v WHERE has_prev AND o4 <> n4
UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, FILE_DATE, FROM_DB_DATE,
       'VEHICLE_SALES_EOS', CAST(o5 AS VARCHAR), CAST(n5 AS VARCHAR) FROM v WHERE has_prev AND o5 <> n5
UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, FILE_DATE, FROM_DB_DATE,
       'VEHICLE_SALES_SOS', CAST(o6 AS VARCHAR), CAST(n6 AS VARCHAR) FROM v WHERE has_prev AND o6 <> n6
UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, FILE_DATE, FROM_DB_DATE,
       'VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS', CAST(o7 AS VARCHAR), CAST(n7 AS VARCHAR) FROM v WHERE has_prev AND o7 <> n7
UNION ALL SELECT VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE, FILE_DATE, FROM_DB_DATE,
       'VEHICLE_SALES_VOLUME', CAST(o8 AS VARCHAR), CAST(n8 AS VARCHAR) FROM v WHERE has_prev AND o8 <> n8
"""

# Each employee version against the one before it (by changed_at, then version_id).
EMPLOYEE_HISTORY_CHANGES_SQL = """
WITH v AS (
  SELECT id, version_id, changed_at, lag(true) OVER w AS has_prev,
    lag(name) OVER w AS o_name, name AS n_name, lag(salary) OVER w AS o_salary, salary AS n_salary,
    lag(gender) OVER w AS o_gender, gender AS n_gender, lag(department_id) OVER w AS o_department_id,
    department_id AS n_department_id
  FROM employee_versions
  WINDOW w AS (PARTITION BY id ORDER BY changed_at, version_id)
)
SELECT id, version_id, changed_at AS modified_at, 'name' AS field, o_name AS old_value, n_name AS new_value FROM v WHERE has_prev AND o_name <> n_name
UNION ALL SELECT id, version_id, changed_at, 'salary', CAST(o_salary AS VARCHAR), CAST(n_salary AS VARCHAR) FROM v WHERE has_prev AND o_salary <> n_salary
UNION ALL SELECT id, version_id, changed_at, 'gender', o_gender, n_gender FROM v WHERE has_prev AND o_gender <> n_gender
UNION ALL SELECT id, version_id, changed_at, 'department_id', CAST(o_department_id AS VARCHAR), CAST(n_department_id AS VARCHAR) FROM v WHERE has_prev AND o_department_id <> n_department_id
"""

# The same, with null equal to null and different from any value.
EMPLOYEE_HISTORY_CHANGES_NULL_SAFE_SQL = EMPLOYEE_HISTORY_CHANGES_SQL.replace(" <> ", " IS DISTINCT FROM ")

# Events keeping their key, one row per changed field, repeated deliveries once.
FEED_FIELD_CHANGES_SQL = """
WITH e AS (SELECT * FROM employee_feed WHERE before.id = after.id)
SELECT DISTINCT * FROM (
  SELECT change_id, after.id AS id, modified_at, 'name' AS field, before.name AS old_value, after.name AS new_value FROM e WHERE before.name <> after.name
  UNION ALL SELECT change_id, after.id, modified_at, 'salary', CAST(before.salary AS VARCHAR), CAST(after.salary AS VARCHAR) FROM e WHERE before.salary <> after.salary
  UNION ALL SELECT change_id, after.id, modified_at, 'gender', before.gender, after.gender FROM e WHERE before.gender <> after.gender
  UNION ALL SELECT change_id, after.id, modified_at, 'department_id', CAST(before.department_id AS VARCHAR), CAST(after.department_id AS VARCHAR) FROM e WHERE before.department_id <> after.department_id
) c
"""

# Each id's last event decides: its new image, or no row if the employee moved away.
FEED_UPSERT_SNAPSHOT_SQL = """
WITH touched AS (
  SELECT before.id AS id, modified_at, change_id, after FROM employee_feed
  UNION ALL SELECT after.id, modified_at, change_id, after FROM employee_feed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, change_id DESC) AS rn FROM touched WHERE id IS NOT NULL
)
SELECT after.id AS id, after.name AS name, after.salary AS salary, after.gender AS gender, after.department_id AS department_id
FROM ranked WHERE rn = 1 AND after.id = id
UNION ALL SELECT id, name, salary, gender, department_id FROM employee WHERE id NOT IN (SELECT id FROM ranked)
"""

# Versions that differ from the one before start a period, which lasts until the next start.
EMPLOYEE_VALIDITY_HISTORY_SQL = """
WITH v AS (
  SELECT id, changed_at, {'a': name, 'b': salary, 'c': gender, 'd': department_id} AS image,
         row_number() OVER (PARTITION BY id, changed_at ORDER BY version_id DESC) AS rn
  FROM employee_versions
),
p AS (
  SELECT id, changed_at, image, lag(image) OVER (PARTITION BY id ORDER BY changed_at) AS before,
         row_number() OVER (PARTITION BY id ORDER BY changed_at) AS place
  FROM v WHERE rn = 1
),
s AS (
  SELECT * FROM p WHERE place = 1 OR image.a IS DISTINCT FROM before.a OR image.b IS DISTINCT FROM before.b
    OR image.c IS DISTINCT FROM before.c OR image.d IS DISTINCT FROM before.d
)
SELECT id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to,
       image.a AS name, image.b AS salary, image.c AS gender, image.d AS department_id
FROM s
"""

# Ids in one snapshot only; equal values held by one gone and one new row make them one move.
EMPLOYEE_UNLOGGED_CHANGES_SQL = """
WITH g AS (SELECT *, count(*) OVER (PARTITION BY name, salary, gender, department_id) AS n FROM employee WHERE id NOT IN (SELECT id FROM employee_new)),
c AS (SELECT *, count(*) OVER (PARTITION BY name, salary, gender, department_id) AS n FROM employee_new WHERE id NOT IN (SELECT id FROM employee)),
m AS (
  SELECT g.id AS old_id, c.id AS new_id, g.name, g.salary, g.gender, g.department_id FROM g JOIN c
  ON g.name IS NOT DISTINCT FROM c.name AND g.salary IS NOT DISTINCT FROM c.salary AND g.gender IS NOT DISTINCT FROM c.gender
    AND g.department_id IS NOT DISTINCT FROM c.department_id
  WHERE g.n = 1 AND c.n = 1
)
SELECT 'moved' AS change, * FROM m
UNION ALL SELECT 'deleted', id, NULL, name, salary, gender, department_id FROM g WHERE id NOT IN (SELECT old_id FROM m)
UNION ALL SELECT 'inserted', NULL, id, name, salary, gender, department_id FROM c WHERE id NOT IN (SELECT new_id FROM m)
"""

# Each field's newest value, or that from before its first change in the faulty month if its last change lies there.
EMPLOYEE_CHANGE_UNDO_SQL = (
    """
WITH v AS (
  SELECT *, lag(true) OVER w AS has_prev, lag(name) OVER w AS o_name, lag(salary) OVER w AS o_salary,
    lag(gender) OVER w AS o_gender, lag(department_id) OVER w AS o_department_id,
    changed_at >= TIMESTAMP '2024-03-01 00:00:00' AND changed_at < TIMESTAMP '2024-04-01 00:00:00' AS faulty
  FROM (SELECT DISTINCT * FROM employee_versions)
  WINDOW w AS (PARTITION BY id ORDER BY changed_at, version_id)
)
SELECT id, """
    + ", ".join(
        f"""
  CASE WHEN last(faulty ORDER BY changed_at, version_id) FILTER (WHERE has_prev AND {c} IS DISTINCT FROM o_{c})
    THEN first(o_{c} ORDER BY changed_at, version_id) FILTER (WHERE has_prev AND {c} IS DISTINCT FROM o_{c} AND faulty)
    ELSE last({c} ORDER BY changed_at, version_id) END AS {c}"""
        for c in EMPLOYEE_WATCHED
    )
    + " FROM v GROUP BY id"
)

# Entries that only the log of versions taken on arrival holds, and those that only the true log holds.
EMPLOYEE_AUDIT_REPAIR_SQL = f"""
WITH arrived AS (
  SELECT *, max(row(changed_at, version_id)) OVER (
    PARTITION BY id ORDER BY loaded_at, version_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM (SELECT DISTINCT * FROM employee_versions)
),
taken AS (SELECT * FROM arrived WHERE newest IS NULL OR row(changed_at, version_id) > newest),
written AS ({EMPLOYEE_HISTORY_CHANGES_SQL.replace("employee_versions", "taken")}),
correct AS ({EMPLOYEE_HISTORY_CHANGES_SQL})
SELECT 'remove' AS action, * FROM (SELECT * FROM written EXCEPT SELECT * FROM correct)
UNION ALL SELECT 'add', * FROM (SELECT * FROM correct EXCEPT SELECT * FROM written)
"""
