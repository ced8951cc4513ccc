"""Export jobs: the volume fact and employee tables as JSON records and 2,000-record chunks.

Jobs that store chunks append them to the table at ``documents``; without a path it is a new one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.jobs.audit import VOLUME_KEY, VOLUME_LOAD_COLUMNS
from tablewright.operators import export as E
from tablewright.operators import mapping as M
from tablewright.session import new_output_path
from tablewright.sinks.versions import write_version
from tablewright.sources.tables import read_table

log = logging.getLogger(__name__)

VOLUME = "vehicle_volume"
ORDER_COLUMN = "VEHICLE_ID"
# The weekly load exported by the static export and its preview.
EXPORT_LOAD_DATE = "2023-12-13"
CHUNK_SIZE = 2000
PREVIEW_ROWS = 5

# Columns of the volume fact.
VOLUME_SCHEMA = (
    T.StructType()
    .add("VEHICLE_ID", T.LongType())
    .add("SALES_ISO2_COUNTRY_CODE", T.StringType())
    .add("VEHICLE_SALES_REGIONAL_ORIGIN", T.StringType())
    .add("VEHICLE_SALES_LAST_ACTUAL_DATE", T.DateType())
    .add("VEHICLE_SALES_FORECAST_PUBLISHED_DATE", T.DateType())
    .add("VEHICLE_SALES_MONTHS_IN_MARKET", T.IntegerType())
    .add("VEHICLE_SALES_EOS", T.DateType())
    .add("VEHICLE_SALES_SOS", T.DateType())
    .add("VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS", T.IntegerType())
    .add("VEHICLE_SALES_PERIOD_DATE", T.DateType())
    .add("VEHICLE_SALES_VOLUME", T.LongType())
    .add("FILE_DATE", T.DateType())
    .add("FROM_DB_DATE", T.TimestampNTZType())
    .add("TO_DB_DATE", T.TimestampNTZType())
)

# Tables the export dictionary may name.
KNOWN_TABLES = (
    "vehicle_volume",
    "employee",
    "employee_new",
    "employee_versions",
    "employee_feed",
    "mapping_dictionary",
    "csv_lines",
)


def _volume(spark: SparkSession, folder: str, load_date: str | None = None) -> DataFrame:
    volume = read_table(spark, folder, VOLUME)
    return volume if load_date is None else volume.where(F.col("FILE_DATE") == F.lit(load_date).cast("date"))


def rows_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee row as one JSON object that keeps null fields."""
    return E.rows_to_json(read_table(spark, folder, "employee"), keep=["id"])


def vehicle_top_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five records of one weekly load by vehicle id: the export's preview."""
    return E.top_records(E.rows_to_json(_volume(spark, folder, EXPORT_LOAD_DATE), keep=[ORDER_COLUMN]), ORDER_COLUMN, PREVIEW_ROWS)


def assign_export_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every volume row numbered in export order, with its 2,000-record chunk."""
    return E.numbered_records(_volume(spark, folder), ORDER_COLUMN, CHUNK_SIZE)


def json_chunks_all(spark: SparkSession, folder: str) -> DataFrame:
    """The whole volume fact as JSON arrays of 2,000 records in vehicle order."""
    return E.row_chunks(_volume(spark, folder), ORDER_COLUMN, CHUNK_SIZE)


def static_json_export(spark: SparkSession, folder: str, documents: str | None = None) -> DataFrame:
    """One weekly load exported in chunks and appended to the document table; returns the chunks."""
    chunks = E.row_chunks(_volume(spark, folder, EXPORT_LOAD_DATE), ORDER_COLUMN, CHUNK_SIZE)
    chunks = chunks.checkpoint(eager=True)
    E.append_documents(chunks, documents or new_output_path(spark, "documents"))
    return chunks


def append_json_documents(spark: SparkSession, folder: str, documents: str | None = None) -> DataFrame:
    """One weekly load exported in chunks and appended to the document table; returns the table."""
    chunks = E.row_chunks(_volume(spark, folder, EXPORT_LOAD_DATE), ORDER_COLUMN, CHUNK_SIZE)
    table = documents or new_output_path(spark, "documents")
    E.append_documents(chunks, table)
    return spark.read.parquet(table)


def _dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mapping_dictionary")


def mapping_for_table(spark: SparkSession, folder: str) -> DataFrame:
    """The one dictionary row of the volume fact; fails unless exactly one row matches."""
    return M.mapping_for(_dictionary(spark, folder), VOLUME)


def mapping_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every dictionary row's field list flattened to one row per mapped field."""
    return M.mapping_fields(_dictionary(spark, folder))


def _known_columns(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    return {name: read_table(spark, folder, name).columns for name in KNOWN_TABLES}


def mapping_dictionary_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every dictionary row's problems, one row each, before any export runs."""
    return M.mapping_problems(_dictionary(spark, folder), _known_columns(spark, folder))


def mapped_json_export(spark: SparkSession, folder: str, documents: str | None = None) -> DataFrame:
    """The volume fact exported with member names from the dictionary; chunks also appended."""
    chunks = M.mapped_json_chunks(read_table(spark, folder, VOLUME), _dictionary(spark, folder), VOLUME)
    chunks = chunks.checkpoint(eager=True)
    E.append_documents(chunks, documents or new_output_path(spark, "documents"))
    return chunks


def mapped_export_all(spark: SparkSession, folder: str, documents: str | None = None) -> DataFrame:
    """The dictionary-driven export of every valid dictionary row, in one job.

    Invalid rows are skipped and logged.  Returns ``table_name, chunk_id, record_count,
    payload``; the chunks are also appended to the document table.
    """
    dictionary = _dictionary(spark, folder)
    problems = M.mapping_problems(dictionary, _known_columns(spark, folder)).collect()
    for p in problems:
        log.warning("skipping dictionary row %s / %s: %s", p["table_name"], p["batch_run_id"], p["problem"])
    invalid = {(p["table_name"], p["batch_run_id"]) for p in problems}
    # The dictionary is metadata, one row per exported table.
    valid = [r for r in dictionary.collect() if (r["table_name"], r["batch_run_id"]) not in invalid]
    if not valid:
        return spark.createDataFrame([], "table_name string, chunk_id bigint, record_count int, payload string")
    tables = {r["table_name"]: read_table(spark, folder, r["table_name"]) for r in valid}
    result = M.mapped_exports(tables, valid, CHUNK_SIZE).checkpoint(eager=True)
    E.append_documents(result, documents or new_output_path(spark, "documents"))
    return result


def volume_delta_export(spark: SparkSession, folder: str, documents: str | None = None) -> DataFrame:
    """For each weekly load the forecasts that are new or changed since they were last delivered.

    The chunks are also appended to the document table.
    """
    delta = E.new_or_changed(read_table(spark, folder, VOLUME), VOLUME_KEY, VOLUME_LOAD_COLUMNS)
    chunks = E.grouped_chunks(delta, "FILE_DATE", ORDER_COLUMN, CHUNK_SIZE)
    chunks = chunks.checkpoint(eager=True)
    E.append_documents(chunks, documents or new_output_path(spark, "documents"))
    return chunks


def import_volume_documents(spark: SparkSession, documents: str, dictionary: DataFrame) -> DataFrame:
    """The volume rows that the document table at ``documents`` holds, typed by the dictionary in reverse."""
    return M.import_documents(spark.read.parquet(documents), dictionary, VOLUME, VOLUME_SCHEMA)


def load_dictionary(dictionary: DataFrame, table: str) -> DataFrame:
    """A dictionary held as JSON stored as the newest version of the typed dictionary table."""
    return dictionary.sparkSession.read.parquet(write_version(M.typed_dictionary(dictionary, ids_as_json=True), table))


# The JSON record of a volume row: members in code point order, nulls kept,
# timestamps with milliseconds.
VOLUME_RECORD_SQL = """json_object(
  'FILE_DATE', FILE_DATE,
  'FROM_DB_DATE', strftime(FROM_DB_DATE, '%Y-%m-%d %H:%M:%S.%g'),
  'SALES_ISO2_COUNTRY_CODE', SALES_ISO2_COUNTRY_CODE,
  'TO_DB_DATE', strftime(TO_DB_DATE, '%Y-%m-%d %H:%M:%S.%g'),
  'VEHICLE_ID', VEHICLE_ID,
  'VEHICLE_SALES_EOS', VEHICLE_SALES_EOS,
  'VEHICLE_SALES_FORECAST_PUBLISHED_DATE', VEHICLE_SALES_FORECAST_PUBLISHED_DATE,
  'VEHICLE_SALES_LAST_ACTUAL_DATE', VEHICLE_SALES_LAST_ACTUAL_DATE,
  'VEHICLE_SALES_MONTHS_IN_MARKET', VEHICLE_SALES_MONTHS_IN_MARKET,
  'VEHICLE_SALES_PERIOD_DATE', VEHICLE_SALES_PERIOD_DATE,
  'VEHICLE_SALES_REGIONAL_ORIGIN', VEHICLE_SALES_REGIONAL_ORIGIN,
  'VEHICLE_SALES_SOS', VEHICLE_SALES_SOS,
  'VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS', VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS,
  'VEHICLE_SALES_VOLUME', VEHICLE_SALES_VOLUME)::VARCHAR"""

# Each employee row as a JSON record.
EMPLOYEE_RECORDS_SQL = """
SELECT id, json_object('department_id', department_id, 'gender', gender, 'id', id, 'name', name,
                       'salary', salary)::VARCHAR AS record
FROM employee
"""

# All volume rows numbered by vehicle id, then record text, with their chunk.
ASSIGN_EXPORT_CHUNKS_SQL = f"""
WITH r AS (SELECT VEHICLE_ID, {VOLUME_RECORD_SQL} AS record FROM vehicle_volume),
n AS (SELECT VEHICLE_ID, record, row_number() OVER (ORDER BY VEHICLE_ID, record) AS row_num FROM r)
SELECT VEHICLE_ID, record, row_num, (row_num - 1) // 2000 AS chunk_id FROM n
"""

# Chunks of 2,000 records of the whole volume fact.
JSON_CHUNKS_ALL_SQL = f"""
WITH r AS (SELECT VEHICLE_ID, {VOLUME_RECORD_SQL} AS record FROM vehicle_volume),
n AS (SELECT record, row_number() OVER (ORDER BY VEHICLE_ID, record) AS row_num FROM r)
SELECT (row_num - 1) // 2000 AS chunk_id, CAST(count(*) AS INTEGER) AS record_count,
       '[' || string_agg(record, ',' ORDER BY row_num) || ']' AS payload
FROM n GROUP BY (row_num - 1) // 2000
"""

# Chunks of the 2023-12-13 load only.
STATIC_JSON_EXPORT_SQL = f"""
WITH r AS (SELECT VEHICLE_ID, {VOLUME_RECORD_SQL} AS record FROM vehicle_volume WHERE FILE_DATE = DATE '2023-12-13'),
n AS (SELECT record, row_number() OVER (ORDER BY VEHICLE_ID, record) AS row_num FROM r)
SELECT (row_num - 1) // 2000 AS chunk_id, CAST(count(*) AS INTEGER) AS record_count,
       '[' || string_agg(record, ',' ORDER BY row_num) || ']' AS payload
FROM n GROUP BY (row_num - 1) // 2000
"""

# The first five records of the 2023-12-13 load.
VEHICLE_TOP_ROWS_SQL = f"""
WITH r AS (SELECT VEHICLE_ID, {VOLUME_RECORD_SQL} AS record FROM vehicle_volume WHERE FILE_DATE = DATE '2023-12-13')
SELECT CAST(row_number() OVER (ORDER BY VEHICLE_ID, record) AS INTEGER) AS row_num, VEHICLE_ID, record
FROM r ORDER BY VEHICLE_ID, record LIMIT 5
"""

# Per load, records that are the first of their series or differ from the row before, in chunks.
VOLUME_DELTA_EXPORT_SQL = f"""
WITH v AS (
  SELECT *, {{'a': SALES_ISO2_COUNTRY_CODE, 'b': VEHICLE_SALES_REGIONAL_ORIGIN, 'c': VEHICLE_SALES_LAST_ACTUAL_DATE,
    'd': VEHICLE_SALES_FORECAST_PUBLISHED_DATE, 'e': VEHICLE_SALES_MONTHS_IN_MARKET, 'f': VEHICLE_SALES_EOS, 'g': VEHICLE_SALES_SOS,
    'h': VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS, 'i': VEHICLE_SALES_VOLUME}}::VARCHAR AS image
  FROM vehicle_volume
),
p AS (
  SELECT *, lag(image) OVER (
    PARTITION BY VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_PERIOD_DATE
    ORDER BY FILE_DATE, FROM_DB_DATE, TO_DB_DATE NULLS FIRST, VEHICLE_SALES_REGIONAL_ORIGIN NULLS FIRST,
      VEHICLE_SALES_LAST_ACTUAL_DATE NULLS FIRST, VEHICLE_SALES_FORECAST_PUBLISHED_DATE NULLS FIRST,
      VEHICLE_SALES_MONTHS_IN_MARKET NULLS FIRST, VEHICLE_SALES_EOS NULLS FIRST, VEHICLE_SALES_SOS NULLS FIRST,
      VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS NULLS FIRST, VEHICLE_SALES_VOLUME NULLS FIRST) AS before
  FROM v
),
r AS (SELECT FILE_DATE, VEHICLE_ID, {VOLUME_RECORD_SQL} AS record FROM p WHERE before IS NULL OR before <> image),
n AS (SELECT FILE_DATE, record, row_number() OVER (PARTITION BY FILE_DATE ORDER BY VEHICLE_ID, record) AS row_num FROM r)
SELECT FILE_DATE, (row_num - 1) // 2000 AS chunk_id, CAST(count(*) AS INTEGER) AS record_count,
       '[' || string_agg(record, ',' ORDER BY row_num) || ']' AS payload
FROM n GROUP BY FILE_DATE, (row_num - 1) // 2000
"""

# The volume fact's dictionary row.
MAPPING_FOR_TABLE_SQL = "SELECT * FROM mapping_dictionary WHERE table_name = 'vehicle_volume'"

# Dictionary field lists flattened, positions from 1.
MAPPING_FIELDS_SQL = """
SELECT d.table_name, d.batch_run_id, CAST(s.i AS INTEGER) AS position,
       d.mapping[s.i].target_field AS target_field, d.mapping[s.i].source_field AS source_field
FROM (SELECT * FROM mapping_dictionary WHERE mapping IS NOT NULL AND len(mapping) > 0) d,
     LATERAL (SELECT unnest(range(1, len(d.mapping) + 1)) AS i) s
"""

# Problems of each dictionary row; known tables and their columns come from the catalog.
MAPPING_DICTIONARY_CHECK_SQL = """
WITH known AS (
  SELECT table_name, list(column_name) AS cols FROM duckdb_columns()
  WHERE table_name IN ('vehicle_volume', 'employee', 'employee_new', 'employee_versions', 'employee_feed',
                       'mapping_dictionary', 'csv_lines')
  GROUP BY table_name
),
d AS (
  SELECT m.*, count(*) OVER (PARTITION BY m.table_name) AS shared, k.cols,
         list_filter(list_transform(coalesce(m.mapping, []), lambda p: p.target_field), lambda t: t IS NOT NULL) AS targets
  FROM mapping_dictionary m LEFT JOIN known k ON k.table_name = m.table_name
)
SELECT table_name, batch_run_id, 'duplicate_table' AS problem FROM d WHERE shared > 1
UNION ALL SELECT table_name, batch_run_id, 'unknown_table' FROM d WHERE cols IS NULL
UNION ALL SELECT table_name, batch_run_id, 'no_mapping' FROM d WHERE mapping IS NULL OR len(mapping) = 0
UNION ALL SELECT table_name, batch_run_id, 'null_field' FROM d
  WHERE len(list_filter(coalesce(mapping, []), lambda p: p.target_field IS NULL OR p.source_field IS NULL)) > 0
UNION ALL SELECT table_name, batch_run_id, 'unknown_source_field' FROM d
  WHERE cols IS NOT NULL AND len(list_filter(coalesce(mapping, []),
        lambda p: p.source_field IS NOT NULL AND NOT list_contains(cols, p.source_field))) > 0
UNION ALL SELECT table_name, batch_run_id, 'repeated_target_field' FROM d WHERE len(list_distinct(targets)) < len(targets)
UNION ALL SELECT table_name, batch_run_id, 'reserved_target_field' FROM d
  WHERE len(list_filter(coalesce(mapping, []), lambda p: p.target_field IN ('batch', 'batchRun'))) > 0
"""

_VOLUME_MAPPED_RECORD_SQL = """json_object(
  'batch', json_object('id', m.batch_id), 'batchRun', json_object('id', m.batch_run_id),
  'fileDate', v.FILE_DATE,
  'fromDbDate', strftime(v.FROM_DB_DATE, '%Y-%m-%d %H:%M:%S.%g'),
  'id', v.VEHICLE_ID,
  'salesIso2CountryCode', v.SALES_ISO2_COUNTRY_CODE,
  'toDbDate', strftime(v.TO_DB_DATE, '%Y-%m-%d %H:%M:%S.%g'),
  'vehicleSalesEos', v.VEHICLE_SALES_EOS,
  'vehicleSalesForecastPublishedDate', v.VEHICLE_SALES_FORECAST_PUBLISHED_DATE,
  'vehicleSalesLastActualDate', v.VEHICLE_SALES_LAST_ACTUAL_DATE,
  'vehicleSalesMonthsInMarket', v.VEHICLE_SALES_MONTHS_IN_MARKET,
  'vehicleSalesPeriodDate', v.VEHICLE_SALES_PERIOD_DATE,
  'vehicleSalesRegionalOrigin', v.VEHICLE_SALES_REGIONAL_ORIGIN,
  'vehicleSalesSos', v.VEHICLE_SALES_SOS,
  'vehicleSalesVehicleLifeCycleInMonths', v.VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS,
  'vehicleSalesVolume', v.VEHICLE_SALES_VOLUME)::VARCHAR"""

# The volume fact with the member names of its dictionary row and the batch objects.
MAPPED_JSON_EXPORT_SQL = f"""
WITH r AS (
  SELECT v.VEHICLE_ID AS k, {_VOLUME_MAPPED_RECORD_SQL} AS record
  FROM vehicle_volume v, (SELECT * FROM mapping_dictionary WHERE table_name = 'vehicle_volume') m
),
n AS (SELECT record, row_number() OVER (ORDER BY k, record) AS row_num FROM r)
SELECT (row_num - 1) // 2000 AS chunk_id, CAST(count(*) AS INTEGER) AS record_count,
       '[' || string_agg(record, ',' ORDER BY row_num) || ']' AS payload
FROM n GROUP BY (row_num - 1) // 2000
"""

# The exports of the three valid dictionary rows, each numbered by its first mapped column.
MAPPED_EXPORT_ALL_SQL = f"""
WITH r AS (
  SELECT 'vehicle_volume' AS table_name, v.VEHICLE_ID AS k, {_VOLUME_MAPPED_RECORD_SQL} AS record
  FROM vehicle_volume v, (SELECT * FROM mapping_dictionary WHERE table_name = 'vehicle_volume') m
  UNION ALL
  SELECT 'employee', e.id, json_object(
    'batch', json_object('id', m.batch_id), 'batchRun', json_object('id', m.batch_run_id),
    'departmentId', e.department_id, 'employeeId', e.id, 'fullName', e.name, 'gender', e.gender,
    'salary', e.salary)::VARCHAR
  FROM employee e, (SELECT * FROM mapping_dictionary WHERE table_name = 'employee') m
  UNION ALL
  SELECT 'employee_versions', e.version_id, json_object(
    'batch', json_object('id', m.batch_id), 'batchRun', json_object('id', m.batch_run_id),
    'changedAt', strftime(e.changed_at, '%Y-%m-%d %H:%M:%S.%g'), 'departmentId', e.department_id,
    'employeeId', e.id, 'salary', e.salary, 'versionId', e.version_id)::VARCHAR
  FROM employee_versions e, (SELECT * FROM mapping_dictionary WHERE table_name = 'employee_versions') m
),
n AS (SELECT table_name, record, row_number() OVER (PARTITION BY table_name ORDER BY k, record) AS row_num FROM r)
SELECT table_name, (row_num - 1) // 2000 AS chunk_id, CAST(count(*) AS INTEGER) AS record_count,
       '[' || string_agg(record, ',' ORDER BY row_num) || ']' AS payload
FROM n GROUP BY table_name, (row_num - 1) // 2000
"""
