"""Profile jobs over the vehicle-volume fact and the employee tables.

Jobs that store their result replace what ``table`` holds; without a path the table is a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import profile as P
from tablewright.operators import relations as R
from tablewright.session import new_output_path
from tablewright.sources.tables import read_table

VOLUME = "vehicle_volume"
EMPLOYEE = "employee"
VERSIONS = "employee_versions"

# The weekly load date of the volume fact.
LOAD_DATE_COLUMN = "FILE_DATE"
LATE_DAYS = 30


def column_distinct_profile(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Exact distinct and total counts for every volume-fact column, stored as the current profile."""
    profile = P.column_counts(read_table(spark, folder, VOLUME))
    return P.save_profile(profile, table or new_output_path(spark, "column_profile"))


def column_profile_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The volume fact's columns ranked from most to fewest distinct values."""
    return P.rank_columns(P.column_counts(read_table(spark, folder, VOLUME)))


def versions_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the employee version history, repeated deliveries included."""
    return P.column_counts(read_table(spark, folder, VERSIONS))


def column_profile_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the volume fact for each weekly load."""
    return P.column_counts_by(read_table(spark, folder, VOLUME), [LOAD_DATE_COLUMN])


def combination_distinct_profile(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Distinct tuples of every column combination of the employee snapshot, stored."""
    counts = P.combination_counts(read_table(spark, folder, EMPLOYEE))
    return P.save_profile(counts, table or new_output_path(spark, "combination_profile"))


def versions_combination_profile(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Distinct tuples of all 255 column combinations of the version history, stored."""
    counts = P.combination_counts(read_table(spark, folder, VERSIONS))
    return P.save_profile(counts, table or new_output_path(spark, "combination_profile"))


def volume_combination_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tuples of every column and every pair of columns of the volume fact."""
    return P.combination_counts(read_table(spark, folder, VOLUME), max_size=2)


def min_distinct_combination(spark: SparkSession, folder: str) -> DataFrame:
    """The employee column combination with the fewest distinct tuples."""
    return P.min_distinct_combination(P.combination_counts(read_table(spark, folder, EMPLOYEE)))


def candidate_keys_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Minimal column combinations of up to three columns that identify every employee row."""
    return P.candidate_keys(read_table(spark, folder, EMPLOYEE), max_size=3)


def candidate_keys_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Minimal column combinations of up to three columns that identify every volume row."""
    return P.candidate_keys(read_table(spark, folder, VOLUME), max_size=3)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values per volume column, with exact row totals."""
    return P.approx_column_counts(read_table(spark, folder, VOLUME))


def approx_combination_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tuples for all volume column combinations of up to three columns."""
    return P.approx_combination_counts(read_table(spark, folder, VOLUME), max_size=3)


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the volume fact determine which others, and how many rows break each rule."""
    return R.column_dependencies(read_table(spark, folder, VOLUME))


def foreign_key_search(spark: SparkSession, folder: str) -> DataFrame:
    """For each two columns of the same type, whether one could refer to the other."""
    tables = (EMPLOYEE, "employee_new", VERSIONS, VOLUME)
    return R.foreign_keys({t: read_table(spark, folder, t) for t in tables})


def text_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of the volume fact and the version history that are spelled in several ways."""
    found = [
        R.spelling_variants(read_table(spark, folder, t)).select(F.lit(t).alias("table_name"), "*") for t in (VOLUME, VERSIONS)
    ]
    return found[0].unionByName(found[1])


def volume_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of each weekly load reached the warehouse more than 30 days late."""
    delay = F.datediff(F.col("FROM_DB_DATE").cast("date"), LOAD_DATE_COLUMN)
    late = F.col("FROM_DB_DATE") > F.col(LOAD_DATE_COLUMN).cast("timestamp_ntz") + F.expr(f"INTERVAL {LATE_DAYS} DAYS")
    return read_table(spark, folder, VOLUME).groupBy(LOAD_DATE_COLUMN).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(late).alias("late_count"), F.max(delay).alias("max_delay_days")
    )


# Exact distinct non-null values and total rows of each volume-fact column, in table order.
VOLUME_COLUMN_PROFILE_SQL = """
SELECT 'VEHICLE_ID' AS column_name, count(DISTINCT VEHICLE_ID) AS distinct_count, count(*) AS total_count FROM vehicle_volume
UNION ALL SELECT 'SALES_ISO2_COUNTRY_CODE', count(DISTINCT SALES_ISO2_COUNTRY_CODE), count(*) FROM vehicle_volume
UNION ALL SELECT 'VEHICLE_SALES_REGIONAL_ORIGIN', count(DISTINCT VEHICLE_SALES_REGIONAL_ORIGIN), count(*) FROM vehicle_volume
UNION ALL SELECT 'VEHICLE_SALES_LAST_ACTUAL_DATE', count(DISTINCT VEHICLE_SALES_LAST_ACTUAL_DATE), count(*) FROM vehicle_volume
UNION ALL SELECT 'VEHICLE_SALES_FORECAST_PUBLISHED_DATE', count(DISTINCT VEHICLE_SALES_FORECAST_PUBLISHED_DATE), count(*) FROM vehicle_volume
UNION ALL SELECT 'VEHICLE_SALES_MONTHS_IN_MARKET', count(DISTINCT VEHICLE_SALES_MONTHS_IN_MARKET), count(*) FROM vehicle_volume
UNION ALL SELECT 'VEHICLE_SALES_EOS', count(DISTINCT VEHICLE_SALES_EOS), count(*) FROM vehicle_volume
UNION ALL SELECT 'VEHICLE_SALES_SOS', count(DISTINCT VEHICLE_SALES_SOS), count(*) FROM vehicle_volume
UNION ALL SELECT 'VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS', count(DISTINCT VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS), count(*) FROM vehicle_volume
UNION ALL SELECT 'VEHICLE_SALES_PERIOD_DATE', count(DISTINCT VEHICLE_SALES_PERIOD_DATE), count(*) FROM vehicle_volume
UNION ALL SELECT 'VEHICLE_SALES_VOLUME', count(DISTINCT VEHICLE_SALES_VOLUME), count(*) FROM vehicle_volume
UNION ALL SELECT 'FILE_DATE', count(DISTINCT FILE_DATE), count(*) FROM vehicle_volume
UNION ALL SELECT 'FROM_DB_DATE', count(DISTINCT FROM_DB_DATE), count(*) FROM vehicle_volume
UNION ALL SELECT 'TO_DB_DATE', count(DISTINCT TO_DB_DATE), count(*) FROM vehicle_volume
"""

# The same profile ranked by distinct count (descending), then column name.
VOLUME_COLUMN_RANKING_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY distinct_count DESC, column_name) AS INTEGER) AS rank, "
    "column_name, distinct_count, total_count FROM (" + VOLUME_COLUMN_PROFILE_SQL + ") p ORDER BY rank"
)

# Exact distinct non-null values and total rows of each version-history column.
VERSIONS_COLUMN_PROFILE_SQL = """
SELECT 'version_id' AS column_name, count(DISTINCT version_id) AS distinct_count, count(*) AS total_count FROM employee_versions
UNION ALL SELECT 'id', count(DISTINCT id), count(*) FROM employee_versions
UNION ALL SELECT 'changed_at', count(DISTINCT changed_at), count(*) FROM employee_versions
UNION ALL SELECT 'loaded_at', count(DISTINCT loaded_at), count(*) FROM employee_versions
UNION ALL SELECT 'name', count(DISTINCT name), count(*) FROM employee_versions
UNION ALL SELECT 'salary', count(DISTINCT salary), count(*) FROM employee_versions
UNION ALL SELECT 'gender', count(DISTINCT gender), count(*) FROM employee_versions
UNION ALL SELECT 'department_id', count(DISTINCT department_id), count(*) FROM employee_versions
"""

# Per weekly load: exact distinct values of each other volume column and the load's row count.
VOLUME_PROFILE_PER_LOAD_SQL = """
WITH cells AS (
  SELECT FILE_DATE, column_name, value FROM (
    SELECT FILE_DATE,
      CAST(VEHICLE_ID AS VARCHAR) AS VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_REGIONAL_ORIGIN,
      CAST(VEHICLE_SALES_LAST_ACTUAL_DATE AS VARCHAR) AS VEHICLE_SALES_LAST_ACTUAL_DATE,
      CAST(VEHICLE_SALES_FORECAST_PUBLISHED_DATE AS VARCHAR) AS VEHICLE_SALES_FORECAST_PUBLISHED_DATE,
      CAST(VEHICLE_SALES_MONTHS_IN_MARKET AS VARCHAR) AS VEHICLE_SALES_MONTHS_IN_MARKET,
      CAST(VEHICLE_SALES_EOS AS VARCHAR) AS VEHICLE_SALES_EOS, CAST(VEHICLE_SALES_SOS AS VARCHAR) AS VEHICLE_SALES_SOS,
      CAST(VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS AS VARCHAR) AS VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS,
      CAST(VEHICLE_SALES_PERIOD_DATE AS VARCHAR) AS VEHICLE_SALES_PERIOD_DATE,
      CAST(VEHICLE_SALES_VOLUME AS VARCHAR) AS VEHICLE_SALES_VOLUME,
      CAST(FROM_DB_DATE AS VARCHAR) AS FROM_DB_DATE, CAST(TO_DB_DATE AS VARCHAR) AS TO_DB_DATE
    FROM vehicle_volume
  ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_REGIONAL_ORIGIN, VEHICLE_SALES_LAST_ACTUAL_DATE,
    VEHICLE_SALES_FORECAST_PUBLISHED_DATE, VEHICLE_SALES_MONTHS_IN_MARKET, VEHICLE_SALES_EOS, VEHICLE_SALES_SOS,
    VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS, VEHICLE_SALES_PERIOD_DATE, VEHICLE_SALES_VOLUME,
    FROM_DB_DATE, TO_DB_DATE))
),
loads AS (SELECT FILE_DATE, count(*) AS total_count FROM vehicle_volume GROUP BY FILE_DATE)
SELECT c.FILE_DATE, c.column_name, count(DISTINCT c.value) AS distinct_count, l.total_count
FROM cells c JOIN loads l USING (FILE_DATE)
GROUP BY c.FILE_DATE, c.column_name, l.total_count
"""

# Distinct tuples of every non-empty column subset of the employee snapshot: a CUBE gives one
# group per subset and value tuple; groups with a null in a grouped column are not counted.
EMPLOYEE_COMBINATION_PROFILE_SQL = """
WITH g AS (
  SELECT
    list_filter([CASE WHEN GROUPING(id) = 0 THEN 1 END, CASE WHEN GROUPING(name) = 0 THEN 2 END,
                 CASE WHEN GROUPING(salary) = 0 THEN 3 END, CASE WHEN GROUPING(gender) = 0 THEN 4 END,
                 CASE WHEN GROUPING(department_id) = 0 THEN 5 END], lambda x: x IS NOT NULL) AS idx,
    concat_ws(', ', CASE WHEN GROUPING(id) = 0 THEN 'id' END, CASE WHEN GROUPING(name) = 0 THEN 'name' END,
              CASE WHEN GROUPING(salary) = 0 THEN 'salary' END, CASE WHEN GROUPING(gender) = 0 THEN 'gender' END,
              CASE WHEN GROUPING(department_id) = 0 THEN 'department_id' END) AS combination_name,
    (GROUPING(id) = 1 OR id IS NOT NULL) AND (GROUPING(name) = 1 OR name IS NOT NULL)
      AND (GROUPING(salary) = 1 OR salary IS NOT NULL) AND (GROUPING(gender) = 1 OR gender IS NOT NULL)
      AND (GROUPING(department_id) = 1 OR department_id IS NOT NULL) AS complete
  FROM employee
  GROUP BY CUBE (id, name, salary, gender, department_id)
)
SELECT CAST(row_number() OVER (ORDER BY len(idx), idx) AS INTEGER) AS position,
       CAST(len(idx) AS INTEGER) AS size, combination_name,
       count(*) FILTER (WHERE complete) AS distinct_count
FROM g WHERE len(idx) > 0
GROUP BY idx, combination_name
"""

# The subset with the fewest distinct tuples; the earliest in the listing wins a tie.
EMPLOYEE_MIN_COMBINATION_SQL = (
    "SELECT combination_name, position, distinct_count FROM (" + EMPLOYEE_COMBINATION_PROFILE_SQL + ") c "
    "ORDER BY distinct_count, position LIMIT 1"
)

# The same CUBE count over the eight columns of the version history (255 subsets).
VERSIONS_COMBINATION_PROFILE_SQL = """
WITH g AS (
  SELECT
    list_filter([CASE WHEN GROUPING(version_id) = 0 THEN 1 END, CASE WHEN GROUPING(id) = 0 THEN 2 END,
                 CASE WHEN GROUPING(changed_at) = 0 THEN 3 END, CASE WHEN GROUPING(loaded_at) = 0 THEN 4 END,
                 CASE WHEN GROUPING(name) = 0 THEN 5 END, CASE WHEN GROUPING(salary) = 0 THEN 6 END,
                 CASE WHEN GROUPING(gender) = 0 THEN 7 END, CASE WHEN GROUPING(department_id) = 0 THEN 8 END],
                lambda x: x IS NOT NULL) AS idx,
    concat_ws(', ', CASE WHEN GROUPING(version_id) = 0 THEN 'version_id' END, CASE WHEN GROUPING(id) = 0 THEN 'id' END,
              CASE WHEN GROUPING(changed_at) = 0 THEN 'changed_at' END, CASE WHEN GROUPING(loaded_at) = 0 THEN 'loaded_at' END,
              CASE WHEN GROUPING(name) = 0 THEN 'name' END, CASE WHEN GROUPING(salary) = 0 THEN 'salary' END,
              CASE WHEN GROUPING(gender) = 0 THEN 'gender' END,
              CASE WHEN GROUPING(department_id) = 0 THEN 'department_id' END) AS combination_name,
    (GROUPING(version_id) = 1 OR version_id IS NOT NULL) AND (GROUPING(id) = 1 OR id IS NOT NULL)
      AND (GROUPING(changed_at) = 1 OR changed_at IS NOT NULL) AND (GROUPING(loaded_at) = 1 OR loaded_at IS NOT NULL)
      AND (GROUPING(name) = 1 OR name IS NOT NULL) AND (GROUPING(salary) = 1 OR salary IS NOT NULL)
      AND (GROUPING(gender) = 1 OR gender IS NOT NULL)
      AND (GROUPING(department_id) = 1 OR department_id IS NOT NULL) AS complete
  FROM employee_versions
  GROUP BY CUBE (version_id, id, changed_at, loaded_at, name, salary, gender, department_id)
)
SELECT CAST(row_number() OVER (ORDER BY len(idx), idx) AS INTEGER) AS position,
       CAST(len(idx) AS INTEGER) AS size, combination_name,
       count(*) FILTER (WHERE complete) AS distinct_count
FROM g WHERE len(idx) > 0
GROUP BY idx, combination_name
"""

# Singles and pairs of volume columns: each row's cells as text (one column's text is as
# distinct as its values), paired within the row; pairs with no complete row count zero.
VOLUME_PAIR_PROFILE_SQL = """
WITH cols(ci, column_name) AS (VALUES
  (1, 'VEHICLE_ID'), (2, 'SALES_ISO2_COUNTRY_CODE'), (3, 'VEHICLE_SALES_REGIONAL_ORIGIN'),
  (4, 'VEHICLE_SALES_LAST_ACTUAL_DATE'), (5, 'VEHICLE_SALES_FORECAST_PUBLISHED_DATE'),
  (6, 'VEHICLE_SALES_MONTHS_IN_MARKET'), (7, 'VEHICLE_SALES_EOS'), (8, 'VEHICLE_SALES_SOS'),
  (9, 'VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS'), (10, 'VEHICLE_SALES_PERIOD_DATE'),
  (11, 'VEHICLE_SALES_VOLUME'), (12, 'FILE_DATE'), (13, 'FROM_DB_DATE'), (14, 'TO_DB_DATE')),
rows AS (SELECT row_number() OVER () AS rid, * FROM vehicle_volume),
cells AS (
  SELECT rid, column_name, value FROM (
    SELECT rid,
      CAST(VEHICLE_ID AS VARCHAR) AS VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_REGIONAL_ORIGIN,
      CAST(VEHICLE_SALES_LAST_ACTUAL_DATE AS VARCHAR) AS VEHICLE_SALES_LAST_ACTUAL_DATE,
      CAST(VEHICLE_SALES_FORECAST_PUBLISHED_DATE AS VARCHAR) AS VEHICLE_SALES_FORECAST_PUBLISHED_DATE,
      CAST(VEHICLE_SALES_MONTHS_IN_MARKET AS VARCHAR) AS VEHICLE_SALES_MONTHS_IN_MARKET,
      CAST(VEHICLE_SALES_EOS AS VARCHAR) AS VEHICLE_SALES_EOS, CAST(VEHICLE_SALES_SOS AS VARCHAR) AS VEHICLE_SALES_SOS,
      CAST(VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS AS VARCHAR) AS VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS,
      CAST(VEHICLE_SALES_PERIOD_DATE AS VARCHAR) AS VEHICLE_SALES_PERIOD_DATE,
      CAST(VEHICLE_SALES_VOLUME AS VARCHAR) AS VEHICLE_SALES_VOLUME, CAST(FILE_DATE AS VARCHAR) AS FILE_DATE,
      CAST(FROM_DB_DATE AS VARCHAR) AS FROM_DB_DATE, CAST(TO_DB_DATE AS VARCHAR) AS TO_DB_DATE
    FROM rows
  ) UNPIVOT (value FOR column_name IN (
    VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_REGIONAL_ORIGIN, VEHICLE_SALES_LAST_ACTUAL_DATE,
    VEHICLE_SALES_FORECAST_PUBLISHED_DATE, VEHICLE_SALES_MONTHS_IN_MARKET, VEHICLE_SALES_EOS, VEHICLE_SALES_SOS,
    VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS, VEHICLE_SALES_PERIOD_DATE, VEHICLE_SALES_VOLUME,
    FILE_DATE, FROM_DB_DATE, TO_DB_DATE))
),
numbered AS (SELECT c.rid, k.ci, c.value FROM cells c JOIN cols k USING (column_name)),
subsets AS (
  SELECT [a.ci] AS idx, a.column_name AS combination_name FROM cols a
  UNION ALL
  SELECT [a.ci, b.ci], a.column_name || ', ' || b.column_name FROM cols a JOIN cols b ON a.ci < b.ci
),
counts AS (
  SELECT [ci] AS idx, count(DISTINCT value) AS n FROM numbered GROUP BY ci
  UNION ALL
  SELECT [x.ci, y.ci], count(DISTINCT (x.value, y.value))
  FROM numbered x JOIN numbered y ON x.rid = y.rid AND x.ci < y.ci GROUP BY x.ci, y.ci
)
SELECT CAST(row_number() OVER (ORDER BY len(s.idx), s.idx) AS INTEGER) AS position,
       CAST(len(s.idx) AS INTEGER) AS size, s.combination_name, coalesce(c.n, 0) AS distinct_count
FROM subsets s LEFT JOIN counts c USING (idx)
"""

# Minimal subsets of at most three employee columns whose complete tuples are all different.
EMPLOYEE_CANDIDATE_KEYS_SQL = """
WITH cols(ci, column_name) AS (VALUES (1, 'id'), (2, 'name'), (3, 'salary'), (4, 'gender'), (5, 'department_id')),
rows AS (SELECT row_number() OVER () AS rid, * FROM employee),
cells AS (
  SELECT rid, column_name, value FROM (
    SELECT rid, CAST(id AS VARCHAR) AS id, name, CAST(salary AS VARCHAR) AS salary, gender,
           CAST(department_id AS VARCHAR) AS department_id FROM rows
  ) UNPIVOT (value FOR column_name IN (id, name, salary, gender, department_id))
),
numbered AS (SELECT c.rid, k.ci, c.value FROM cells c JOIN cols k USING (column_name)),
total AS (SELECT count(*) AS n FROM employee),
counts AS (
  SELECT [ci] AS idx, count(DISTINCT value) AS n FROM numbered GROUP BY ci
  UNION ALL
  SELECT [x.ci, y.ci], count(DISTINCT (x.value, y.value))
  FROM numbered x JOIN numbered y ON x.rid = y.rid AND x.ci < y.ci GROUP BY x.ci, y.ci
  UNION ALL
  SELECT [x.ci, y.ci, z.ci], count(DISTINCT (x.value, y.value, z.value))
  FROM numbered x JOIN numbered y ON x.rid = y.rid AND x.ci < y.ci
                  JOIN numbered z ON z.rid = x.rid AND y.ci < z.ci
  GROUP BY x.ci, y.ci, z.ci
),
keys AS (SELECT idx FROM counts, total WHERE counts.n = total.n AND total.n > 0),
minimal AS (
  SELECT k.idx FROM keys k
  WHERE NOT EXISTS (SELECT 1 FROM keys s WHERE len(s.idx) < len(k.idx) AND list_has_all(k.idx, s.idx))
)
SELECT string_agg(c.column_name, ', ' ORDER BY c.ci) AS combination_name, CAST(len(m.idx) AS INTEGER) AS size
FROM minimal m, unnest(m.idx) AS u(ci) JOIN cols c ON c.ci = u.ci
GROUP BY m.idx
"""

# Minimal subsets of at most three volume columns whose complete tuples are all different and
# as many as the table's rows (exact repeated rows rule out every subset).
VOLUME_CANDIDATE_KEYS_SQL = """
WITH cols(ci, column_name) AS (VALUES
  (1, 'VEHICLE_ID'), (2, 'SALES_ISO2_COUNTRY_CODE'), (3, 'VEHICLE_SALES_REGIONAL_ORIGIN'),
  (4, 'VEHICLE_SALES_LAST_ACTUAL_DATE'), (5, 'VEHICLE_SALES_FORECAST_PUBLISHED_DATE'),
  (6, 'VEHICLE_SALES_MONTHS_IN_MARKET'), (7, 'VEHICLE_SALES_EOS'), (8, 'VEHICLE_SALES_SOS'),
  (9, 'VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS'), (10, 'VEHICLE_SALES_PERIOD_DATE'),
  (11, 'VEHICLE_SALES_VOLUME'), (12, 'FILE_DATE'), (13, 'FROM_DB_DATE'), (14, 'TO_DB_DATE')),
rows AS (SELECT row_number() OVER () AS rid, * FROM vehicle_volume),
cells AS (
  SELECT rid, column_name, value FROM (
    SELECT rid,
      CAST(VEHICLE_ID AS VARCHAR) AS VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_REGIONAL_ORIGIN,
      CAST(VEHICLE_SALES_LAST_ACTUAL_DATE AS VARCHAR) AS VEHICLE_SALES_LAST_ACTUAL_DATE,
      CAST(VEHICLE_SALES_FORECAST_PUBLISHED_DATE AS VARCHAR) AS VEHICLE_SALES_FORECAST_PUBLISHED_DATE,
      CAST(VEHICLE_SALES_MONTHS_IN_MARKET AS VARCHAR) AS VEHICLE_SALES_MONTHS_IN_MARKET,
      CAST(VEHICLE_SALES_EOS AS VARCHAR) AS VEHICLE_SALES_EOS, CAST(VEHICLE_SALES_SOS AS VARCHAR) AS VEHICLE_SALES_SOS,
      CAST(VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS AS VARCHAR) AS VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS,
      CAST(VEHICLE_SALES_PERIOD_DATE AS VARCHAR) AS VEHICLE_SALES_PERIOD_DATE,
      CAST(VEHICLE_SALES_VOLUME AS VARCHAR) AS VEHICLE_SALES_VOLUME, CAST(FILE_DATE AS VARCHAR) AS FILE_DATE,
      CAST(FROM_DB_DATE AS VARCHAR) AS FROM_DB_DATE, CAST(TO_DB_DATE AS VARCHAR) AS TO_DB_DATE
    FROM rows
  ) UNPIVOT (value FOR column_name IN (
    VEHICLE_ID, SALES_ISO2_COUNTRY_CODE, VEHICLE_SALES_REGIONAL_ORIGIN, VEHICLE_SALES_LAST_ACTUAL_DATE,
    VEHICLE_SALES_FORECAST_PUBLISHED_DATE, VEHICLE_SALES_MONTHS_IN_MARKET, VEHICLE_SALES_EOS, VEHICLE_SALES_SOS,
    VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS, VEHICLE_SALES_PERIOD_DATE, VEHICLE_SALES_VOLUME,
    FILE_DATE, FROM_DB_DATE, TO_DB_DATE))
),
numbered AS (SELECT c.rid, k.ci, c.value FROM cells c JOIN cols k USING (column_name)),
total AS (SELECT count(*) AS n FROM vehicle_volume),
counts AS (
  SELECT [ci] AS idx, count(DISTINCT value) AS n FROM numbered GROUP BY ci
  UNION ALL
  SELECT [x.ci, y.ci], count(DISTINCT (x.value, y.value))
  FROM numbered x JOIN numbered y ON x.rid = y.rid AND x.ci < y.ci GROUP BY x.ci, y.ci
  UNION ALL
  SELECT [x.ci, y.ci, z.ci], count(DISTINCT (x.value, y.value, z.value))
  FROM numbered x JOIN numbered y ON x.rid = y.rid AND x.ci < y.ci
                  JOIN numbered z ON z.rid = x.rid AND y.ci < z.ci
  GROUP BY x.ci, y.ci, z.ci
),
keys AS (SELECT idx FROM counts, total WHERE counts.n = total.n AND total.n > 0),
minimal AS (
  SELECT k.idx FROM keys k
  WHERE NOT EXISTS (SELECT 1 FROM keys s WHERE len(s.idx) < len(k.idx) AND list_has_all(k.idx, s.idx))
)
SELECT string_agg(c.column_name, ', ' ORDER BY c.ci) AS combination_name, CAST(len(m.idx) AS INTEGER) AS size
FROM minimal m, unnest(m.idx) AS u(ci) JOIN cols c ON c.ci = u.ci
GROUP BY m.idx
"""

VOLUME_COLUMNS = (
    "VEHICLE_ID", "SALES_ISO2_COUNTRY_CODE", "VEHICLE_SALES_REGIONAL_ORIGIN", "VEHICLE_SALES_LAST_ACTUAL_DATE",
    "VEHICLE_SALES_FORECAST_PUBLISHED_DATE", "VEHICLE_SALES_MONTHS_IN_MARKET", "VEHICLE_SALES_EOS", "VEHICLE_SALES_SOS",
    "VEHICLE_SALES_VEHICLE_LIFE_CYCLE_IN_MONTHS", "VEHICLE_SALES_PERIOD_DATE", "VEHICLE_SALES_VOLUME", "FILE_DATE",
    "FROM_DB_DATE", "TO_DB_DATE",
)

# Rows of a determinant value beyond those with its most frequent dependent value.
COLUMN_DEPENDENCIES_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS determinant, '{b}' AS dependent, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
  CAST(coalesce(sum(n - most), 0) AS BIGINT) AS violating_rows
FROM (SELECT v, sum(n) AS n, max(n) AS most FROM (
  SELECT {a} AS v, {b}, count(*) AS n FROM vehicle_volume WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 1, 2) GROUP BY v)"""
    for a in VOLUME_COLUMNS
    for b in VOLUME_COLUMNS
    if a != b
)

# Spellings that agree in lower case without outer spaces, with the commonest of each text.
TEXT_SPELLING_VARIANTS_SQL = """
WITH t AS (
  SELECT 'vehicle_volume' AS table_name, 'SALES_ISO2_COUNTRY_CODE' AS column_name, SALES_ISO2_COUNTRY_CODE AS value FROM vehicle_volume
  UNION ALL SELECT 'vehicle_volume', 'VEHICLE_SALES_REGIONAL_ORIGIN', VEHICLE_SALES_REGIONAL_ORIGIN FROM vehicle_volume
  UNION ALL SELECT 'employee_versions', 'name', name FROM employee_versions
  UNION ALL SELECT 'employee_versions', 'gender', gender FROM employee_versions
),
c AS (SELECT *, lower(trim(value, ' ')) AS text, count(*) AS row_count FROM t WHERE value IS NOT NULL GROUP BY ALL),
p AS (
  SELECT *, first_value(value) OVER (PARTITION BY table_name, column_name, text ORDER BY row_count DESC, value) AS proposed_value,
         count(*) OVER (PARTITION BY table_name, column_name, text) AS spellings
  FROM c
)
SELECT table_name, column_name, value, row_count, proposed_value FROM p WHERE spellings > 1
"""

# Rows of each load that arrived more than 30 days after it.
VOLUME_LATE_ROWS_SQL = """
SELECT FILE_DATE, count(*) AS row_count, count(*) FILTER (WHERE FROM_DB_DATE > FILE_DATE + INTERVAL 30 DAYS) AS late_count,
       CAST(max(date_diff('day', FILE_DATE, CAST(FROM_DB_DATE AS DATE))) AS INTEGER) AS max_delay_days
FROM vehicle_volume GROUP BY FILE_DATE
"""
