"""Parquet layout jobs over the employee tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import new_output_path
from tablewright.sinks import parquet as W
from tablewright.sources.tables import read_table

# Layout limits: files of at most 1,000 rows, Snappy row groups of at most 5,000 rows.
ROWS_PER_FILE = 1000
ROW_GROUP_ROWS = 5000


def parquet_bounded_files(spark: SparkSession, folder: str) -> DataFrame:
    """The employee snapshot written as files of at most 1,000 rows; one row per file."""
    target = new_output_path(spark, "bounded_files")
    W.write_parquet(read_table(spark, folder, "employee"), target, rows_per_file=ROWS_PER_FILE)
    return W.file_row_counts(spark, target)


def parquet_single_file(spark: SparkSession, folder: str) -> DataFrame:
    """The version history written as exactly one data file, read back."""
    target = new_output_path(spark, "single_file")
    W.write_parquet(read_table(spark, folder, "employee_versions"), target, single_file=True)
    return spark.read.parquet(target)


def parquet_row_group_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The version history as Snappy Parquet with row groups of at most 5,000 rows; its layout."""
    target = new_output_path(spark, "row_groups")
    W.write_parquet(
        read_table(spark, folder, "employee_versions"), target, compression="snappy", row_group_rows=ROW_GROUP_ROWS
    )
    return W.row_group_layout(spark, target)


# The version history itself: reading the single written file back gives exactly these rows.
VERSIONS_ROWS_SQL = "SELECT * FROM employee_versions"
