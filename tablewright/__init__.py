"""tablewright: table profiling, field-level auditing, JSON export and CSV ingest on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's own column
expressions, so Catalyst plans the work: filters and projections reach the Parquet scan,
aggregations combine map-side before they shuffle, and no step gathers a table on the driver.

Families:

* ``operators.profile``  distinct counts per column and per combination of columns.
* ``operators.audit``    one log row for every field that an update changed.
* ``operators.export``   rows as JSON arrays of fixed-size chunks, named by a mapping table.
* ``sources.csv``        CSV files read as strings, in a literal dialect, or with inferred types.
* ``sinks.parquet``      Parquet writers with control over file and row-group size.
* ``streaming``          the same audits, profiles, exports and conversions as streams.
* ``jobs``               ready-made jobs over a folder of tables, one function per job.
"""

__version__ = "0.1.0"
