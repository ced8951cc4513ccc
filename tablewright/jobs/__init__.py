"""Ready-made jobs over a folder of Parquet tables, one function ``(spark, folder)`` per job.

Each job reads the tables it names from ``<folder>/<table>.parquet``, runs the operators, and
returns the result DataFrame.  Jobs that store results write under the cluster's shared
checkpoint folder and return what they read back.  SQL constants beside a job state the same
result in plain SQL over tables registered under their names; the tests compare the two.
"""
