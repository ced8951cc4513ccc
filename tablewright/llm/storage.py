"""Results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.session import new_output_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new table in the shared folder, which every executor can read again.

    What was shuffled to make it goes as soon as it is written.  Otherwise such files stay until
    the driver collects its garbage, and those of all steps fill the disks of large clusters.
    """
    spark = df.sparkSession
    path, before = new_output_path(spark, name), spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.parquet(path)
