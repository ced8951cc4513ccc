"""Replace-style tables that never delete: every write lands in a new folder.

A stored profile or snapshot must replace the previous run's result, and a stream must be able
to replay a micro-batch.  Instead of overwriting (which deletes what is there), each result is
written into its own folder below the table path, and readers take the latest folder whose
write committed (it holds Spark's ``_SUCCESS`` marker).  Older versions stay on disk until an
operator removes them.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished and committed."""
    fs, _ = _fs(spark, path)
    marker = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(marker))


def write_once(df: DataFrame, path: str, options: Mapping[str, object] | None = None) -> bool:
    """Write ``df`` to ``path`` unless an earlier attempt already committed there.

    ``options`` go to Spark's Parquet writer.  Returns whether it wrote.  A replayed micro-batch finds its committed folder and skips it.
    Every attempt writes into a folder of its own below ``_attempts``, which Spark's readers pass
    over, and moves there when it is complete; so what a failed attempt leaves is never read.
    """
    spark = df.sparkSession
    if committed(spark, path):
        return False
    table, _, name = path.rstrip("/").rpartition("/")
    attempt = f"{table}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
    df.write.options(**(options or {})).parquet(attempt)
    fs, target = _fs(spark, path)
    if fs.exists(target) or not fs.rename(_fs(spark, attempt)[1], target):
        raise FileExistsError(f"{path} holds files of an unfinished write")
    return True


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the newest version of ``table``; returns the version's folder."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    target = f"{table.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("error").parquet(target)
    return target


def latest_version(spark: SparkSession, table: str, prefix: str = "version=") -> str | None:
    """The folder of the newest committed version of ``table``, or None."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith(prefix):
            candidate = f"{table.rstrip('/')}/{name}"
            if committed(spark, candidate):
                return candidate
    return None


def read_latest(spark: SparkSession, table: str, prefix: str = "version=") -> DataFrame:
    """The newest committed version of ``table``."""
    found = latest_version(spark, table, prefix)
    if found is None:
        raise FileNotFoundError(f"no committed version below {table}")
    return spark.read.parquet(found)
