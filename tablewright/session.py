"""Shared folders for checkpoints and job outputs.

Jobs that write (profiles, audit logs, document tables, Parquet conversions) and operators
that cut lineage with ``DataFrame.checkpoint()`` need a folder that every executor can reach.
The cluster names it in ``spark.checkpoint.dir``; this module reads that setting and only
falls back to a fresh local folder when Spark runs in local mode without one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set on the context if only the conf names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a unique child folder; outputs go beside it.
        return current.rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    shared_root(spark)


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path, not yet created, for one run's output under the shared folder."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def filesystem_uri(path: str) -> str:
    """A path as a full URI that ``pyarrow.fs.FileSystem.from_uri`` accepts.

    Spark writes local paths as ``file:/x``; plain paths are taken as local.
    """
    import os

    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if "://" in path:
        return path
    return "file://" + os.path.abspath(path)
