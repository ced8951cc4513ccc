"""Parallelism for CPU-heavy steps over inputs with few partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """``df`` spread round-robin over at least ``minimum`` partitions (default: all cores).

    Profiles expand every row once per counted column set, which makes them CPU-bound; an
    input held in fewer partitions than there are cores (a single small file, say) would run
    on few of them.  Inputs that already have enough partitions, as any large table does, are
    returned unchanged, so the extra shuffle only ever moves small inputs.
    """
    target = minimum or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
