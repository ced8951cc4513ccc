"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Each round links every node to the smallest neighbour of its neighbours, so the depth of a
    component falls by half; it ends when nothing changes.  Rounds are cut off in the shared
    folder.  A node with very many edges is summed up before any shuffle.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        )
        step = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("was"), F.least("component", "near").alias("next"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("above"))
        jumped = step.join(roots, F.col("next") == F.col("root"), "left").select(
            "node", "was", F.least("next", F.coalesce("above", "next")).alias("component")
        ).checkpoint()
        labels = jumped.select("node", "component")
        if jumped.where("was <> component").isEmpty():
            return labels
