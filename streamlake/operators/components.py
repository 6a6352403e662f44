"""Connected components of a large graph, by iterated minimum-label propagation.

Each vertex starts with its own id as label.  Every round, each vertex takes
the smallest label among itself and its neighbours, then jumps to its label's
label (pointer jumping), which roughly halves the remaining distance.  Rounds
repeat until no label changes.  Lineage is cut every round by checkpointing to
the cluster's checkpoint folder, so lost executors only recompute one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlake.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component): component is the smallest vertex id reachable from vertex.

    Only vertices that appear in ``edges`` are returned.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    sym = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = sym.groupBy(F.col("a").alias("v")).agg(F.least(F.min("b"), F.col("a")).alias("label"))
    labels = labels.select("v", F.least("label", "v").alias("label")).checkpoint()
    while True:
        spread = sym.join(labels.withColumnRenamed("v", "b"), "b").groupBy(F.col("a").alias("v")).agg(
            F.min("label").alias("n_label")
        )
        step = labels.join(spread, "v", "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("n_label"), F.col("label"))).alias("label")
        )
        parent = step.select(F.col("v").alias("p"), F.col("label").alias("pl"))
        jumped = step.join(parent, step["label"] == parent["p"], "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("pl"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.limit(1).count() == 0:
            break
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
