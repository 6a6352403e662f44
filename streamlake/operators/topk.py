"""Top-k per group with ties, without sorting any whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlake.operators.scan import keyed_scan


def top_ranked(df: DataFrame, group: Sequence[str], metric: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose ``metric`` ranks at most ``k`` within their group, highest first.

    Equal metrics share a rank and leave gaps (1, 1, 3), and every row tied at
    rank k is kept.  The rank of a metric value is one plus the number of rows
    with a larger value, taken from a running count over the group's distinct
    values; at most k distinct values per group qualify, so the qualifying
    table is at most k rows per group.
    """
    counts = df.groupBy(*group, metric).agg(F.count(F.lit(1)).alias("_c"))
    descending = F.negative(F.col(metric).cast("long"))
    scanned = keyed_scan(counts, list(group), [descending], sums={"_cum": F.col("_c")}, seq_col="_pos")
    ranks = scanned.select(*group, metric, (F.col("_cum") - F.col("_c") + 1).cast("int").alias(rank_col)).where(
        F.col(rank_col) <= k
    )
    # At most k rows per group qualify; adaptive execution broadcasts them when small.
    return df.join(ranks, [*group, metric])
