"""Exact order statistics per group computed from value counts.

Medians and nearest-rank percentiles need every value of a group, but not
every row: a group's values are first counted per distinct value (a partial
aggregate that shrinks skewed groups), and the statistics are taken over
those counts with Spark's frequency-weighted ``percentile``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlake.operators.scan import keyed_scan


def value_counts(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))


def median_and_mad(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: n, median (mean of the middle two for even n) and the median absolute
    deviation from it."""
    counts = value_counts(df, keys, value)
    med = counts.groupBy(*keys).agg(
        F.sum("_n").alias("n"), F.percentile(F.col("_v"), F.lit(0.5), F.col("_n")).alias("median")
    )
    dev = counts.join(med, list(keys)).select(*keys, F.abs(F.col("_v") - F.col("median")).alias("_d"), "_n")
    mad = dev.groupBy(*keys).agg(F.percentile(F.col("_d"), F.lit(0.5), F.col("_n")).alias("mad"))
    return med.join(mad, list(keys))


def nearest_rank(df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and, for each ``name: q``, the smallest value with at least a share
    ``q`` of the group's values at or below it (the nearest-rank percentile)."""
    counts = value_counts(df, keys, value)
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("n"))
    cumulative = keyed_scan(counts, keys, ["_v"], sums={"_cum": F.col("_n")}, seq_col="_rank")
    joined = cumulative.join(totals, list(keys))
    return joined.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("n"), F.col("_v"))).alias(name) for name, q in quantiles.items()],
    )
