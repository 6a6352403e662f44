"""Per-sender histories in event-time order: running totals, value versions, sessions.

All three are ordered scans per key, built on ``keyed_scan`` so that a sender
holding a large share of all records is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlake.operators.scan import keyed_scan


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str = "value") -> DataFrame:
    """Add ``seq_no`` and ``running_total`` (sum of ``value`` so far, nulls as 0, 64-bit)."""
    return keyed_scan(
        df,
        keys,
        order,
        sums={"running_total": F.coalesce(F.col(value), F.lit(0)).cast("long")},
        seq_col="seq_no",
    )


def value_versions(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str = "timestamp", value: str = "value") -> DataFrame:
    """One row per run of equal consecutive values per key.

    Columns: keys, version_no, value, valid_from (first timestamp of the run),
    valid_to (valid_from of the next run, null for the last) and n_records.
    """
    with_prev = keyed_scan(df, keys, order, lags={"_prev": value}, seq_col="_seq", keep_ranges="_rg1")
    starts = with_prev.withColumn("_start", (F.col("_prev").isNull() | (F.col("_prev") != F.col(value))).cast("long"))
    numbered = keyed_scan(starts, keys, ["_seq"], sums={"version_no": F.col("_start")}, seq_col="_seq2", ranges="_rg1")
    versions = numbered.groupBy(*keys, "version_no").agg(
        F.min_by(F.col(value), F.col("_seq")).alias(value),
        F.min_by(F.col(ts), F.col("_seq")).alias("valid_from"),
        F.count(F.lit(1)).alias("n_records"),
    )
    following = versions.select(
        *keys, (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to")
    )
    return versions.join(following, [*keys, "version_no"], "left").select(
        *keys, F.col("version_no").cast("int"), value, "valid_from", "valid_to", F.col("n_records").cast("long")
    )


def activity_sessions(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str = "timestamp", gap_minutes: int = 30) -> DataFrame:
    """Sessions per key: a new one starts where the gap to the previous record is at least
    ``gap_minutes``.  Columns: keys, session_start, session_end (last record plus the gap),
    n_records."""
    gap_us = gap_minutes * 60 * 1_000_000
    with_prev = keyed_scan(df, keys, order, lags={"_prev_ts": ts}, seq_col="_seq", keep_ranges="_rg1")
    new = F.col("_prev_ts").isNull() | ((F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev_ts"))) >= gap_us)
    flagged = with_prev.withColumn("_start_ts", F.when(new, F.col(ts)))
    tagged = keyed_scan(flagged, keys, ["_seq"], maxes={"session_start": F.col("_start_ts")}, seq_col="_seq2", ranges="_rg1")
    return tagged.groupBy(*keys, "session_start").agg(
        (F.max(ts) + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("n_records"),
    )
