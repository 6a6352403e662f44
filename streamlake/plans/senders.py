"""Jobs per sender id: activity, latest state, histories, sessions, heavy hitters, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.operators.history import activity_sessions, running_totals, value_versions
from streamlake.operators.stats import median_and_mad
from streamlake.plans.context import ARRIVAL_ORDER, POSITION, Landing
from streamlake.session import stored

# Share of a stream's records that makes a sender a heavy hitter.
HEAVY_SHARE = 0.01
# Counters of the heavy-id sketch; its error is about 3.5 / 16384 of all records.
HEAVY_COUNTERS = 10_000
# Outliers: at least this many readings per group, beyond this many MADs.
OUTLIER_MIN_RECORDS = 20
OUTLIER_MADS = 5.0
EVENT_ORDER = ("timestamp", *ARRIVAL_ORDER)


def id_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: records, files, streams, first and last event time, and total value."""
    recs = Landing.of(spark, folder).records.where(F.col("id").isNotNull())
    # First per (id, file): files belong to one stream, so this level is exact
    # for both distinct counts and already much smaller than the records.
    per_file = recs.groupBy("id", "file_id", "stream_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum(F.col("value").cast("long")).alias("v"),
    )
    return per_file.groupBy("id").agg(
        F.sum("n").cast("long").alias("n_records"),
        F.count(F.lit(1)).alias("n_files"),
        F.countDistinct("stream_name").alias("n_streams"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("v").cast("long").alias("total_value"),
    )


def latest_records(recs: DataFrame) -> DataFrame:
    """Per id, the record latest by event time, then arrival order (a partial aggregate)."""
    latest = F.max_by(
        F.struct("name", "value", "timestamp", "file_id"), F.struct(*[F.col(c) for c in EVENT_ORDER])
    )
    return recs.groupBy("id").agg(latest.alias("r")).select("id", "r.name", "r.value", "r.timestamp", "r.file_id")


def latest_value_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each id's latest reading by event time; among equal times the later-landed one."""
    recs = Landing.of(spark, folder).records.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    return latest_records(recs)


def running_totals_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per id in event-time order: sequence number and cumulative value of each record."""
    recs = Landing.of(spark, folder).records.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    scanned = running_totals(recs, ["id"], EVENT_ORDER)
    return scanned.select(*POSITION, "id", "timestamp", F.col("seq_no").cast("long"), "running_total")


def id_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each id's value per measure: one row per run of equal readings."""
    zone = Landing.of(spark, folder)
    recs = zone.named_records().where(
        F.col("id").isNotNull() & F.col("value").isNotNull() & F.col("timestamp").isNotNull()
    )
    # The scans sample, sort and join their input; without the copy each would decode all lines again.
    recs = stored(recs.select("id", "canonical_name", "value", *EVENT_ORDER), "readings")
    return value_versions(recs, ["id", "canonical_name"], EVENT_ORDER)


def session_windows_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each id's activity sessions, split where 30 or more minutes pass without a record."""
    recs = Landing.of(spark, folder).records.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    return activity_sessions(recs, ["id"], EVENT_ORDER).select(
        "id", "session_start", "session_end", F.col("n_records").cast("long")
    )


def heavy_hitter_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream, ids holding at least 1% of its records (null ids count in the total)."""
    recs = Landing.of(spark, folder).records
    per_id = recs.groupBy("stream_name", "id").agg(F.count(F.lit(1)).alias("n_records"))
    totals = per_id.groupBy("stream_name").agg(F.sum("n_records").alias("n_total"))
    joined = per_id.where(F.col("id").isNotNull()).join(totals, "stream_name")
    share = F.col("n_records") / F.col("n_total")
    return joined.where(share >= HEAVY_SHARE).select("stream_name", "id", "n_records", share.alias("share"))


def approx_heavy_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with at least 1% of all records, found in one pass with a sketch of bounded size.

    Estimates never undercount, so no such id is missed, and exceed the true count by at most
    0.03% of all records.  At most 100 ids can hold 1% each; a few more may be estimated so.
    """
    top = F.expr(f"approx_top_k(id, {int(1.1 / HEAVY_SHARE)}, {HEAVY_COUNTERS})")
    sketch = Landing.of(spark, folder).records.agg(F.count("*").alias("n_total"), top.alias("top"))
    return (
        sketch.select("n_total", F.inline("top"))
        .where(F.col("item").isNotNull() & (F.col("count") >= HEAVY_SHARE * F.col("n_total")))
        .select(F.col("item").alias("id"), F.col("count").alias("est_records"))
    )


def value_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than five MADs from the median of their id and measure."""
    zone = Landing.of(spark, folder)
    recs = zone.named_records().where(F.col("id").isNotNull() & F.col("value").isNotNull())
    keys = ["id", "canonical_name"]
    stats = median_and_mad(recs, keys, "value").where((F.col("n") >= OUTLIER_MIN_RECORDS) & (F.col("mad") > 0))
    flagged = recs.join(stats, keys).where(F.abs(F.col("value") - F.col("median")) > OUTLIER_MADS * F.col("mad"))
    return flagged.select(*POSITION, "id", "canonical_name", "value", "median", "mad")


def dedup_exact_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per stream (nulls equal to nulls) with how many copies arrived."""
    recs = Landing.of(spark, folder).records
    return recs.groupBy("stream_name", "id", "name", "value", "timestamp").agg(F.count(F.lit(1)).alias("n_copies"))
