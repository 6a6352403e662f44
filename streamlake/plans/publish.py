"""The published table of clean readings, built from raw uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.functions.names import canonical_names
from streamlake.operators.quality import RECORD_FIELDS, is_timestamp_outlier
from streamlake.plans.context import ARRIVAL_ORDER, POSITION, Landing
from streamlake.session import fresh_folder

READINGS_SCHEMA = "id string, canonical_name string, timestamp timestamp, value int, n_deliveries long, day date"


def rejection_reason() -> Column:
    """Why a record is no usable reading: its first missing field, or an implausible time; null if it is one."""
    reason = F.when(is_timestamp_outlier(F.col("timestamp"), F.col("modified_at")), F.lit("implausible_timestamp"))
    missing = [F.when(F.col(field).isNull(), F.lit(f"no_{field}")) for field in RECORD_FIELDS]
    return F.coalesce(*missing, reason)


def clean_readings(records: DataFrame) -> DataFrame:
    """One row per reading: equal id, canonical name and timestamp are deliveries of the same one.

    Its value is that of the last delivery in arrival order.
    """
    usable = canonical_names(records.where(rejection_reason().isNull()))
    readings = usable.groupBy("id", "canonical_name", "timestamp").agg(
        F.max_by("value", F.struct(*ARRIVAL_ORDER)).alias("value"), F.count(F.lit(1)).alias("n_deliveries")
    )
    return readings.withColumn("day", F.to_date("timestamp"))


def _replace_days(rows: DataFrame, table: str, day: str) -> None:
    # Large days are split over several files, and tasks write several small days each.
    writer = rows.hint("rebalance", day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(day).parquet(table)


def publish_readings(records: DataFrame, table: str, rejected: str) -> None:
    """Write the readings in ``records`` to ``table``, by day, and all other records to ``rejected``.

    Only the days that ``records`` has readings for are replaced, so a day must be published from
    all its records, and publishing it again changes nothing.  Rejected records are kept with
    their place and reason, by the day their file landed, and replaced in the same way.
    """
    _replace_days(clean_readings(records), table, "day")
    refused = records.withColumn("reason", rejection_reason()).where("reason is not null")
    refused = refused.select(*POSITION, "stream_name", *RECORD_FIELDS, "reason", F.to_date("modified_at").alias("landing_day"))
    _replace_days(refused, rejected, "landing_day")


def read_readings(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(READINGS_SCHEMA).parquet(table)


def publish_clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the readings of all taken files as a table stored by column and day, and read it back."""
    root = fresh_folder(spark, "readings")
    publish_readings(Landing.of(spark, folder).records, f"{root}/published", f"{root}/rejected")
    columns = ["day", "id", "canonical_name", "timestamp", "value", "n_deliveries"]
    return read_readings(spark, f"{root}/published").select(columns)
