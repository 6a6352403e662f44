"""Jobs per measure (canonical record name) and per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.operators.quality import seconds_between
from streamlake.operators.topk import top_ranked
from streamlake.plans.context import POSITION, Landing

# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size.
ACCURACY = 10_000
SAMPLE_RATE = 0.01
SAMPLE_SEED = 17


def name_normalization_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per canonical name: how many raw spellings map to it and how many records use them."""
    named = Landing.of(spark, folder).named_records()
    per_spelling = named.groupBy("canonical_name", "name").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("canonical_name").agg(
        F.count(F.lit(1)).alias("n_variants"), F.sum("n").cast("long").alias("n_records")
    )


def daily_name_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and measure: records, values, min, max, mean and sample deviation."""
    named = Landing.of(spark, folder).named_records().where(F.col("timestamp").isNotNull())
    return named.groupBy(F.to_date("timestamp").alias("day"), "canonical_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )


def top_values_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest readings of each UTC day, ties kept."""
    recs = Landing.of(spark, folder).records.where(F.col("value").isNotNull() & F.col("timestamp").isNotNull())
    dated = recs.withColumn("day", F.to_date("timestamp"))
    top = top_ranked(dated, ["day"], "value", 5)
    return top.select("day", "rank", *POSITION, "id", "name", "value", "timestamp")


def top_names_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most reported measures of each UTC day, ties kept."""
    named = Landing.of(spark, folder).named_records().where(F.col("timestamp").isNotNull())
    counts = named.groupBy(F.to_date("timestamp").alias("day"), "canonical_name").agg(
        F.count(F.lit(1)).alias("n_records")
    )
    return top_ranked(counts, ["day"], "n_records", 10).select("day", "canonical_name", "n_records", "rank")


def sliding_window_value_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure, one-hour windows every 15 minutes: record count and value total."""
    named = Landing.of(spark, folder).named_records().where(F.col("timestamp").isNotNull())
    win = F.window("timestamp", "1 hour", "15 minutes")
    return named.groupBy("canonical_name", win.alias("w")).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(F.col("value").cast("long")).alias("total_value")
    ).select("canonical_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_records", "total_value")


def approx_distinct_ids_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: exact record count and a HyperLogLog++ estimate of distinct ids (1% rsd)."""
    recs = Landing.of(spark, folder).records.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    return recs.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"), F.approx_count_distinct("id", 0.01).cast("double").alias("est_ids")
    )


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure: value count and approximate 50th, 90th and 99th percentiles."""
    named = Landing.of(spark, folder).named_records().where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], ACCURACY)
    return named.groupBy("canonical_name").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")).select(
        "canonical_name", "n_values", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def arrival_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream: approximate percentiles of landing time minus event time, in seconds."""
    recs = Landing.of(spark, folder).records.where(F.col("timestamp").isNotNull())
    lag = seconds_between(F.col("modified_at"), F.col("timestamp"))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], ACCURACY)
    return recs.groupBy("stream_name").agg(F.count(F.lit(1)).alias("n_records"), q.alias("q")).select(
        "stream_name", "n_records", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50_s", "p90_s", "p99_s"))]
    )


def sampled_record_preview(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform 1% sample of each stream's records.

    Each record is kept when a hash of its position falls below the rate, an
    independent draw per record that gives the same sample however the data is
    partitioned or recomputed.
    """
    recs = Landing.of(spark, folder).records
    draw = F.xxhash64(*POSITION, F.lit(SAMPLE_SEED)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return recs.where(draw < SAMPLE_RATE).select("stream_name", *POSITION, "id", "name", "value", "timestamp")


def daily_landing_counts(zone: Landing) -> tuple[DataFrame, dt.date, dt.date]:
    """Records per enabled stream and landing day, zero-filled over the whole landing period."""
    bounds = zone.files.agg(F.to_date(F.min("modified_at")), F.to_date(F.max("modified_at"))).first()
    first, last = bounds[0], bounds[1]
    days = zone.enabled_configs.select(
        "stream_name", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    )
    counts = zone.records.groupBy("stream_name", F.to_date("modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    history = days.join(counts, ["stream_name", "day"], "left").select(
        "stream_name", "day", F.coalesce("n", F.lit(0)).cast("double").alias("n")
    )
    return history, first, last


def seasonal_forecast(history: DataFrame, last: dt.date, horizon: int = 7, season: int = 7) -> DataFrame:
    """Forecast each of the ``horizon`` days after ``last`` as the value one season earlier."""
    ahead = history.where(F.col("day") > F.date_sub(F.lit(last), season)).select(
        "stream_name", F.date_add("day", season).alias("day"), F.greatest(F.col("n"), F.lit(0.0)).alias("forecast")
    )
    return ahead.where(F.col("day") <= F.date_add(F.lit(last), horizon))


def daily_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each enabled stream's daily record volume for the week after the last landing day.

    Landing volume follows a weekly rhythm, so each day is forecast by the
    same weekday of the last observed week.
    """
    history, _first, last = daily_landing_counts(Landing.of(spark, folder))
    return seasonal_forecast(history, last)
