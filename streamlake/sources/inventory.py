"""File inventories: listings of objects with their sizes, and their totals."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIB = 1024 * 1024
GIB = 1024 * MIB

LISTING_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("size_bytes", T.LongType()), T.StructField("size_mb", T.DoubleType())]
)


def with_sizes(listing: DataFrame) -> DataFrame:
    """(path, size_bytes) → (path, size_bytes, size_mb)."""
    return listing.select("path", F.col("size_bytes").cast("long"), (F.col("size_bytes") / MIB).alias("size_mb"))


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every file below ``path``, at any depth, with its size, listed by the executors.

    Only the ``path`` and ``length`` metadata columns are read, never file
    contents.  Spark's file index skips names starting with ``_`` or ``.``.
    A missing folder gives an empty listing.
    """
    try:
        found = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select("path", F.col("length").alias("size_bytes"))
        )
    except AnalysisException:
        return spark.createDataFrame([], LISTING_SCHEMA)
    return with_sizes(found)


def summarize(listing: DataFrame) -> DataFrame:
    """Totals of a listing: files, bytes, MiB and GiB; zeros for an empty listing."""
    total = F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long")
    return listing.agg(F.count(F.lit(1)).alias("total_files"), total.alias("total_bytes")).select(
        "total_files",
        "total_bytes",
        (F.col("total_bytes") / MIB).alias("total_size_mb"),
        (F.col("total_bytes") / GIB).alias("total_size_gb"),
    )
