"""Loading the landing-zone and log tables from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from streamlake.session import configure


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
