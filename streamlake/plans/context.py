"""The landing-zone tables of one folder and the datasets every job builds on."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.functions.json_decode import decode_lines
from streamlake.functions.names import canonical_names
from streamlake.sources.landing import classify_files
from streamlake.tables import load

# Columns that fix a record's place in arrival order: files by landing time
# (ties by id), then line, then element within the line.
ARRIVAL_ORDER = ("modified_at", "file_id", "line_no", "elem_no")
POSITION = ("file_id", "line_no", "elem_no")


class Landing:
    """Tables of one landing zone, read from ``<folder>/<table>.parquet``.

    ``Landing.of`` keeps one instance per session and folder, so the derived
    datasets are planned once and the small taken-files table is computed once.
    """

    _instances: dict[tuple[str, str], "Landing"] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Landing":
        key = (spark.sparkContext.applicationId, folder)
        if key not in cls._instances:
            cls._instances[key] = cls(spark, folder)
        return cls._instances[key]

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.folder, name)

    @cached_property
    def configs(self) -> DataFrame:
        return self.table("stream_configs")

    @cached_property
    def enabled_configs(self) -> DataFrame:
        return self.configs.where(F.col("enabled"))

    @cached_property
    def files(self) -> DataFrame:
        return self.table("landed_files")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("record_lines")

    @cached_property
    def progress(self) -> DataFrame:
        return self.table("progress_log")

    @cached_property
    def lifecycle(self) -> DataFrame:
        return self.table("lifecycle_log")

    @cached_property
    def classified_files(self) -> DataFrame:
        """Files under a stream's folder, with the stream's settings and why any is skipped."""
        return classify_files(self.configs, self.files)

    @cached_property
    def taken_files(self) -> DataFrame:
        """Files the streams take: file_id, path, size_bytes, modified_at and stream settings."""
        return self.classified_files.where(F.col("skip_reason").isNull()).drop("skip_reason")

    def taken_lines(self) -> DataFrame:
        """Lines of taken files with their stream and landing time."""
        taken = self.taken_files.select("file_id", "stream_name", "modified_at")
        return self.lines.join(taken, "file_id")

    @cached_property
    def records(self) -> DataFrame:
        """Decoded records of taken files.

        Columns: file_id, line_no, elem_no, id, name, value, timestamp,
        stream_name, modified_at.
        """
        decoded = decode_lines(self.taken_lines(), keep=["file_id", "line_no", "stream_name", "modified_at"])
        return decoded.select(
            "file_id", "line_no", "elem_no", "id", "name", "value", "timestamp", "stream_name", "modified_at"
        )

    def named_records(self) -> DataFrame:
        """Decoded records with a non-null name, and its canonical spelling in ``canonical_name``."""
        return canonical_names(self.records.where(F.col("name").isNotNull()))
