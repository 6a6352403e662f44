"""Jobs over the landing zone's listing and raw lines: inventories, volumes, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.operators.components import connected_components
from streamlake.plans.context import Landing
from streamlake.sources.inventory import GIB, MIB, with_sizes
from streamlake.sources.landing import assign_streams, files_under_sources

# A line holding only Unicode white space carries no record.
_BLANK = r"^\p{IsWhite_Space}*$"


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed object with its size in bytes and MiB (hidden, empty and nested ones too)."""
    return with_sizes(Landing.of(spark, folder).files.select("path", "size_bytes"))


def file_inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured stream, enabled or not: files and bytes under its source folder."""
    zone = Landing.of(spark, folder)
    under = files_under_sources(zone.files.select("path", "size_bytes"), zone.configs.select("stream_name", "source_path"))
    totals = under.groupBy("stream_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("b")
    )
    joined = zone.configs.select("stream_name").join(totals, "stream_name", "left")
    total_bytes = F.coalesce(F.col("b"), F.lit(0)).cast("long")
    return joined.select(
        "stream_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_files"),
        total_bytes.alias("total_bytes"),
        (total_bytes / MIB).alias("total_size_mb"),
        (total_bytes / GIB).alias("total_size_gb"),
    )


def landing_volume_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes landing per stream per UTC hour, hidden and empty files included."""
    zone = Landing.of(spark, folder)
    owned = assign_streams(zone.files, zone.configs.select("stream_name", "source_path"))
    return owned.groupBy("stream_name", F.date_trunc("hour", "modified_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").cast("long").alias("n_bytes")
    )


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two independent 64-bit XORs of (line_no, line) hashes.

    A file has one line per line number, so equal fingerprints mean equal line
    sequences, up to a collision chance of about 2^-128 per pair.  XOR is a
    partial aggregate, so a file's lines never need to meet in one task.
    """
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), "line", "line_no")).alias("h2"),
    )


def duplicate_upload_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty files whose line sequences are identical: group size and the earliest copy."""
    zone = Landing.of(spark, folder)
    prints = content_fingerprints(zone.lines).join(zone.files.select("file_id", "modified_at"), "file_id")
    key = ["n_lines", "h1", "h2"]
    groups = prints.groupBy(*key).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min_by("file_id", F.struct("modified_at", "file_id")).alias("first_file_id"),
    ).where(F.col("group_size") >= 2)
    return prints.join(groups, key).select("file_id", "first_file_id", F.col("group_size").cast("long"))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat an earlier line of the same file exactly."""
    lines = Landing.of(spark, folder).lines.where(~F.col("line").rlike(_BLANK))
    firsts = lines.groupBy("file_id", "line").agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n"))
    repeated = firsts.where(F.col("n") > 1).drop("n")
    return (
        lines.join(repeated, ["file_id", "line"])
        .where(F.col("line_no") > F.col("first_line_no"))
        .select("file_id", "line_no", "first_line_no")
    )


def duplicate_file_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Taken files linked by an equal record, grouped into connected clusters."""
    recs = Landing.of(spark, folder).records.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    rec_key = F.xxhash64("id", "name", "value", "timestamp")
    holders = recs.select(
        rec_key.alias("k"), "id", "name", "value", "timestamp", "file_id"
    ).distinct()
    anchor = holders.groupBy("k", "id", "name", "value", "timestamp").agg(
        F.min("file_id").alias("anchor"), F.count(F.lit(1)).alias("n_files")
    ).where(F.col("n_files") > 1)
    on = [holders[c].eqNullSafe(anchor[c]) for c in ("k", "id", "name", "value", "timestamp")]
    edges = holders.join(anchor, on).select(holders["file_id"].alias("src"), anchor["anchor"].alias("dst")).distinct()
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("file_id"), F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


# Reference SQL (DuckDB) over the raw tables, stating what the jobs above return.

FILE_INVENTORY_SQL = """
SELECT path, size_bytes, size_bytes / 1048576.0 AS size_mb FROM landed_files
"""

FILE_INVENTORY_SUMMARY_SQL = """
SELECT c.stream_name, count(f.path) AS total_files, coalesce(sum(f.size_bytes), 0) AS total_bytes,
       coalesce(sum(f.size_bytes), 0) / 1048576.0 AS total_size_mb,
       coalesce(sum(f.size_bytes), 0) / 1073741824.0 AS total_size_gb
FROM stream_configs c LEFT JOIN landed_files f ON starts_with(f.path, c.source_path)
GROUP BY c.stream_name
"""

LANDING_VOLUME_HOURLY_SQL = """
SELECT c.stream_name, date_trunc('hour', f.modified_at) AS hour_start,
       count(*) AS n_files, sum(f.size_bytes) AS n_bytes
FROM landed_files f JOIN stream_configs c ON starts_with(f.path, c.source_path)
GROUP BY ALL
"""

DUPLICATE_UPLOAD_GROUPS_SQL = """
WITH content AS (
  SELECT file_id, count(*) AS n, string_agg(line, chr(10) ORDER BY line_no) AS body
  FROM record_lines GROUP BY file_id),
f AS (SELECT c.*, l.modified_at FROM content c JOIN landed_files l USING (file_id)),
g AS (SELECT n, body, count(*) AS group_size, arg_min(file_id, (modified_at, file_id)) AS first_file_id
      FROM f GROUP BY n, body HAVING count(*) >= 2)
SELECT f.file_id, g.first_file_id, g.group_size FROM f JOIN g USING (n, body)
"""

DUPLICATE_LINE_REPORT_SQL = """
WITH l AS (SELECT * FROM record_lines WHERE NOT regexp_matches(line, '^[\\s\\x0b\\x85\\p{Z}]*$')),
f AS (SELECT file_id, line, min(line_no) AS first_line_no FROM l GROUP BY file_id, line)
SELECT l.file_id, l.line_no, f.first_line_no FROM l JOIN f USING (file_id, line)
WHERE l.line_no > f.first_line_no
"""
