"""Which stream owns each landed file, which files a stream takes, and in which batch.

A file belongs to the stream whose ``source_path`` begins its path.  The file
source of a stream takes a file when the stream is enabled, the file's name
starts with neither ``_`` nor ``.``, and every folder between the source folder
and the file is a ``key=value`` partition folder, unless the stream looks up
files recursively.  Taken files are read oldest first, at most a capped number
per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlake.functions.paths import folder_prefixes
from streamlake.operators.scan import keyed_scan
from streamlake.schemas import DEFAULT_MAX_FILES

# Stream settings are a configuration table; beyond this many rows they are
# joined by shuffle instead of broadcast.
MAX_BROADCAST_STREAMS = 10_000

SKIP_REASONS = ("disabled_stream", "hidden_name", "subfolder")


def small_side(df: DataFrame, limit: int = MAX_BROADCAST_STREAMS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``limit`` rows, else leave the join to the planner."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def files_under_sources(files: DataFrame, configs: DataFrame, path_col: str = "path") -> DataFrame:
    """One row per file and stream whose ``source_path`` begins the file's path.

    The prefix test is an equi-join of each path's folder prefixes against the
    source folders, so it scales with files times folder depth.
    """
    streams = small_side(configs)
    prefixed = files.withColumn("_prefix", F.explode(folder_prefixes(F.col(path_col))))
    return prefixed.join(streams, prefixed["_prefix"] == streams["source_path"], "inner").drop("_prefix")


def assign_streams(files: DataFrame, configs: DataFrame, path_col: str = "path") -> DataFrame:
    """Add the owning stream's settings to each file; files under no stream are dropped.

    When source folders nest, the longest one owns the file.
    """
    matched = files_under_sources(files, configs, path_col)
    if _nested_sources(configs):
        key = [c for c in files.columns]
        best = F.max_by(F.struct(*[F.col(c) for c in matched.columns]), F.length("source_path"))
        matched = matched.groupBy(*key).agg(best.alias("_m")).select("_m.*")
    return matched


def _nested_sources(configs: DataFrame) -> bool:
    """True when some source folder lies inside another one."""
    inner = configs.select(
        F.explode(folder_prefixes(F.col("source_path"))).alias("_prefix"), F.col("source_path").alias("_inner")
    ).where(F.col("_prefix") != F.col("_inner"))
    outer = configs.select(F.col("source_path").alias("_outer"))
    return inner.join(outer, inner["_prefix"] == outer["_outer"]).limit(1).count() > 0


def relative_parts(path: Column, source_path: Column) -> tuple[Column, Column]:
    """The folders between the source folder and the file, and the file name."""
    rel = F.substring(path, F.length(source_path) + 1, 1 << 30)
    segments = F.split(rel, "/")
    return F.slice(segments, 1, F.size(segments) - 1), F.element_at(segments, -1)


def skip_reason(path: Column, source_path: Column, enabled: Column, recursive: Column) -> Column:
    """Why the file source never lists this file, or null if it is taken."""
    folders, name = relative_parts(path, source_path)
    hidden = name.startswith("_") | name.startswith(".")
    plain_folder = F.exists(folders, lambda f: ~f.rlike("^[^=]+="))
    return (
        F.when(~enabled, F.lit("disabled_stream"))
        .when(hidden, F.lit("hidden_name"))
        .when(~recursive & plain_folder, F.lit("subfolder"))
    )


def classify_files(configs: DataFrame, files: DataFrame) -> DataFrame:
    """Every file under a stream's folder with its stream settings and ``skip_reason``."""
    owned = assign_streams(files, configs)
    return owned.withColumn(
        "skip_reason",
        skip_reason(F.col("path"), F.col("source_path"), F.col("enabled"), F.col("recursive_lookup")),
    )


def file_cap(max_files: Column) -> Column:
    return F.coalesce(max_files, F.lit(DEFAULT_MAX_FILES)).cast("long")


def admitted_files(configs: DataFrame, files: DataFrame) -> DataFrame:
    """Taken files with ``batch_id``: batch b holds files ranked b*cap+1 .. (b+1)*cap.

    Rank is by ``modified_at`` within the stream, ties broken by ``file_id``,
    counted with a skew-safe scan so one busy stream never lands in one task.
    """
    taken = classify_files(configs, files).where(F.col("skip_reason").isNull())
    ranked = keyed_scan(taken, ["stream_name"], ["modified_at", "file_id"], seq_col="arrival_rank")
    return ranked.withColumn(
        "batch_id", F.floor((F.col("arrival_rank") - 1) / file_cap(F.col("max_files_per_trigger"))).cast("long")
    )
