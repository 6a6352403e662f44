"""Helpers that the operators share: row keys, size-checked broadcasts, gapless ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlake.session import configure, ensure_checkpoint_dir

# A side table is broadcast only while its measured size is below this.
BROADCAST_BYTES = 32 << 20


def ready(df: DataFrame) -> DataFrame:
    """Prepare the session for an operator: package on the workers, checkpoints in the shared folder."""
    configure(df.sparkSession)
    ensure_checkpoint_dir(df.sparkSession)
    return df


def row_key(docs: DataFrame) -> Column:
    """A document row as one number; rows with the same id and text share it."""
    return F.xxhash64(docs["doc_id"].cast("string"), docs["text"])


def side_table(df: DataFrame, arrays: tuple[str, ...] = ()) -> DataFrame:
    """``df``, marked for broadcast if it is small; otherwise Spark joins it by shuffle.

    ``df`` must be cheap to read again (a checkpoint).  ``arrays`` names columns of long arrays.
    """
    size = F.count("*") * 40
    for name in arrays:
        size = size + F.coalesce(F.sum(F.greatest(F.size(name), F.lit(0))), F.lit(0)) * 8
    return F.broadcast(df) if df.agg(size).first()[0] <= BROADCAST_BYTES else df


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, the row's place from 0 in the given order, without gaps.

    Rows are range-partitioned and sorted once; each partition's first rank comes from the
    row counts of the partitions before it, so no task sees more than its own range.
    Counting one row per partition is all that a single task does.
    """
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("rank", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright("rank", 33)
    counts = placed.groupBy(part.alias("part")).count().collect()
    before, total = {}, 0
    for row in sorted(counts):
        before[row["part"]] = total
        total += row["count"]
    if not before:
        return placed
    offsets = F.create_map(*[F.lit(x) for item in before.items() for x in item])
    return placed.withColumn("rank", offsets[part] + F.col("rank").bitwiseAND((1 << 33) - 1))
