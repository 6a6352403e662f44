"""Split a collection into shards of nearly equal bytes by a distributed histogram sort.

Documents are ordered by a key whose upper half hashes the text and whose lower half hashes
the id.  Shard boundaries are found by probing: Spark adds up the exact bytes below candidate
keys, and each boundary's interval is divided again until a candidate is close enough to
its ideal place.  Then rows are exchanged once, by range.

Probes start at the upper bits, so equal texts stay in one shard unless their group is too
large for the tolerance; such a group is split by id.  The driver only sees byte sums: at most
``2 ** PROBE_BITS`` for each boundary and round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm.tables import ranked, ready

SHARDS = 24
# Accepted distance of a boundary from its ideal place, as a share of one shard.
TOLERANCE = 0.005
PROBE_BITS = 8
# Bytes that a stored row takes besides its text.
ROW_BYTES = 8


def _size(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _key(text: str = "text", doc_id: str = "doc_id") -> Column:
    upper = F.shiftleft(F.shiftright(F.xxhash64(text), 32), 32)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 32))


def split_keys(sized: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The keys at which shards 1, 2, ... begin, from documents as (key, size)."""
    total = sized.agg(F.sum("size")).first()[0] or 0
    found: dict[int, int] = {}
    # For each open boundary: the key prefix that holds it, and the bytes before that prefix.
    open_at = {i: (0, 0) for i in range(1, shards)}
    bits = 0
    while open_at:
        shift = 64 - bits - PROBE_BITS
        inside = sized.where(F.shiftright("key", 64 - bits).isin(sorted({p for p, _ in open_at.values()}))) if bits else sized
        sums = dict(inside.groupBy(F.shiftright("key", shift) if shift else F.col("key")).agg(F.sum("size")).collect())
        bits += PROBE_BITS
        still = {}
        for i, (prefix, end) in open_at.items():
            ideal = total * i / shards
            mine = sorted(k for k in sums if bits == PROBE_BITS or k >> PROBE_BITS == prefix)
            for k in mine:
                start, end = end, end + sums[k]
                if end >= ideal:
                    break
            else:  # only an empty collection has no such key
                found[i] = (1 << 63) - 1
                continue
            near = k if ideal - start < end - ideal else k + 1
            if min(ideal - start, end - ideal) <= tolerance * total / shards or not shift:
                found[i] = min(near << shift, (1 << 63) - 1)
            else:
                still[i] = (k, start)
        open_at = still
    return [found[i] for i in range(1, shards)]


def _shard(splits: list[int]) -> Column:
    return sum(((F.col("key") >= F.lit(k)).cast("int") for k in splits), F.lit(0))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard and slot: doc_id, size, text_crc32, shard, slot.

    ``size`` is the UTF-8 length of the text plus ``ROW_BYTES``; a null text has length 0.
    ``slot`` counts a shard's rows from 0.  Rows equal in id and text can't be told apart by key
    and stay together.
    """
    ready(docs)
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    sized = docs.select("doc_id", _size().alias("size"), crc.alias("text_crc32"), _key().alias("key")).checkpoint()
    placed = ranked(sized.withColumn("shard", _shard(split_keys(sized, shards))), F.col("shard"), F.col("key"), F.col("doc_id"))
    first = {row["shard"]: row["first"] for row in placed.groupBy("shard").agg(F.min("rank").alias("first")).collect()}
    if not first:
        return placed.withColumnRenamed("rank", "slot").drop("key")
    starts = F.create_map(*[F.lit(x) for item in first.items() for x in item])
    return placed.withColumn("slot", F.col("rank") - starts[F.col("shard")]).drop("key", "rank")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` as Parquet below ``path`` in one folder ``shard=N`` for each shard."""
    ready(docs)
    splits = split_keys(docs.select(_key().alias("key"), _size().alias("size")).checkpoint(), shards)
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), _key().alias("key"))
    sharded = whole.withColumn("shard", _shard(splits)).repartitionByRange("shard", "key")
    kept = [c for c in docs.columns if c != "shard"]
    sharded.select(*[F.col("doc")[c].alias(c) for c in kept], "shard").write.partitionBy("shard").parquet(path)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
