"""Find documents whose word shingles nearly agree, and the groups they form.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at
least a threshold ``t``.  Documents with equal sets are one *class* and are compared once.

Each set gets a parity sketch: shingles are dealt to segments by hash and the hashes in a
segment are XORed.  A shingle that only one of two sets holds changes one segment, so the
number of differing segments never exceeds the symmetric difference, which for linked sets
is at most ``(1 - t) / (1 + t)`` of their joint size.  By the pigeonhole principle linked
sets then agree in the other segments.  Sketches are joined on equal segments within a band
of set sizes, and the pairs found that way are verified on the sets themselves.

* The first ``SEGMENTS`` segments are kept, which is all of them up to 255 shingles.  Of longer
  sets' differences only a part falls there; by Hoeffding's bound it exceeds what is allowed for
  with a probability below ``MISSED``.
* Each set is joined on its rarest segments only, as many as a link needs to share one.
* Segments that a set shares with no other differ in each of its pairs.  If two sets have more
  of them than a link allows, the pair is never made.
* Within a segment's bucket every class is first paired with one pivot only, the one with the
  fewest segments of its own.  After the links found so far are merged, only classes of different
  groups are paired, and of those only the ones that a second sketch, of the shingles they have
  in common with other groups, leaves room for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake.llm.tables import ready, row_key, side_table
from streamlake.llm.words import RunHasher, Words, mix, slices
from streamlake.operators.components import connected_components

SHINGLE = 5
THRESHOLD_PERCENT = 80
SEGMENTS = 128
# Accepted probability that linked sets differ in more of the kept segments than allowed for.
MISSED = 1e-12
SLACK = math.sqrt(SEGMENTS * math.log(1 / MISSED) / 2)
# Bytes kept of each shingle hash when two sets are compared.
HASH_BYTES = 5
# Columns of 64 bits each that hold the sketch of the shingles known to several groups.
PARITY = [f"parity_{i}" for i in range(4)]


def _shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each row's distinct shingle hashes, sorted; a shorter text is one shingle."""
    run = RunHasher(words.hashes)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        at = np.arange(a, max(b - size + 1, min(a + 1, b)))
        sets.append(np.unique(run(at, np.minimum(at + size, b))))
    return sets


def _sketch(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, list[int], list[int], list[int]]:
    """The kept segments of one set in each size band it belongs to.

    The lowest bit of a segment is that of its band's number, the next seven are its place.  By
    band bit: two masks of the places kept, how many segments the whole sketch has, and how many
    of the kept ones may differ between linked sets.
    """
    n, segments, masks, parts, spare = len(shingles), [], [0] * 4, [1, 1], [0, 0]
    band = n.bit_length() - 1
    for b in (band, band - 1) if n * percent < (100 << band) and band else (band,):
        m = max(64, 1 << b)
        place = ((shingles >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        parity = np.bitwise_xor.reduceat(mix(shingles), first)
        kept = np.searchsorted(place[first], SEGMENTS)
        place, parity = place[first[:kept]], parity[:kept]
        tag = place << np.uint64(1) | np.uint64(b & 1)
        segments.append(mix(parity ^ mix(place * np.uint64(64) + np.uint64(b))) & ~np.uint64(255) | tag)
        side = b & 1
        for half in (0, 1):
            bits = place[place >> np.uint64(6) == half] & np.uint64(63)
            masks[2 * side + half] = int(np.bitwise_or.reduce(np.uint64(1) << bits, initial=np.uint64(0)).astype(np.int64))
        differing = n * (100 - percent) / percent
        if m > SEGMENTS:
            differing = min(differing, SEGMENTS * -math.expm1(-differing / m) + SLACK)
        parts[side], spare[side] = m, int(differing)
    return np.concatenate(segments), masks, parts, spare


def _describe(batches: Iterator[pa.RecordBatch], size: int, percent: int, sketches: bool) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        sets = _shingle_sets(Words(batch.column("text"), lower=True), size)
        counts = np.array([len(s) for s in sets], dtype=np.int64)
        prints = np.array([np.bitwise_xor.reduce(s) ^ mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
        columns = {
            "doc_id": batch.column("doc_id"),
            "row": batch.column("row"),
            "n_shingles": pa.array(counts),
            "print": pa.array(prints.view(np.int64)),
        }
        if sketches:
            made = [_sketch(s, percent) if len(s) else (s, [], [], []) for s in sets]
            ends = np.cumsum([0, *(len(m[0]) for m in made)]).astype(np.int32)
            values = np.concatenate([m[0] for m in made]).view(np.int64)
            columns["segments"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            for k, name in enumerate(("masks", "parts", "spare"), 1):
                columns[name] = pa.array([m[k] for m in made], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_pydict(columns)


def _pack_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        sets = _shingle_sets(Words(batch.column("text"), lower=True), size)
        packed = [s.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes() for s in sets]
        yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "shingles": pa.array(packed, pa.binary())})


def _list_shingles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        sets = _shingle_sets(Words(batch.column("text"), lower=True), size)
        rows = np.repeat(batch.column("row").to_numpy(), [len(s) for s in sets])
        yield pa.RecordBatch.from_pydict({"row": rows, "shingle": np.concatenate(sets).view(np.int64)})


def _unpack(packed: pa.Scalar) -> np.ndarray:
    narrow = np.frombuffer(packed.as_buffer(), dtype=np.uint8).reshape(-1, HASH_BYTES)
    wide = np.zeros((len(narrow), 8), dtype=np.uint8)
    wide[:, :HASH_BYTES] = narrow
    return wide.view(np.uint64).ravel()


def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many shingles two packed sets share."""
    both = (np.sort(np.concatenate([_unpack(a), _unpack(b)])) for a, b in zip(left, right))
    return pa.array([int((s[1:] == s[:-1]).sum()) for s in both], pa.int64())


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets' sizes and unshared segments leave room for a link."""
    smaller, larger = F.least(a["n_shingles"], b["n_shingles"]), F.greatest(a["n_shingles"], b["n_shingles"])
    differing = (smaller + larger) * (100 - percent) / (100 + percent)
    in_kept = F.lit(SLACK) - F.expm1(-differing / a["parts"]) * SEGMENTS
    allowed = F.when(a["parts"] > SEGMENTS, F.least(differing, in_kept)).otherwise(differing)
    unshared = sum(F.bit_count(a[half].bitwiseOR(b[half])) for half in ("own_low", "own_high"))
    return (smaller * 100 >= larger * percent) & (unshared <= allowed)


def _pair(one: Column, other: Column) -> list[Column]:
    """Two sets as (a, b, n_a, n_b) with the smaller row key first."""
    ordered = one["row"] < other["row"]
    a, b = F.when(ordered, one).otherwise(other), F.when(ordered, other).otherwise(one)
    return [a["row"].alias("a"), b["row"].alias("b"), a["n_shingles"].alias("n_a"), b["n_shingles"].alias("n_b")]


def _rare_segments(classes: DataFrame) -> DataFrame:
    """Of each class the segments to join on: (segment, set).  Sets order by how few segments only they have.

    Linked sets differ in at most ``spare`` of their kept segments.  With all segments in one
    order, rarest first, they must then share one of their first ``spare + 1``.  Segments that
    no other class has come first, so a class with too many of its own drops out, and a
    passage that many documents quote is hardly ever joined on.
    """
    segments = classes.select("row", F.explode("segments").alias("segment"))
    common = segments.groupBy("segment").agg(F.count("*").alias("holders")).where("holders > 1")
    band = F.col("segment").bitwiseAND(1).cast("int")
    place = F.shiftright("segment", 1).bitwiseAND(127)
    mine = Window.partitionBy("row", "band")

    def own(half: int) -> Column:
        """Kept places of this half whose segment no other class has."""
        bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
        shared = F.bit_or(F.when(F.shiftright("place", 6) == half, bit).otherwise(F.lit(0).cast("long"))).over(mine)
        return F.col("masks")[F.col("band") * 2 + half].bitwiseAND(F.bitwise_not(shared))

    return (
        segments.join(common, "segment")
        .join(classes.select("row", "n_shingles", "masks", "parts", "spare"), "row")
        .withColumns({"band": band, "place": place})
        .withColumns({"own_low": own(0), "own_high": own(1), "nth": F.row_number().over(mine.orderBy("holders", "segment"))})
        .where(F.col("nth") + F.bit_count("own_low") + F.bit_count("own_high") <= F.col("spare")[F.col("band")] + 1)
        .withColumns({"own": F.bit_count("own_low") + F.bit_count("own_high"), "parts": F.col("parts")[F.col("band")]})
        .select("segment", F.struct("own", "row", "n_shingles", "own_low", "own_high", "parts").alias("set"))
        .checkpoint()
    )


def _shared_shingles(grouped: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The shingles that each row of ``grouped`` (row, group) has in common with other groups.

    Returns (row, shared, parity_0, ...): their number, and a sketch in which each of them flips one bit.
    """
    shingles = (
        texts.join(side_table(grouped.select("row")), "row")
        .dropDuplicates(["row"])
        .mapInArrow(lambda batches: _list_shingles(batches, size), "row long, shingle long")
        .join(side_table(grouped), "row")
    )
    spread = shingles.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    common = spread.where("low != high").select("shingle").checkpoint()
    bit = F.expr("shiftleft(1L, cast(shiftright(shingle, 8) & 63 as int))")
    part = F.pmod("shingle", F.lit(len(PARITY)))
    parity = [F.bit_xor(F.when(part == i, bit).otherwise(F.lit(0).cast("long"))).alias(p) for i, p in enumerate(PARITY)]
    known = shingles.join(side_table(common), "shingle", "left_semi")
    return known.groupBy("row").agg(F.count("*").alias("shared"), *parity)


def _compared(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The pairs (a, b, n_a, n_b) with the number of shingles they have in common."""
    pairs = pairs.checkpoint()
    rows = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct().checkpoint()
    sets = (
        texts.join(side_table(rows), "row")
        .dropDuplicates(["row"])
        .mapInArrow(lambda batches: _pack_sets(batches, size), "row long, shingles binary")
    )
    left = sets.select(F.col("row").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("row").alias("b"), F.col("shingles").alias("right"))
    common = F.arrow_udf(_common, "long")("left", "right")
    return pairs.join(right, "b").join(left, "a").select("a", "b", "n_a", "n_b", common.alias("common"))


def _linked(compared: DataFrame, percent: int) -> DataFrame:
    """The compared pairs whose similarity reaches the threshold: (a, b)."""
    union = F.col("n_a") + F.col("n_b") - F.col("common")
    return compared.where(F.col("common") * 100 >= union * percent).select("a", "b")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and first_of_group.

    Letters A-Z count as lower case.  ``component_id`` is the smallest doc_id reachable over
    links (null if the whole group has no ids).  ``first_of_group`` names one row key of the
    group, equal for all its rows.  Documents without words are linked with nothing.
    Other columns of ``docs`` are not read.
    """
    ready(docs)
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), row_key(docs).alias("row"), "text")
    narrow = "doc_id long, row long, n_shingles long, print long"
    sketch = ["segments", "masks", "parts", "spare"]
    described = texts.mapInArrow(
        lambda b: _describe(b, size, percent, True), narrow + ", " + ", ".join(f"{c} array<long>" for c in sketch)
    )
    classes = (
        described.where("n_shingles > 0")
        .groupBy("print", "n_shingles")
        .agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in sketch])
        .checkpoint()
    )
    members = _rare_segments(classes)
    pivots = members.groupBy("segment").agg(F.count("*").alias("n"), F.min("set").alias("pivot"))
    members = members.join(pivots.where("n > 1").drop("n"), "segment").checkpoint()
    stars = members.where((F.col("set.row") != F.col("pivot.row")) & _may_link(F.col("pivot"), F.col("set"), percent))
    stars = stars.select(*_pair(F.col("pivot"), F.col("set"))).distinct()
    compared = _compared(stars, texts, size).checkpoint()
    links = _linked(compared, percent)
    links = links.unionByName(_links_between_groups(members, compared, texts, size, percent)).checkpoint()
    groups = connected_components(links, "a", "b").withColumnsRenamed({"vertex": "row", "component": "group"})
    grouped = classes.select("print", "n_shingles", "row", "doc_id").join(groups, "row", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "row")).checkpoint()
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labels = grouped.join(smallest, "group").select("print", "n_shingles", "group", "component_id")
    plain = texts.mapInArrow(lambda b: _describe(b, size, percent, False), narrow)
    return plain.join(labels, ["print", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("group", "row").alias("first_of_group"),
        "row",
    )


def _links_between_groups(members: DataFrame, compared: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between classes that share a bucket but are not in one group yet.

    In each bucket the classes outside its largest group are paired with the others, so a
    bucket of one large group makes no pairs however many classes it holds.

    Sets of different groups can only have shingles in common that several groups know.  Reduced to
    those, linked sets hardly differ, so parity sketches of the reduced sets rule most pairs out.
    """
    groups = connected_components(_linked(compared, percent), "a", "b").withColumnsRenamed({"vertex": "row", "component": "group"})
    placed = members.select("segment", "set", F.col("set.row").alias("row")).join(groups, "row", "left")
    placed = placed.withColumn("group", F.coalesce("group", "row")).drop("row").checkpoint()
    main = (
        placed.groupBy("segment", "group")
        .count()
        .groupBy("segment")
        .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1")
    )
    mixed = placed.join(main.select("segment", "main"), "segment").withColumn("row", F.col("set.row")).checkpoint()
    shared = _shared_shingles(mixed.select("row", "group").distinct().checkpoint(), texts, size)
    mixed = (
        mixed.join(shared, "row")
        .where(F.col("shared") * 100 >= F.col("set.n_shingles") * percent)
        .select("segment", "group", "main", F.struct("set.*", "shared", *PARITY).alias("set"))
        .checkpoint()
    )
    others = mixed.where("group != main").select("segment", F.col("set").alias("other"), F.col("group").alias("other_group"))
    apart = (F.col("group") == F.col("main")) | (F.col("other_group") < F.col("group"))
    needed = (F.col("other.n_shingles") + F.col("set.n_shingles")) * percent / (100 + percent)
    differing = sum(F.bit_count(F.col("other")[p].bitwiseXOR(F.col("set")[p])) for p in PARITY)
    enough = (F.least("other.shared", "set.shared") >= needed) & (
        differing <= F.col("other.shared") + F.col("set.shared") - 2 * needed
    )
    pairs = others.join(mixed, "segment").where(apart & enough & _may_link(F.col("other"), F.col("set"), percent))
    return _linked(_compared(pairs.select(*_pair(F.col("other"), F.col("set"))).distinct(), texts, size), percent)


def shingle_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")


def keep_one_per_group(docs: DataFrame, size: int = SHINGLE, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near copies: its longest by shingles.

    Of repeated rows one stays.
    """
    groups = near_duplicate_groups(docs, size, percent)
    best = groups.groupBy("first_of_group").agg(F.max_by("row", F.struct("n_shingles", "row")).alias("row")).select("row").checkpoint()
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), row_key(docs).alias("row"))
    return keyed.join(side_table(best), "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
