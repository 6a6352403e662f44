"""Mix document sources to target weights, repeating small sources and cutting large ones.

Every document gets a hash-random key.  In key order each source is read as often as its word
budget allows: whole passes first, then up to the exact word at which the budget is spent.

The cut is found without sorting a source in one place.  Word counts are added up per
source and key range; prefix sums over the ranges tell which range holds the cut, and only
that range's documents are put in order.  Keys come from document content, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake.llm.tables import ranked, ready, row_key, side_table

# Weights of the sources in name order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
# Words of the mix as a share of all words, and how often one document may be used.
MIX_SHARE = 1.5
MAX_USES = 2
# Documents that a key range holds on average.
RANGE_ROWS = 10_000

SPACE = r"[\x20\x09-\x0D]+"


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, uses: int) -> DataFrame:
    """Add ``target`` (words, as double) to (source, source_size).

    What a source can't take beyond ``uses`` times its size goes to the others by weight.
    The level, words for each unit of weight, rises until no source newly reaches its limit.
    """
    order = ranked(sizes, F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    weighed = order.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * uses).alias("most")).checkpoint()
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        full = F.col("weight") * F.lit(level) >= F.col("most")
        taken, open_weight = weighed.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        level, before = (total * share - taken) / open_weight if open_weight else level, level
    return weighed.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def source_cuts(keyed: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, uses: int = MAX_USES) -> DataFrame:
    """Where the mix stops in each source, from documents as (source, key, size).

    Returns source, source_size, target, passes (whole readings of the source), and for the
    last, partial reading: cut_key, cut_words (words taken at that key) and cut_size (words there).
    """
    ranges = max(1, (keyed.count() // RANGE_ROWS).bit_length())
    ranged = keyed.withColumn("range", F.shiftright("key", 64 - ranges))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("size")).checkpoint()
    sizes = sums.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, uses)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes).withColumn("rest", budget - F.col("passes") * F.col("source_size")).checkpoint()

    def cut(rows: DataFrame, by: str) -> DataFrame:
        """The row of each source in which the rest of its budget ends; ``before`` counts from there."""
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy(by))
        ends = rows.withColumn("end", F.col("before") + so_far)
        return ends.where((F.col("end") > F.col("rest")) & (F.col("end") - F.col("size") <= F.col("rest")))

    small = side_table(targets.select(F.col("source").alias("of"), "rest"))
    in_range = cut(sums.join(small, F.col("source").eqNullSafe(F.col("of"))).withColumn("before", F.lit(0)), "range")
    holds = in_range.select("of", F.col("range").alias("cut_range"), "rest", (F.col("end") - F.col("size")).alias("before"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range"))
    at_key = ranged.join(side_table(holds.checkpoint()), same).groupBy("source", "key", "rest", "before").agg(F.sum("size").alias("size"))
    cuts = cut(at_key, "key").select(
        F.col("source").alias("of"),
        F.col("key").alias("cut_key"),
        (F.col("rest") - F.col("end") + F.col("size")).alias("cut_words"),
        F.col("size").alias("cut_size"),
    )
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest").checkpoint()


def with_taken(keyed: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add each document's source_size, target, passes, and ``part``: its words in the partial reading."""
    cuts = side_table(cuts.withColumnRenamed("source", "of"))
    # Rows that share the cut key share the words taken there.
    at_cut = F.floor(F.col("size") * F.col("cut_words") / F.col("cut_size"))
    part = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), at_cut).otherwise(0)
    return keyed.join(cuts, F.col("source").eqNullSafe(F.col("of"))).withColumn("part", part)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, uses: int = MAX_USES) -> DataFrame:
    """The mixed collection: rows of ``docs``, each as often as the mix reads it.

    The document at which a source's budget ends is cut after its last word that fits, its
    words joined by single spaces, and ``n_chars``, if there, is set anew.  Documents without
    words add nothing and are left out.  A null source is a source of its own.
    """
    ready(docs)
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    keyed = docs.select(whole, docs["source"], row_key(docs).alias("key"), F.size(_words("text")).cast("long").alias("size"))
    cuts = source_cuts(keyed.select("source", "key", "size").checkpoint(), weights, share, uses)
    taken = with_taken(keyed, cuts)
    copies = F.col("passes") + (F.col("part") > 0).cast("long")
    read = taken.where((F.col("size") > 0) & (copies > 0)).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    cut_off = (F.col("copy") > F.col("passes")) & (F.col("part") < F.col("size"))
    text = F.when(cut_off, F.array_join(F.slice(_words("doc.text"), F.lit(1), F.col("part").cast("int")), " ")).otherwise(F.col("doc.text"))
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(cut_off, F.length(text).cast("long")).otherwise(F.col("doc.n_chars"))
    return read.select(*[column.alias(name) for name, column in columns.items()])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = ready(spark.read.parquet(f"{folder}/documents.parquet"))
    size = F.size(_words("text")).cast("long")
    keyed = docs.select("doc_id", "source", row_key(docs).alias("key"), size.alias("size")).checkpoint()
    taken = with_taken(keyed, source_cuts(keyed.select("source", "key", "size")))
    words = (F.col("passes") * F.col("size") + F.col("part")).cast("long")
    return taken.select("doc_id", "size", "source_size", "target", words.alias("taken"))
