"""Reject low-quality documents by rules whose false rejections are bounded.

Every document gets five signals, each a whole-number level from 0 to 100.  A rule rejects
documents at or above a cutoff level.  Cutoffs come from labelled documents: for each
length band and rule, cutoffs are tested from the most lenient to the strictest with an exact
binomial test of "this cutoff rejects ``RISK / number of rules`` of the good documents or
more".  Testing stops at the first cutoff that can't rule this out.  Within one band and
rule this order needs no correction; across bands and rules the error level is divided by
their number (Bonferroni).  So with probability ``1 - ERROR`` no band loses more than
``RISK`` of its good documents.  A band with too few good labels to prove anything is first
joined with a neighbour, and the promise then holds for the two as one.  Of the proven cutoffs the one that best separates the labels
is used; if none helps, or all labels together are too few, the rule stays off.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake.llm.tables import ready, side_table

# Share of good documents of a band that all rules together may reject, and the
# probability that this promise fails.
RISK = 0.05
ERROR = 0.05
# A labelled good document lost counts as much as this many bad ones caught.
GOOD_DOCUMENT_COST = 20
# Length bands, by their smallest number of words: ratios of short texts vary more.
BANDS = (0, 50, 200, 1000)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


# Each rule's level is 100 times the first expression over the second, at most 100.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words * 20"),
}


# With fewer good labels not even a cutoff that rejects none of them is proven.
LEAST_GOOD = ceil(log(ERROR / (len(BANDS) * len(RULES))) / log(1 - RISK / len(RULES)))


def _level(rule: str) -> Column:
    part, whole = map(F.expr, RULES[rule])
    return F.least(F.lit(100), F.floor(part * 100 / F.greatest(whole, F.lit(1)))).cast("int")


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def _covered_words(places: Column, width: int) -> Column:
    """How many words the windows starting at ``places`` (ascending) cover."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        places,
        start,
        lambda seen, at: F.struct(
            (seen["n"] + width - F.greatest(F.lit(0), seen["end"] - at)).alias("n"), (at + width).alias("end")
        ),
        lambda seen: seen["n"].cast("long"),
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its counts: COUNTS, n_lines and n_capitals.  A null text has none.

    ``n_repeat_words`` counts the words in five-word windows that occur twice or more in the
    text.  Windows are sorted by hash together with their places, so long texts take n log n.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - REPEAT_WINDOW),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(REPEAT_WINDOW)]),
    )
    placed = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))

    def repeats(x: Column, i: Column) -> Column:
        same = [F.coalesce(x["hash"] == F.get("placed", i + k)["hash"], F.lit(False)) for k in (-1, 1)]
        return same[0] | same[1]

    places = F.sort_array(F.transform(F.filter("placed", repeats), lambda x: x["place"]))
    counted = (
        docs.withColumn("words", F.array_remove(F.split(text, SPACE), ""))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", _length_without(text, SPACE))
        .withColumn("n_symbols", F.length(text) - _length_without(text, SYMBOLS))
        .withColumn("n_capitals", F.length(text) - _length_without(text, r"\p{Lu}+"))
        .withColumn("lines", lines)
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("lines")))
        .drop("text", "lines")
        .withColumn("windows", F.when(F.col("n_words") > REPEAT_WINDOW, hashed))
        .drop("words")
        .withColumn("placed", F.when(F.size("windows") > F.size(F.array_distinct("windows")), placed))
        .drop("windows")
        .withColumn("n_repeat_words", F.coalesce(_covered_words(places, REPEAT_WINDOW), F.lit(0)))
        .drop("placed")
    )
    # Filters on the counts would be planned below this point with every count written out in
    # them many times over; a generator keeps them above it.
    others = [c for c in docs.columns if c != "text"]
    return counted.select(*others, F.inline(F.array(F.struct(*COUNTS, "n_lines", "n_capitals"))))


def _fails_base() -> Column:
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    return (n_words < MIN_WORDS) | (repeated * 100 > n_words * MAX_REPEATED_PERCENT)


def _band() -> Column:
    return sum(((F.col("n_words") >= low).cast("int") for low in BANDS[1:]), F.lit(0))


def _binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` draws that each hit with probability ``p``."""
    term = F.struct((n * F.log(F.lit(1 - p))).alias("log_term"), F.exp(n * F.log(F.lit(1 - p))).alias("total"))

    def add(so_far: Column, i: Column) -> Column:
        log_term = so_far["log_term"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p)))
        return F.struct(log_term.alias("log_term"), (so_far["total"] + F.exp(log_term)).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    # Beyond the mean the tail is about a half or more, which proves nothing.
    return F.when(k > n * p, F.lit(1.0)).otherwise(F.aggregate(steps, term, add, lambda x: x["total"]))


def _joined_bands(good: list[int]) -> list[list[int]]:
    """The bands, thin ones joined with their thinner neighbour, from the good labels of each."""
    joined = [([band], n) for band, n in enumerate(good)]
    while len(joined) > 1 and min(n for _, n in joined) < LEAST_GOOD:
        at = min(range(len(joined)), key=lambda i: joined[i][1])
        other = min((i for i in (at - 1, at + 1) if 0 <= i < len(joined)), key=lambda i: joined[i][1])
        low, high = sorted((at, other))
        joined[low : high + 1] = [(joined[low][0] + joined[high][0], joined[low][1] + joined[high][1])]
    return [bands for bands, _ in joined]


def proven_cutoffs(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """(band, rule, cutoff): at most one row for each band and rule.

    ``counted`` has doc_id and the counts; ``labels`` has doc_id and quality (1 good, 0 bad).
    Documents with contradictory labels, or rejected by the base rules, are left out.
    """
    quality = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
    judged = counted.where(~_fails_base()).join(quality.where("quality = most"), "doc_id")
    levels = F.array(*[F.struct(F.lit(name).alias("rule"), _level(name).alias("level")) for name in RULES])
    good = F.col("quality").cast("long")
    tally = (
        judged.select(_band().alias("band"), good.alias("good"), F.inline(levels))
        .groupBy("band", "rule", "level")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
        .checkpoint()
    )
    # Every rule has a level for each document, so any one of them counts the labels.
    found = dict(tally.where(F.col("rule") == next(iter(RULES))).groupBy("band").agg(F.sum("good")).collect())
    joined = _joined_bands([found.get(band, 0) for band in range(len(BANDS))])
    bands_of = F.create_map(*[F.lit(x) for bands in joined for band in bands for x in (band, bands)])
    tally = tally.groupBy(bands_of[F.col("band")].alias("bands"), "rule", "level").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    chain = Window.partitionBy("bands", "rule")
    strict_last = chain.orderBy(F.desc("level"))
    tests = (
        tally.withColumn("all_good", F.sum("good").over(chain))
        .withColumn("lost", F.sum("good").over(strict_last))
        .withColumn("caught", F.sum("bad").over(strict_last))
        .withColumn("chance", _binomial_tail(F.col("all_good"), F.col("lost"), RISK / len(RULES)))
        .withColumn("worst", F.max("chance").over(strict_last))
    )
    gain = F.col("caught") - F.col("lost") * GOOD_DOCUMENT_COST
    proven = tests.where((F.col("worst") <= ERROR / (len(BANDS) * len(RULES))) & (gain > 0))
    best = proven.groupBy("bands", "rule").agg(F.max_by("level", F.struct(gain, F.col("level"))).alias("cutoff"))
    return best.select(F.explode("bands").alias("band"), "rule", "cutoff")


def judge(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with counts."""
    rejected = _fails_base()
    for row in cutoffs.collect():  # one row at most for each band and rule
        rejected = rejected | ((_band() == row["band"]) & (_level(row["rule"]) >= row["cutoff"]))
    return counted.withColumns({"base_failed": _fails_base(), "kept": ~rejected})


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and every proven rule, unchanged.

    A null or empty text fails the base rules.  Repeated rows are judged alike.
    """
    ready(docs)
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "doc_id", "text")
    labelled = docs.select("doc_id", "text").join(side_table(labels.select("doc_id")), "doc_id", "left_semi")
    return judge(with_counts(whole), proven_cutoffs(with_counts(labelled), labels)).where("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    docs = ready(spark.read.parquet(f"{folder}/documents.parquet"))
    counted = with_counts(docs.select("doc_id", "text")).checkpoint()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge(counted, proven_cutoffs(counted, labels)).select("doc_id", *COUNTS, "base_failed", "kept")
