"""Find personal data and secrets in texts: exact formats, and look-alikes that a model picks.

Four kinds have an exact format and are always reported: e-mail addresses, IP addresses, payment
cards and international phone numbers.  Beside them, loose generators propose any longer number,
anything around an ``@`` and any long key-like string.  Boosted trees score these candidates by
their format and the text before them.

There are no labels for private data, so the trees learn from candidates that settle themselves:
a card number with a right check digit, or a value assigned to a name such as ``password``, is
private; a failed check digit, a date or a plain word is not.  All others, such as a key that
stands alone in a sentence, are what the model is for.  For each generator a cutoff is
calibrated on documents the trees did not see, and only candidates above it are reported.

Everything runs as DataFrame expressions inside the row of a document; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake.llm.tables import ready

# A start guard lets a long run of characters be tried once, not from each of its positions;
# \G is the end of the match before.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_VALID_IP = rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"

# Name, pattern, and what a text must hold to be searched for it at all.
KINDS = {"email": (_EMAIL, "@"), "ip": (_IP, "[0-9]"), "card": (_CARD, "[0-9]"), "phone": (_PHONE, "[+]")}
GENERATORS = {
    "address": (r"(?:\G|(?<![^\s@<>\"]))[^\s@<>\"]++@[^\s@<>\"]++", "@"),
    "number": (r"(?:\G|(?<![0-9A-Za-z_]))\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){8,}+(?![0-9A-Za-z_])", "[0-9]"),
    "secret": (r"(?:\G|(?<![A-Za-z0-9_+/-]))(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+", "[0-9]"),
}
# Characters of the text before a candidate that its features may look at.
CONTEXT = 24

_SECRET_NAME = r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s*[:=]\s*[\"']?$"
_DATE = r"^(?:19|20)[0-9]{2}[-/.][0-9]{1,2}[-/.][0-9]{1,2}"

# What the trees may split on: patterns that a candidate, or the text before it, contains.
FORMAT = {
    "letters": "[A-Za-z]",
    "digits": "[0-9]",
    "both": "[A-Za-z][0-9]|[0-9][A-Za-z]",
    "mixed": "(?:[A-Za-z]+[0-9]+){3}|(?:[0-9]+[A-Za-z]+){3}",
    "hexadecimal": "^[0-9a-fA-F]+$",
    "capitals": "^[0-9A-Z]+$",
    "long": "^.{20}",
    "very_long": "^.{32}",
    "plus": r"^\+",
    "brackets": r"\(",
    "spaces": r"\x20",
    "hyphens": "-",
    "slashes": "/",
    "four_parts": r"^[0-9]+(?:\.[0-9]+){3}$",
    "ten_digits": "(?:[0-9][^0-9]*){10}",
    "thirteen_digits": "(?:[0-9][^0-9]*){13}",
    "sixteen_digits": "(?:[0-9][^0-9]*){16}",
    "twenty_digits": "(?:[0-9][^0-9]*){20}",
    "card_start": "^[3-6]",
    "domain": r"@[^@]*\.[A-Za-z]{2,}$",
}
BEFORE = {
    "contact": r"(?i)(?:tel|phone|fax|call|mobile|mail|contact|telefon|tél|correo)[^\s]*[\s:]*$",
    "card_name": r"(?i)(?:card|visa|karte|carte|tarjeta|iban|account|konto)[^\s]*[\s:]*$",
    "numbered": r"(?i)(?:no\.?|nr\.?|#|version|isbn|id)[\s:]*$",
}
N_FEATURES = len(FORMAT) + len(BEFORE) + len(GENERATORS)

TREES, DEPTH, RATE, SHRINK = 8, 3, 0.5, 1.0
# Least share of private ones among the unseen candidates above a cutoff.
PRECISION = 0.9
# Running sums restart in blocks, so that appending to an array stays cheap in very long texts.
BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running_sums(values: Column) -> Column:
    """The sum of each prefix of a non-empty array of longs."""

    def scan(part: Column, base: Column) -> Column:
        start = F.struct(base.alias("total"), F.array().cast("array<bigint>").alias("sums"))

        def add(so_far: Column, x: Column) -> Column:
            total = so_far["total"] + x
            return F.struct(total.alias("total"), F.concat(so_far["sums"], F.array(total)).alias("sums"))

        return F.aggregate(part, start, add, lambda done: done["sums"])

    def within(blocks: Column) -> Column:
        zero = F.lit(0).cast("long")
        sums = F.transform(blocks, lambda part: F.aggregate(part, zero, lambda a, b: a + b))
        return F.flatten(F.zip_with(blocks, F.concat(F.array(zero), scan(sums, zero)), lambda part, base: scan(F.coalesce(part, F.array().cast("array<bigint>")), base)))

    last = F.floor((F.size(values) - 1) / BLOCK).cast("int")
    return _let(values, lambda v: _let(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(v, i * BLOCK + 1, BLOCK)), within))


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """Every match of ``pattern``: (value, before, start, end), counted in code points."""

    def place(parts: Column) -> Column:
        lengths = F.transform(parts, lambda x: (F.length(x["gap"]) + F.coalesce(F.length(x["value"]), F.lit(0))).cast("long"))

        def span(x: Column, end: Column) -> Column:
            return F.struct(
                x["value"].alias("value"), F.right(x["gap"], F.lit(CONTEXT)).alias("before"),
                (end - F.length(x["value"])).alias("start"), end.alias("end"),
            )

        return F.filter(F.zip_with(parts, _running_sums(lengths), span), lambda x: x["value"].isNotNull())

    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<value:string,before:string,start:bigint,end:bigint>>")
    return F.when(text.rlike(hint), _let(parts, place)).otherwise(none)


def _n_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _is_card(value: Column) -> Column:
    return F.when(_n_digits(value).between(13, 19), F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", ""))).otherwise(False)


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(_VALID_IP),
    "card": _is_card,
    "phone": lambda value: _n_digits(value).between(9, 15),
}


def _settled(generator: str, value: Column, before: Column) -> Column:
    """1 for a candidate that proves itself private, 0 for one that can't be, null for all others."""
    if generator == "address":
        return F.when(value.rlike(rf"^(?:{_EMAIL})[.,;:!?)]*$"), 1).when(~value.rlike(r"[A-Za-z0-9]@[A-Za-z0-9]"), 0)
    if generator == "secret":
        return F.when(~value.rlike("[0-9]"), 0).when(before.rlike(_SECRET_NAME), 1)
    phone, card = value.startswith("+"), value.rlike(rf"^{_CARD}$") & _n_digits(value).between(13, 19)
    return (
        F.when(value.rlike(_DATE), 0)
        .when(phone, VALID["phone"](value).cast("int"))
        .when(value.rlike(rf"^(?:{_IP})$"), VALID["ip"](value).cast("int"))
        .when(card, _is_card(value).cast("int"))
    )


def _features(generator: str, value: Column, before: Column) -> Column:
    """All features of a candidate as the bits of one number."""
    tests = [value.rlike(p) for p in FORMAT.values()] + [before.rlike(p) for p in BEFORE.values()]
    known = sum(1 << (len(tests) + i) for i, name in enumerate(GENERATORS) if name == generator)
    return sum((F.when(test, F.lit(1 << i)).otherwise(F.lit(0)) for i, test in enumerate(tests)), F.lit(known)).cast("long")


def _spans(found: Column) -> Column:
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))


def _exact(text: Column, kind: str) -> Column:
    return _spans(F.filter(_matches(text, *KINDS[kind]), lambda x: VALID[kind](x["value"])))


def _candidates(text: Column, generator: str, settled: bool) -> Column:
    def described(x: Column) -> Column:
        fields = {"start": x["start"], "end": x["end"], "features": _features(generator, x["value"], x["before"])}
        if settled:
            fields["private"] = _settled(generator, x["value"], x["before"])
        return F.struct(*[field.alias(name) for name, field in fields.items()])

    return F.transform(_matches(text, *GENERATORS[generator]), described)


def _with_spans(docs: DataFrame, kinds: list[str], settled: bool) -> DataFrame:
    """Replace ``text`` by the spans of each kind and the candidates of each generator."""
    text = F.coalesce("text", F.lit(""))
    columns = [_exact(text, kind).alias(kind) for kind in kinds]
    columns += [_candidates(text, name, settled).alias(name) for name in GENERATORS]
    others = [c for c in docs.columns if c != "text"]
    # A generator keeps the optimizer from writing these expressions out once for every later use.
    return docs.select(*others, F.inline(F.array(F.struct(*columns))))


def _leaf(features: Column, splits: list[int]) -> Column:
    """The leaf of a tree that asks the same feature at all nodes of a level."""
    return sum((F.shiftright(features, bit).bitwiseAND(1) * (1 << i) for i, bit in enumerate(splits)), F.lit(0).cast("long")).cast("int")


def _score(features: Column, trees: list[tuple[list[int], list[float]]]) -> Column:
    leaves = (F.get(F.array(*[F.lit(v) for v in values]), _leaf(features, splits)) for splits, values in trees)
    return sum(leaves, F.lit(0.0))


def _boosted_trees(tally: DataFrame) -> list[tuple[list[int], list[float]]]:
    """Gradient boosting on (features, private, n): for each tree its splits and leaf values.

    Spark sums gradients for every leaf and feature; the driver sees those sums only, at most
    one row for each pair at a time.
    """
    # One row for each feature that is set, and one with feature -1 for the totals.
    held = [F.when(F.shiftright("features", i).bitwiseAND(1) == 1, i) for i in range(N_FEATURES)]
    spread = tally.select("*", F.explode(F.array_compact(F.array(F.lit(-1), *held))).alias("feature")).checkpoint()
    trees: list[tuple[list[int], list[float]]] = []
    for _ in range(TREES):
        chance = 1 / (1 + F.exp(-_score(F.col("features"), trees)))
        graded = spread.withColumn("chance", chance)
        slope, bend = (F.col("private") - F.col("chance")) * F.col("n"), F.col("chance") * (1 - F.col("chance")) * F.col("n")
        splits: list[int] = []
        for _ in range(DEPTH):
            leaf = _leaf(F.col("features"), splits)
            rows = graded.coalesce(1).groupBy(leaf.alias("leaf"), "feature").agg(F.sum(slope), F.sum(bend)).collect()
            sums = {(r[0], r[1]): (r[2], r[3]) for r in rows}

            def halves(feature: int) -> dict[int, tuple[float, float]]:
                """Slope and bend of each leaf after a split on ``feature``."""
                found = {}
                for leaf in {leaf for leaf, _ in sums}:
                    (g, h), (g1, h1) = sums[leaf, -1], sums.get((leaf, feature), (0.0, 0.0))
                    found[leaf], found[leaf + (1 << len(splits))] = (g - g1, h - h1), (g1, h1)
                return found

            best = max(range(N_FEATURES), key=lambda i: sum(g * g / (h + SHRINK) for g, h in halves(i).values()))
            ends = halves(best)
            splits.append(best)
        if not ends:
            break
        trees.append((splits, [RATE * g / (h + SHRINK) for g, h in (ends.get(i, (0.0, 0.0)) for i in range(1 << DEPTH))]))
    return trees


def _cutoffs(unseen: DataFrame, trees: list) -> dict[str, float]:
    """The lowest score of each generator above which enough unseen candidates are private.

    A generator without such a score gets none, and adds nothing.
    """
    names = F.array(*[F.lit(name) for name in GENERATORS])
    place = F.log2(F.shiftright("features", N_FEATURES - len(GENERATORS)).cast("double")).cast("int")
    scored = unseen.groupBy(F.get(names, place).alias("name"), _score(F.col("features"), trees).alias("score"))
    scored = scored.agg(F.sum(F.col("private") * F.col("n")).alias("private"), F.sum("n").alias("n"))
    above = Window.partitionBy("name").orderBy(F.desc("score"))
    share = (F.sum("private").over(above) + 1) / (F.sum("n").over(above) + 2)
    passed = scored.withColumn("share", share).where(F.col("share") >= PRECISION)
    return {r["name"]: r["score"] for r in passed.groupBy("name").agg(F.min("score").alias("score")).collect()}


def fit_private_data(docs: DataFrame) -> tuple[list, dict[str, float]]:
    """Trees and cutoffs learnt from all rows of ``docs``; a third of the texts is kept for the cutoffs."""
    split = docs.select("text", (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("unseen"))
    found = _with_spans(split, [], settled=True).select("unseen", F.inline(F.concat(*GENERATORS)))
    tally = found.where("private is not null").groupBy("unseen", "features", "private").agg(F.count("*").alias("n"))
    tally = tally.coalesce(1).checkpoint()  # one row for each set of features
    trees = _boosted_trees(tally.where("not unseen"))
    return trees, _cutoffs(tally.where("unseen"), trees) if trees else {}


def _n_below(sorted_values: Column, limit: Column) -> Column:
    """How many values of a sorted array are below ``limit``, by halving steps."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(31))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(sorted_values, at + (step - 1)) < limit, at + step).otherwise(at)
    )


def find_private_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``text`` replaced by arrays of (start, end), in code points.

    One column for each exact kind (``email``, ``ip``, ``card``, ``phone``) and one for what each
    generator adds (``address``, ``number``, ``secret``); columns of those names are replaced.
    Added spans never touch exact ones.  A null or empty text has no spans, repeated rows get
    equal ones, and with no candidates to learn from only exact kinds are found.
    """
    ready(docs)
    trees, cutoffs = fit_private_data(docs.select("text"))
    taken = {*KINDS, *GENERATORS, "text"}
    kept = F.struct(F.lit(0).alias("_"), *[docs[c] for c in docs.columns if c not in taken]).alias("doc")
    found = _with_spans(docs.select(kept, "text"), list(KINDS), settled=False)
    starts, ends = (F.sort_array(F.concat(*KINDS)[edge]) for edge in ("start", "end"))
    found = found.select("*", F.inline(F.array(F.struct(starts.alias("starts"), ends.alias("ends")))))

    def added(name: str) -> Column:
        free = lambda x: _n_below(F.col("starts"), x["end"]) == _n_below(F.col("ends"), x["start"] + 1)
        chosen = F.filter(name, lambda x: (_score(x["features"], trees) >= cutoffs.get(name, float("inf"))) & free(x))
        return _spans(chosen)

    rest = [F.col("doc")[c].alias(c) for c in docs.columns if c not in taken]
    found = found.select("doc", *KINDS, *[added(name).alias(name) for name in GENERATORS])
    return found.select(*rest, *KINDS, *GENERATORS)


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of exact personal data in every document, a digest of their places, and all spans."""
    found = find_private_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def written(name: str) -> Column:
        return F.transform(name, lambda x: F.concat_ws(":", F.lit(name), x["start"], x["end"]))

    def listed(names) -> Column:
        return F.array_join(F.concat(*map(written, names)), ",")

    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(KINDS), 256).alias("base_sha256"), listed([*KINDS, *GENERATORS]).alias("spans"))
