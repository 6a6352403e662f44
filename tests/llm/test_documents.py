"""Document operators against brute-force versions on odd rows, and on an empty table."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlake.llm import jaccard_join, packing, quality_rules, repeated_spans, shards, source_mix
from tests.llm.texts import SCHEMA, odd_documents, words


@pytest.fixture(scope="module")
def rows():
    return odd_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_spans_match_brute_force(docs, rows):
    seen = Counter(tuple(w[i : i + 35]) for w in (words(r[1]) for r in rows) for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, text, *_ in rows:
        w = words(text)
        covered = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id, len(w), len(covered), tuple(x for j, x in enumerate(w) if j not in covered)] += 1
    got = repeated_spans.remove_repeated_spans(docs)
    assert got.columns == ["doc_id", "text", "source", "lang", "row", "n_words", "n_removed"]
    assert Counter((r.doc_id, r.n_words, r.n_removed, tuple(words(r.text))) for r in got.collect()) == expected


def _groups(rows, percent=80):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for r in rows:
        w = words((r[1] or "").translate(lower))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and both * 100 >= percent * (len(a) + len(sets[j]) - both):
                group = [group[j] if g == group[i] else g for g in group]
    return sets, group


def test_near_copy_groups_match_brute_force(docs, rows):
    sets, group = _groups(rows)
    smallest = defaultdict(lambda: None)
    for r, g in zip(rows, group):
        if r[0] is not None:
            smallest[g] = r[0] if smallest[g] is None else min(smallest[g], r[0])
    expected = Counter((r[0], len(s), smallest[g] if s else r[0]) for r, s, g in zip(rows, sets, group))
    got = jaccard_join.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected
    kept = jaccard_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    with_words = [r for r in kept.collect() if words(r.text)]
    assert len(with_words) == len({g for s, g in zip(sets, group) if s})


def test_quality_counts_match_brute_force(docs, rows):
    expected = Counter()
    for doc_id, text, *_ in rows:
        w, text = words(text), text or ""
        seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if words(x)]
        expected[doc_id, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)] += 1
    got = quality_rules.with_counts(docs.select("doc_id", "text")).select("doc_id", *quality_rules.COUNTS).collect()
    assert Counter(tuple(r) for r in got) == expected


def test_quality_cutoffs_need_proof(spark):
    """Made-up labels: symbols mark the bad documents, but 40 good ones prove nothing."""
    good, bad = "plain words in a row that differ " * 1 + "and go on a bit", "%%% *** &&& ### $$$ ||| <<< >>> %%% ***"
    for n, proven in ((40, False), (1000, True)):
        texts = [(i, f"{good} {i}" if i % 2 else f"{bad} {i}") for i in range(2 * n)]
        labels = spark.createDataFrame([(i, i % 2) for i in range(2 * n)] + [(None, 1), (1, 1)], "doc_id long, quality int")
        kept = quality_rules.keep_good_documents(spark.createDataFrame(texts, "doc_id long, text string"), labels)
        assert kept.count() == (n if proven else 2 * n)


def test_quality_bands_with_few_labels_are_joined(spark):
    """Made-up labels: neither the 400 good short texts nor the 400 good longer ones prove a cutoff alone."""
    texts = []
    for i in range(1600):
        n_words = 60 if i % 4 < 2 else 20
        texts.append((i, " ".join(f"{'word' if i % 2 else '%%%'}{i}x{k}" for k in range(n_words))))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1600)], "doc_id long, quality int")
    kept = quality_rules.keep_good_documents(docs, labels)
    assert {r.doc_id for r in kept.collect()} == set(range(1, 1600, 2))


def test_source_mix_reaches_targets_and_repeats(docs, rows):
    keyed = docs.select("source", F.xxhash64("doc_id", "text").alias("key"), F.size(source_mix._words("text")).cast("long").alias("size"))
    source_mix.ready(docs)
    cuts = {r.source: r for r in source_mix.source_cuts(keyed.checkpoint()).collect()}
    sizes = Counter()
    for r in rows:
        sizes[r[2]] += len(words(r[1]))
    assert {s: c.source_size for s, c in cuts.items()} == dict(sizes)
    assert sum(c.target for c in cuts.values()) == pytest.approx(1.5 * sum(sizes.values()))
    open_levels = {round(c.target / w, 6) for (s, c), w in zip(sorted(cuts.items(), key=lambda x: (x[0] is None, x[0] or "")), (5, 2, 1, 5)) if c.target < 2 * c.source_size}
    assert len(open_levels) <= 1
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    taken = Counter()
    first, second = mixed.collect(), source_mix.mix_sources(docs.repartition(5)).collect()
    for r in first:
        taken[r.source] += len(words(r.text))
    # Rows that are equal in all columns share the cut, which may round a few words away.
    assert all(abs(taken[s] - c.target) <= 3 for s, c in cuts.items())
    assert Counter(map(tuple, first)) == Counter(map(tuple, second))


def test_shards_are_even_and_slots_gapless(docs, rows, scratch_dir):
    got = shards.assign_shards(docs, 4).toPandas()
    assert len(got) == len(rows)
    assert Counter(zip(got["size"], got["text_crc32"])) == Counter((len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    largest = max(len((r[1] or "").encode()) for r in rows) + 8
    by_shard = got.groupby("shard")["size"].sum()
    assert by_shard.max() <= by_shard.sum() / 4 + largest
    shards.write_shards(docs, os.path.join(scratch_dir, "out"), 4)
    written = docs.sparkSession.read.parquet(os.path.join(scratch_dir, "out"))
    assert {r["shard"]: r["count"] for r in written.groupBy("shard").count().collect()} == got.groupby("shard").size().to_dict()


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    more = docs.sparkSession.createDataFrame([(500, "one<|endoftext|>two <| three")], "doc_id long, text string")
    pieces = packing.pack_documents(docs.select("doc_id", "text").union(more), folder, 64).toPandas()
    ends = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (ends["length"].sum() <= 64).all()
    assert all((p["offset"] == p["length"].cumsum() - p["length"]).all() for _, p in ends)
    assert pieces["length"].sum() > 0.9 * 64 * pieces["sequence_id"].nunique()
    expected = Counter()
    for doc_id, text in [(r[0], r[1]) for r in rows] + [(500, "one<|endoftext|>two <| three")]:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        for i, token in enumerate(ids):
            expected[doc_id, i, len(ids), int(token)] += 1
    got = Counter()
    for p in pieces.itertuples():
        for i, token in enumerate(np.frombuffer(p.token_ids, "<u4")):
            got[None if np.isnan(p.doc_id) else int(p.doc_id), p.start + i, p.doc_tokens, int(token)] += 1
    assert got == expected


def test_packing_survives_very_long_white_space(spark):
    from tokenizers import Tokenizer

    folder, text = os.environ["TOKENIZER_DIR"], "a" + " " * 1_000_000 + "b"
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), folder).orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(p["token_ids"], "<u4") for p in pieces])
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_empty_tables_give_empty_results(nothing):
    labels = nothing.sparkSession.createDataFrame([], "doc_id long, quality int")
    results = [
        repeated_spans.remove_repeated_spans(nothing),
        jaccard_join.near_duplicate_groups(nothing),
        jaccard_join.keep_one_per_group(nothing),
        quality_rules.keep_good_documents(nothing, labels),
        source_mix.mix_sources(nothing),
        shards.assign_shards(nothing),
        packing.pack_documents(nothing, os.environ["TOKENIZER_DIR"]),
    ]
    assert [r.count() for r in results] == [0] * len(results)
