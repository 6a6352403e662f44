"""Ranked search, private data and the conversation tree against plain Python versions.

All texts, addresses, numbers, keys and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from streamlake.llm.conversation_trie import FastTrie, conversation_tree, with_shared_openings
from streamlake.llm import private_data
from streamlake.llm.lexical_search import rank_documents
from streamlake.llm.private_data import KINDS, fit_private_data, find_private_data

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EXACT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked_plainly(docs, queries, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(word for _, c in counts for word in c)
    found = []
    for item_id, text in queries:
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(1, n_words)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                for w in set(terms(text)) if w in c
            )
            if score:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


def test_ranking_equals_scoring_every_document(spark):
    words = "alpha beta gamma Delta 7 été ß x-ray".split() + [f"w{i}" for i in range(60)]
    draw = random.Random(5)
    docs = [(i, " ".join(draw.choices(words, weights=range(len(words), 0, -1), k=draw.randint(0, 40)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "..."), (7, docs[7][1]), (None, "alpha w59"), (403, "alpha " * 30000)]
    queries = [(1, "ALPHA w59 w58 alpha"), (2, None), (3, "nowhere"), (4, " ".join(words)), (None, "été w30")]
    frames = [spark.createDataFrame(rows, "item_id long, text string") for rows in (docs, queries)]
    docs_df = frames[0].withColumnRenamed("item_id", "doc_id").selectExpr("*", "'clash' as score", "1 as rank")
    found = rank_documents(docs_df.repartition(3), frames[1], top=9)
    assert sorted(map(tuple, found.collect()), key=str) == ranked_plainly(docs, queries, 9)
    assert rank_documents(docs_df.limit(0), frames[1]).count() == 0
    assert rank_documents(docs_df, frames[1].limit(0)).count() == 0


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def exact_spans(text):
    def holds(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {
            "email": True,
            "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits),
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    return {k: [(m.start(), m.end()) for m in re.finditer(p, text) if holds(k, m.group())] for k, p in EXACT.items()}


def test_exact_kinds_equal_plain_patterns(spark):
    texts = [
        None, "", "a@b.c_d@e.f @x.y a@b", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 1.2.3", "é😀 4111 1111 1111 1111, 12 4111111111111111",
        "+1 (555) 010-9999 +12 +1234567890123456 call +49-30-123456", "9" * 5000, "x" * 20000 + "@y.z", "1.1.1.1 " * 700, "a.b@c-d.e." * 300,
    ]
    draw = random.Random(3)
    texts += ["".join(draw.choices("0123 4.5-6+7@a.", k=200)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as email", "2 as starts")
    rows = find_private_data(docs).collect()
    assert len(rows) == len(texts) and all(r["starts"] == 2 for r in rows)
    for row in rows:
        assert {k: [tuple(x) for x in row[k]] for k in KINDS} == exact_spans(texts[row["doc_id"]] or ""), row["doc_id"]
    assert find_private_data(docs.limit(0)).count() == 0


def test_keys_without_a_name_are_found_from_named_ones(spark):
    draw = random.Random(9)
    key = lambda n: "".join(draw.choices("0123456789abcdef", k=n - 1)) + "7"
    texts = [f"the settings hold password={key(24)} for now" for _ in range(60)]
    texts += [f"an uncharacteristically plain sentence in part {i}" for i in range(60)]
    alone = f"do not share {key(30)} with anyone"
    docs = spark.createDataFrame(list(enumerate([*texts, alone])), "doc_id long, text string")
    trees, cutoffs = fit_private_data(docs)
    assert trees and "secret" in cutoffs
    found = {r["doc_id"]: r["secret"] for r in find_private_data(docs).collect()}
    assert [tuple(x) for x in found[120]] == [(13, 43)]
    assert all(found[i] for i in range(60)) and not any(found[i] for i in range(60, 120))


def test_private_data_is_learnt_from_every_document(spark, monkeypatch):
    seen = []
    count = lambda tally, *_: seen.append(tally.agg({"n": "sum"}).first()[0]) or {"trees": 1}
    monkeypatch.setattr(private_data, "_boosted_trees", count)
    monkeypatch.setattr(private_data, "_cutoffs", count)
    fit_private_data(spark.range(130_000).selectExpr("concat('password=', substr(sha1(string(id)), 1, 20), 'a7') AS text"))
    assert sum(seen) == 130_000


def plain_tree(rebuilt, n_words):
    members, ends, children = defaultdict(list), defaultdict(list), Counter()
    for conversation, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
        ends[tuple(turns)].append(conversation)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * n_words(node[-1]) if node else 0
    return sorted(
        (
            min(inside), len(node), min(members[node[:-1]]) if node else -1, len(inside), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, inside in members.items()
    )


def test_conversation_tree_equals_a_plain_one(spark):
    draw = random.Random(1)
    rows = []
    for c in range(130):
        if c % 40:
            said = [draw.choice(["hello", "yes please", "", "no"]) for _ in range(draw.choice([1, 2, 3, 6, 600 if c in (7, 8) else 4]))]
            rows += [(c, None if i == 0 else i, draw.choice(["user", None]), text or None, "x") for i, text in enumerate(said)]
    rows += [(c, i, "user", "hello", "x") for c in range(200, 260) for i in range(3)]
    draw.shuffle(rows)
    turns = defaultdict(list)
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or 0)):
        turns[c].append((role or "", text or ""))
    rebuilt = {}
    for c in turns:
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = turns.get(c - c % 20, [])[:h] + turns[c][h:]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    found = conversation_tree(with_shared_openings(table)).fillna({"parent_conv_id": -1})
    assert sorted(map(tuple, found.collect())) == plain_tree(rebuilt, lambda turn: len(WORD.findall(turn[1])))
    assert conversation_tree(with_shared_openings(table.limit(0))).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_trie_finds_where_a_path_leaves(seed):
    draw = random.Random(seed)
    paths = ["".join(draw.choices("ab", weights=(9, 1), k=draw.randint(0, 40))) for _ in range(200)]
    keyed = lambda path: [hash(path[:i]) for i in range(len(path) + 1)]
    trie = FastTrie(keyed(""), [0])
    for i, path in enumerate(paths):
        trie.insert(keyed(path), [1] * (len(path) + 1), i)
        assert trie.exit_node(keyed(path)).end == len(path)
    counts = {key: n for keys, _, _, _, n in trie.expand() for key in keys}
    prefixes = Counter(hash(path[:i]) for path in paths for i in range(1, len(path) + 1))
    assert counts == prefixes
