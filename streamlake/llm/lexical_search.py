"""Rank documents for text queries by shared words, exactly, with the Best Position Algorithm.

A document scores the sum of its words' *impacts* for the words of the query: rare words and
words that a short document repeats weigh more.  Statistics cover all documents.

Each task indexes its documents in blocks.  A block has one list for every word that some query
holds, ordered by impact.  For a query, the lists are read from the top; each document met there
is scored at once by direct access to all lists, which also reveals its positions in them.  In
every list the *best position* is the end of the run from the top in which all positions are
known.  A document not met yet lies beyond it in each list, so the impacts there add up to the
most it can score.  Reading stops as soon as that is strictly below the k-th score found, which
also settles ties.  A task keeps its k best from block to block, so later blocks stop early.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake.llm.tables import ready
from streamlake.llm.words import Words, slices

TOP = 50
# Queries are handled in groups of about this many words, which go to every task.
PASS_WORDS = 1_000_000
# Size of a block, in documents and in list entries.
BLOCK_DOCS, BLOCK_ENTRIES = 1 << 13, 1 << 21
# Positions read from each list before the first test whether to stop; doubled after each test.
FIRST_READ = 16
# Score of a word is weight * (SCALE * tf div (1000 * tf + 20 * m)), with m from 50 upwards by length.
SCALE = 1_000_000_000
# Stands for a missing doc_id inside the tasks, and sorts last.
NO_ID = np.iinfo(np.int64).max

# ASCII characters other than letters and digits end a word.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Queries(NamedTuple):
    """Some queries: their ids, the hashes of all their words in order, and which words each has."""

    ids: list[int | None]
    words: np.ndarray
    of_query: list[np.ndarray]


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        words = Words(batch.column("text"), lower=True, breaks=_BREAKS)
        sets = [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "words": pa.array(sets, pa.list_(pa.int64()))})


def _query_groups(queries: DataFrame) -> Iterator[Queries]:
    """The queries in groups that are small enough to send to every task."""
    terms = queries.mapInArrow(_distinct_words, "id long, words array<long>").where(F.size("words") > 0).checkpoint()
    n_groups = math.ceil((terms.agg(F.sum(F.size("words"))).first()[0] or 0) / PASS_WORDS)
    for group in range(n_groups):
        rows = terms.where(F.pmod(F.xxhash64("id", "words"), F.lit(n_groups)) == group).collect()
        if rows:
            words = np.unique(np.concatenate([r["words"] for r in rows]).astype(np.int64).view(np.uint64))
            places = [np.searchsorted(words, np.array(r["words"], dtype=np.int64).view(np.uint64)) for r in rows]
            yield Queries([r["id"] for r in rows], words, places)


def _entries(batch: pa.RecordBatch, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, word, times) of the wanted words in each row, and each row's number of words."""
    words = Words(batch.column("text"), lower=True, breaks=_BREAKS)
    place = np.minimum(np.searchsorted(wanted, words.hashes), len(wanted) - 1)
    hit = wanted[place] == words.hashes
    row = np.repeat(np.arange(batch.num_rows), words.counts)
    codes, times = np.unique(row[hit] * len(wanted) + place[hit], return_counts=True)
    return codes // len(wanted), codes % len(wanted), times, words.counts


def _count_words(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One partition's document frequencies; -1 stands for documents with words, -2 for all words."""
    found, n_docs, n_words = np.zeros(len(wanted), dtype=np.int64), 0, 0
    for batch in (part for whole in batches for part in slices(whole)):
        _, word, _, lengths = _entries(batch, wanted)
        found += np.bincount(word, minlength=len(wanted))
        n_docs, n_words = n_docs + int((lengths > 0).sum()), n_words + int(lengths.sum())
    held = np.flatnonzero(found)
    yield pa.RecordBatch.from_pydict({"word": np.append(held, [-1, -2]), "n": np.append(found[held], [n_docs, n_words])})


class _Block:
    """Impact lists over some documents, with direct access to a document's place in each list."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, word: np.ndarray, impact: np.ndarray, n_words: int):
        self.ids = ids
        order = np.lexsort((doc, -impact, word))
        self.doc, self.impact, word = doc[order], impact[order], word[order]
        self.begin = np.searchsorted(word, np.arange(n_words + 1))
        keys = word * len(ids) + self.doc
        self.at = np.argsort(keys, kind="stable")
        self.keys = keys[self.at]

    def look_up(self, docs: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of ``docs`` over ``words``, and the list positions that hold them."""
        keys = words[:, None] * len(self.ids) + docs
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[found] == keys
        places = self.at[found]
        return np.where(hit, self.impact[places], 0).sum(axis=0), places[hit]

    def best(self, words: np.ndarray, top: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` highest of ``scores`` with ``ids`` and this block's documents together."""
        words = words[self.begin[words] < self.begin[words + 1]]
        best, end = self.begin[words].copy(), self.begin[words + 1]
        known, met = np.zeros(len(self.doc), dtype=bool), np.zeros(len(self.ids), dtype=bool)
        depth, size = self.begin[words].copy(), FIRST_READ
        while len(words):
            open_lists = best < end
            most = self.impact[best[open_lists]].sum()
            if not open_lists.any() or (len(scores) == top and most < scores[-1]):
                break
            spans = [np.arange(a, min(a + size, b)) for a, b in zip(depth, end)]
            docs = np.unique(self.doc[np.concatenate(spans)])
            docs = docs[~met[docs]]
            depth, size = np.minimum(depth + size, end), size * 2
            if len(docs):
                met[docs] = True
                new, places = self.look_up(docs, words)
                known[places] = True
                scores, ids = np.concatenate([scores, new]), np.concatenate([ids, self.ids[docs]])
                order = np.lexsort((ids, -scores))[:top]
                scores, ids = scores[order], ids[order]
            for i in np.flatnonzero(open_lists):
                unknown = np.flatnonzero(~known[best[i] : depth[i]])
                best[i] = best[i] + unknown[0] if len(unknown) else depth[i]
                while best[i] < end[i] and known[best[i]]:
                    best[i] += 1
        return scores, ids


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, n_docs: int, n_words: int, top: int) -> Iterator[pa.RecordBatch]:
    none = np.zeros(0, dtype=np.int64)
    found = [(none, none)] * len(queries.ids)
    waiting: list[tuple[np.ndarray, ...]] = []

    def finish_block() -> None:
        ids, doc, word, impact = (np.concatenate(x) for x in zip(*waiting))
        waiting.clear()
        if len(doc):
            block = _Block(ids, doc, word, impact, len(queries.words))
            for i, words in enumerate(queries.of_query):
                found[i] = block.best(words, top, *found[i])

    held = 0
    for batch in (part for whole in batches for part in slices(whole, rows=BLOCK_DOCS)):
        row, word, times, lengths = _entries(batch, queries.words)
        m = 100 - 50 + (50 * lengths[row].astype(np.int64) * n_docs) // max(1, n_words)
        impact = weights[word] * ((SCALE * times) // (1000 * times + 20 * m))
        if waiting and (held + batch.num_rows > BLOCK_DOCS or sum(len(w[1]) for w in waiting) > BLOCK_ENTRIES):
            finish_block()
            held = 0
        ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        waiting.append((ids, row + held, word, impact))
        held += batch.num_rows
    if waiting:
        finish_block()
    query = np.repeat(np.arange(len(found)), [len(scores) for scores, _ in found])
    scores, ids = (np.concatenate([f[k] for f in found] or [none]) for k in (0, 1))
    above = scores > 0
    names = pa.array(queries.ids, pa.int64()).take(pa.array(query[above]))
    yield pa.RecordBatch.from_pydict({"query": query[above], "item_id": names, "doc_id": ids[above], "score": scores[above]})


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """For each row of ``queries`` (item_id, text) its ``top`` best rows of ``docs`` (doc_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by doc_id, missing ids
    last.  Only scores above 0 are returned, so a query or document without words never appears.
    Repeated documents rank one after the other; repeated queries are answered twice.  Other
    columns are not read.
    """
    ready(docs)
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in _query_groups(queries.select(queries["item_id"].cast("long").alias("id"), queries["text"])):
        counts = texts.select("text").mapInArrow(lambda batches, wanted=group.words: _count_words(batches, wanted), "word long, n long")
        held = dict(counts.groupBy("word").agg(F.sum("n")).collect())
        n_docs, n_words = held.get(-1, 0), held.get(-2, 0)
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(group.words))]
        search = _searcher(group, np.array(weights, dtype=np.int64), n_docs, n_words, top)
        best = texts.mapInArrow(search, "query long, item_id long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        known_id = F.when(F.col("doc_id") != F.lit(int(NO_ID)), F.col("doc_id")).alias("doc_id")
        result = result.unionByName(best.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", known_id, "score"))
    return result


def _searcher(queries: Queries, weights: np.ndarray, n_docs: int, n_words: int, top: int):
    return lambda batches: _search(batches, queries, weights, n_docs, n_words, top)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item, to find leaked test questions."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
