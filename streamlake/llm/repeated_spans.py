"""Remove long word sequences that also occur elsewhere in the collection.

A window is a fixed number of consecutive words.  Every word covered by a window whose
words also start at another place, in the same document or another, is removed.

The texts are seen as paths in a de Bruijn graph whose edges are short word runs:

1. From each window the run with the smallest hash is kept as an *anchor*.  The choice
   depends on the window's words alone, so two equal windows keep the same anchor, and
   only about one run in thirteen is ever shuffled.
2. Spark counts the anchors.  For each repeated one it also learns whether every
   occurrence goes on to the same next anchor, and comes from the same previous one.
3. Where both hold the path does not branch: anchors compact into one long path, and all
   windows inside it are repeated wherever they occur.
4. Only windows around the ends of paths and at branches are left.  Their hashes are
   counted with the document and position they came from; a window seen once is unique.

Runs are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm.tables import ready, row_key
from streamlake.llm.words import RunHasher, Words, slices

WINDOW = 35
ANCHOR = 10
# Marks the start or end of a document in place of a neighbouring anchor.
NO_NEIGHBOUR = 0

_SPACE_CLASS = r"[\x20\x09-\x0D]+"


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (a running minimum or maximum) over every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - width + size], values[width - size :]) if width > size else values


def _find_anchors(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    spread = window - anchor + 1
    for batch in (part for whole in batches for part in slices(whole)):
        words = Words(batch.column("text"))
        n = len(words.hashes)
        if n < window:
            continue
        run = RunHasher(words.hashes)
        at = np.arange(n - anchor + 1)
        runs = run(at, at + anchor)
        lowest = _sliding(np.minimum, runs, spread)
        lowest[at[: len(lowest)] + window > words.row_ends()[: len(lowest)]] = 0
        edge = np.zeros(spread - 1, dtype=np.uint64)
        chosen = np.flatnonzero((_sliding(np.maximum, np.concatenate([edge, lowest, edge]), spread) == runs) & (runs != 0))
        row = np.repeat(np.arange(batch.num_rows), words.counts)[chosen]
        link = np.full(len(chosen) + 1, NO_NEIGHBOUR, dtype=np.uint64)
        joined = np.flatnonzero(row[:-1] == row[1:])
        link[joined + 1] = run(chosen[joined], chosen[joined + 1] + anchor)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(runs[chosen].view(np.int64)),
                batch.column("row").take(pa.array(row)),
                pa.array(chosen - words.first[row]),
                pa.array(link[1:].view(np.int64)),
                pa.array(link[:-1].view(np.int64)),
            ],
            names=["anchor", "row", "position", "following", "preceding"],
        )


def _window_starts(codes: np.ndarray, n_words: int, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows hold a repeated anchor: (still to be counted, known to be repeated).

    A code is an anchor's position times 4, plus 2 if its next anchor is always the same,
    plus 1 if its previous one is.
    """
    codes = np.sort(codes)
    position, last = codes >> 2, n_words - window
    held, known = np.zeros((2, last + 2), dtype=np.int64)
    np.add.at(held, np.maximum(position - (window - anchor), 0), 1)
    np.add.at(held, np.minimum(position, last) + 1, -1)
    breaks = np.flatnonzero(((codes[:-1] & 2) == 0) | ((codes[1:] & 1) == 0))
    first = position[np.append(0, breaks + 1)]
    end = position[np.append(breaks, len(codes) - 1)] + anchor - window + 1
    path = end > first
    np.add.at(known, first[path], 1)
    np.add.at(known, end[path], -1)
    held, known = np.cumsum(held)[:-1] > 0, np.cumsum(known)[:-1] > 0
    return held & ~known, known


def _open_windows(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        words = Words(batch.column("text"))
        run = RunHasher(words.hashes)
        rows, starts = [], []
        for i, codes in enumerate(batch.column("anchors")):
            n_words = words.first[i + 1] - words.first[i]
            found = np.flatnonzero(_window_starts(codes.values.to_numpy(), n_words, window, anchor)[0])
            rows.append(np.full(len(found), i))
            starts.append(found)
        row, start = np.concatenate(rows), np.concatenate(starts)
        at = start + words.first[row]
        yield pa.RecordBatch.from_arrays(
            [pa.array(run(at, at + window).view(np.int64)), batch.column("row").take(pa.array(row)), pa.array(start)],
            names=["window", "row", "start"],
        )


def _cutter(window: int, anchor: int):
    """An Arrow function of (text, anchors, unique windows, other columns) that cuts out the repeated words."""

    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def cut_slice(batch: pa.RecordBatch) -> pa.Array:
        words = Words(batch.column("text"))
        texts: list[bytes | None] = [None] * batch.num_rows
        removed = np.zeros(batch.num_rows, dtype=np.int64)
        anchors, singles = batch.column("anchors"), batch.column("singles")
        for i in np.flatnonzero(np.asarray(anchors.is_valid())):
            a, b = words.first[i], words.first[i + 1]
            still_open, repeated = _window_starts(anchors[i].values.to_numpy(), b - a, window, anchor)
            if singles[i].is_valid:
                still_open[singles[i].values.to_numpy()] = False
            starts = np.flatnonzero(still_open | repeated)
            covered = np.zeros(b - a + 1, dtype=np.int64)
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + window, -1)
            gone = np.cumsum(covered[:-1]) > 0
            removed[i] = gone.sum()
            if removed[i]:
                begins = np.append(words.starts[a:b], words.offsets[i + 1])
                keep = np.repeat(np.append(True, ~gone), np.diff(np.append(words.offsets[i], begins)))
                texts[i] = words.data[words.offsets[i] : words.offsets[i + 1]][keep].tobytes()
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words.counts), pa.array(removed)], fields=list(kind)
        )

    def cut(text: pa.Array, anchors: pa.Array, singles: pa.Array, others: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text, anchors, singles], names=["text", "anchors", "singles"])
        parts = [cut_slice(part) for part in slices(batch)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(cut, "text string, n_words long, n_removed long")


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Cut every repeated window of ``window`` words out of ``text``.

    Returns the rows of ``docs`` with the shortened text and two more columns, ``n_words``
    and ``n_removed`` (words before, and words cut out); columns of those names are replaced.
    Kept words keep the white space that followed them.  Repeated rows count as occurrences
    of each other.  A null text has no words and stays null; texts shorter than a window
    never change.
    """
    ready(docs)
    others = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    keyed = docs.select(row_key(docs).alias("row"), "text", others.alias("others"))
    anchors = keyed.select("row", "text").mapInArrow(
        lambda batches: _find_anchors(batches, window, anchor),
        "anchor long, row long, position long, following long, preceding long",
    )

    def always_same(link: str):
        return ((F.min(link) == F.max(link)) & (F.min(link) != NO_NEIGHBOUR)).cast("long")

    repeated = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("n"), always_same("following").alias("onward"), always_same("preceding").alias("back"))
        .where("n > 1")
    )
    code = F.col("position") * 4 + F.col("onward") * 2 + F.col("back")
    per_row = anchors.join(repeated, "anchor").groupBy("row").agg(F.collect_set(code).alias("anchors")).checkpoint()
    # Both steps below read whole rows of this join, so Spark shuffles the texts once and reuses that.
    marked = keyed.join(per_row, "row", "left")
    singles = (
        marked.where("anchors IS NOT NULL")
        .mapInArrow(lambda batches: _open_windows(batches, window, anchor), "window long, row long, start long")
        .groupBy("window")
        .agg(F.count("*").alias("n"), F.min("row").alias("row"), F.min("start").alias("start"))
        .where("n = 1")
        .groupBy("row")
        .agg(F.collect_list("start").alias("singles"))
    )
    cut = _cutter(window, anchor)("text", "anchors", "singles", "others")
    result = marked.join(singles, "row", "left").select("others", "text", cut.alias("cut"))
    kept = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    columns = {c: F.col("others")[c] for c in kept} | {"text": F.coalesce("cut.text", "text")}
    ordered = [columns[c].alias(c) for c in docs.columns if c in columns]
    return result.select(*ordered, "cut.n_words", "cut.n_removed")


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to repeated spans, and a digest of what it keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _SPACE_CLASS, " "))
    return remove_repeated_spans(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
