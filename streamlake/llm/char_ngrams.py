"""Hashed character n-grams of a text column, computed on whole Arrow batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlake.llm.tables import side_table
from streamlake.llm.words import mix, slices

# A lone surrogate can't occur in UTF-8 text, so it separates the rows.
_SEPARATOR = "\ud800"


class CharNgrams:
    """The lower-cased characters of some rows; white space counts as one kind of character."""

    def __init__(self, column: pa.Array):
        joined = _SEPARATOR.join(text or "" for text in column.to_pylist()).lower()
        self.points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.points = np.where(self.points <= 32, np.uint32(32), self.points)
        ends = self.points == ord(_SEPARATOR)
        self.rows = np.cumsum(ends)
        self.ends = ends
        self.n_rows = len(column)

    def slots(self, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """(slot, row) of every n-gram of ``size`` characters; slots are numbers of ``bits`` bits."""
        n = len(self.points) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        grams = np.full(n, size, dtype=np.uint64)
        whole = np.ones(n, dtype=bool)
        for k in range(size):
            grams = grams * np.uint64(1 << 21) ^ (grams >> np.uint64(43)) ^ self.points[k : k + n]
            whole &= ~self.ends[k : k + n]
        slots = (mix(grams) >> np.uint64(64 - bits)).astype(np.int64)
        return slots[whole], self.rows[:n][whole]

    def mean_weights(self, sizes: tuple[int, ...], bits: int, table: np.ndarray) -> np.ndarray:
        """Per row, the mean of ``table[slot]`` over its n-grams (zeros for a row without any)."""
        sums = np.zeros((self.n_rows, table.shape[1] + 1))
        for size in sizes:
            slots, rows = self.slots(size, bits)
            sums[:, -1] += np.bincount(rows, minlength=self.n_rows)
            for c in range(table.shape[1]):
                sums[:, c] += np.bincount(rows, weights=table[:, c][slots], minlength=self.n_rows)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def inverse_frequencies(docs: DataFrame, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """``log(documents / documents with the slot)`` for each slot, counted over all ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(1 << bits, dtype=np.int64)
        rows_at_once = max(1, (1 << 25) >> bits)
        for batch in (part for whole in batches for part in slices(whole, rows=rows_at_once)):
            grams = CharNgrams(batch.column("text"))
            seen = np.zeros((grams.n_rows, 1 << bits), dtype=bool)
            for slots, rows in (grams.slots(size, bits) for size in sizes):
                seen[rows, slots] = True
            holders += np.count_nonzero(seen, axis=0)
        used = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(holders[used])], names=["slot", "holders"])

    counted = docs.select("text").mapInArrow(count, "slot long, holders long").groupBy("slot").agg(F.sum("holders"))
    holders = np.zeros(1 << bits)
    for slot, n in counted.collect():  # one row at most for each of the 2**bits slots
        holders[slot] = n
    return np.log((docs.count() + 1) / (holders + 1)).clip(0)


def labelled_sample(rows: DataFrame, per_label: int, most: int) -> DataFrame:
    """A repeatable sample of (doc_id, label): about ``per_label`` rows for each label, ``most`` in all."""
    counts = rows.groupBy("label").count().checkpoint()
    each = min(per_label, most // max(1, counts.count()))
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.join(side_table(counts), "label").where(place * F.col("count") < each).drop("count")


def sparse_counts(sample: DataFrame, sizes: tuple[int, ...], bits: int) -> list[tuple[object, np.ndarray, np.ndarray]]:
    """(label, slots, counts) of each row of a bounded sample with columns label and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            grams = CharNgrams(batch.column("text"))
            keys = np.concatenate([rows << bits | slots for slots, rows in (grams.slots(n, bits) for n in sizes)])
            keys, counts = np.unique(keys, return_counts=True)
            ends = np.searchsorted(keys >> bits, np.arange(grams.n_rows + 1))
            slots, counts = (keys & ((1 << bits) - 1)).astype(np.int32), counts.astype(np.int32)
            packed = [[x[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])] for x in (slots, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *(pa.array(x, pa.binary()) for x in packed)], names=["label", "slots", "counts"])

    label = sample.schema["label"].dataType.simpleString()
    table = sample.select("label", "text").mapInArrow(count, f"label {label}, slots binary, counts binary").toArrow()
    rows = zip(*(table.column(name).to_pylist() for name in ("label", "slots", "counts")))
    return sorted(((a, np.frombuffer(b, np.int32), np.frombuffer(c, np.int32)) for a, b, c in rows), key=lambda r: (r[0], r[1].tobytes()))
