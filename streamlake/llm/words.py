"""Words of a text column as hashes, computed on whole Arrow buffers with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return.  Texts are never turned into Python strings: one pass over the
column's byte buffer finds the words, and prefix sums give the hash of any run of
bytes or words in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows are handled in slices of about this many bytes of text, so memory stays level
# however long the rows of a batch are together.
SLICE_BYTES = 1 << 20

SPACES = b" \t\n\x0b\x0c\r"
# Odd multiplier of the rolling hashes and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a one-to-one function)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class RunHasher:
    """Hashes of any runs ``values[start:end]`` from one prefix sum."""

    def __init__(self, values: np.ndarray):
        powers, self.inverse = _powers_of_base(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class Words:
    """The words of some rows: byte spans, hashes, and where each row's words begin.

    ``breaks`` tells for each byte value whether it ends a word.
    """

    def __init__(self, column: pa.Array, lower: bool = False, breaks: np.ndarray = _IS_SPACE):
        column = column.cast(pa.large_string()).fill_null("")
        _, ends, data = column.buffers()
        self.offsets = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        first, last = self.offsets[0], self.offsets[-1]
        self.offsets = self.offsets - first
        self.data = np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None else np.zeros(0, np.uint8)
        space = breaks[self.data]
        edge = np.ones(len(space) + 1, dtype=bool)
        edge[1:] = space
        edge[self.offsets] = True
        self.starts = np.flatnonzero(edge[:-1] & ~space)
        edge[:-1] = space
        edge[self.offsets] = True
        self.ends = np.flatnonzero(edge[1:] & ~space) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        letters = _LOWER[self.data] if lower else self.data
        self.hashes = RunHasher(letters.astype(np.uint64) + np.uint64(1))(self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_ends(self) -> np.ndarray:
        """For each word, the index after its row's last word."""
        return np.repeat(self.first[1:], self.counts)


def slices(batch: pa.RecordBatch, column: str = "text", rows: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``rows`` whole rows with about ``SLICE_BYTES`` of text each."""
    lengths = np.asarray(
        pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    )
    part = np.cumsum(lengths.astype(np.int64)) // SLICE_BYTES
    cuts = np.union1d(np.flatnonzero(np.diff(part)) + 1, np.append(np.arange(0, batch.num_rows, rows), batch.num_rows))
    cuts = [int(x) for x in cuts]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
