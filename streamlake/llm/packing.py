"""Pack documents into token sequences of one length with little padding.

Online sum-of-squares packing: an array counts the partly filled sequences at each fill level.
The next piece goes to the level, or to a new sequence, that makes the sum of the squared
counts smallest, which keeps levels from piling up that no later piece fits.

Each task packs its own rows in the order it reads them and keeps only open sequences in memory,
so nothing is shuffled.  What is still open at the end is cut to fill up all but one sequence.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm.tables import ready
from streamlake.llm.words import slices

LENGTH = 1024
# Token put after every document.
END_OF_DOCUMENT = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# The fast encoder overflows its stack on runs of white space of some hundred thousand characters.
LONG_SPACE = 100_000

# Byte-level BPE cuts a text by this pattern before merging; as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def load_encoding(ranks: str):
    """The byte-level BPE whose merge ranks are in the file's text ``ranks``."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=SPECIAL_TOKENS)


class Packer:
    """Sequences of up to ``length`` tokens, filled with pieces (document, start, size)."""

    def __init__(self, length: int):
        self.length = length
        # Index 0 stands for a new sequence; a full one counts for nothing.
        self.counts = np.zeros(length + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(length + 1)]

    def add(self, piece: tuple, size: int) -> list | None:
        """Place one piece; returns the sequence if that fills it."""
        if size == self.length:
            return [piece]
        counts, room = self.counts, self.length - size
        # Change of the sum of squares, halved, for each level the piece could go to.
        change = counts[size:].astype(np.float64)
        change[room] = -0.5
        change[1:] += 1 - counts[1 : room + 1]
        change[1:][counts[1 : room + 1] == 0] = np.inf
        change[0] = counts[size] + 0.5
        level = int(change.argmin())
        sequence = self.open[level].pop() if level else []
        counts[level] -= level > 0
        sequence.append(piece)
        if level == room:
            return sequence
        self.open[level + size].append(sequence)
        counts[level + size] += 1
        return None

    def rest(self) -> Iterator[list]:
        """The open sequences' pieces, fullest first, cut so that only the last one is not full."""
        filled, current = 0, []
        for sequence in (s for level in reversed(self.open) for s in level):
            for doc, start, size in sequence:
                while size:
                    taken = min(size, self.length - filled)
                    current.append((doc, start, taken))
                    start, size, filled = start + taken, size - taken, filled + taken
                    if filled == self.length:
                        yield current
                        filled, current = 0, []
        if current:
            yield current


class Encoder:
    """Token ids of texts; those with a very long run of white space take a slower way to the same ids."""

    def __init__(self, ranks: str, tokenizer: str):
        self.fast, self.tokenizer = load_encoding(ranks), tokenizer
        self.long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    @cached_property
    def slow(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.tokenizer)

    def __call__(self, text: str) -> list[int]:
        if len(text) > LONG_SPACE and self.long_space.search(text):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all") if "<|" in text else self.fast.encode_ordinary(text)


def _pack(batches: Iterator[pa.RecordBatch], files: tuple[str, str], length: int) -> Iterator[pa.RecordBatch]:
    encode, packer = Encoder(*files), Packer(length)
    # Open documents by number: (doc_id, token ids, tokens not written yet).
    docs: dict[int, list] = {}
    number = 0
    sequence_id = TaskContext.get().partitionId() << 33
    rows: list[tuple] = []

    def write(sequence: list) -> None:
        nonlocal sequence_id
        offset = 0
        for doc, start, size in sequence:
            entry = docs[doc]
            rows.append((entry[0], start, size, len(entry[1]), sequence_id, offset, entry[1][start : start + size].tobytes()))
            offset += size
            entry[2] -= size
            if not entry[2]:
                del docs[doc]
        sequence_id += 1

    def written() -> pa.RecordBatch:
        columns = list(zip(*rows))
        rows.clear()
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"],
        )

    for batch in (part for whole in batches for part in slices(whole)):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.array([*encode(text or ""), END_OF_DOCUMENT], dtype="<u4")
            docs[number] = [doc_id, ids, len(ids)]
            for start in range(0, len(ids), length):
                size = min(length, len(ids) - start)
                if full := packer.add((number, start, size), size):
                    write(full)
            number += 1
        if rows:
            yield written()
    for sequence in packer.rest():
        write(sequence)
    if rows:
        yield written()


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH) -> DataFrame:
    """Token sequences of ``length``, one row per piece of a document.

    ``token_ids`` holds the piece's ids as little-endian unsigned 32-bit numbers; ``start`` is its
    place in the document, ``sequence_id`` and ``offset`` its place in the packed data, and
    ``doc_tokens`` the document's length with the closing token.  A document is cut only where it
    is longer than a sequence, or at the end of a task.  A null text is an empty one; repeated
    rows and rows without an id are packed like all others.  Other columns are not read.
    """
    ready(docs)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    texts = []
    for name in (RANKS_FILE, TOKENIZER_FILE):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            texts.append(file.read())
    files = docs.sparkSession.sparkContext.broadcast(tuple(texts))
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _pack(batches, files.value, length),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a digest of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
