"""The prefix tree of all conversations: which openings they share, and what sharing them saves.

A node stands for a sequence of turns that some conversation starts with.  Its key is a 64-bit
hash of those turns, so equal prefixes have equal keys wherever they are computed.

Each task inserts its conversations, one batch after the other, into a *z-fast trie*.  Its nodes
are compacted: one node covers a whole run of turns without a branch or an end.  A hash table
finds a node by its *handle*, the prefix whose length is the two-fattest number (the one that
ends in most binary zeros) within the node's run.  A binary search that only probes such lengths
finds where a conversation leaves the trie in as many look-ups as its length has binary digits.
Then the runs are expanded to one row for each prefix, already counted for the whole batch, and
Spark adds up the rows of equal keys.

Long conversations are inserted in pieces of ``PIECE`` turns, each hanging from the key of the
prefix before it.  Totals over subtrees need no walk through the tree: each node belongs to its
smallest conversation, whose nodes form the lower end of that conversation's path, so running
sums along the paths give them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm.tables import ready
from streamlake.operators.scan import keyed_scan

PIECE = 256
# Conversation ids that are joined to one text before hashing.
IDS_PER_PART = 4096
WORD = r"[^\x20\x09-\x0D]+"


class _Node:
    """A run of turns, from the depth after ``above`` to ``end``, on the path of one inserted piece."""

    __slots__ = ("above", "children", "end", "keys", "n", "least", "parent", "words")

    def __init__(self, parent: _Node | None, above: int, end: int, keys: list[int], words: list[int]):
        self.parent, self.above, self.end, self.keys, self.words = parent, above, end, keys, words
        self.children: dict[int, _Node] = {}
        self.n, self.least = 0, None


def _two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that ends in most binary zeros."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class FastTrie:
    """A z-fast trie over sequences that share one starting point.

    A sequence is given by the keys of its prefixes, the key of the starting point first.
    """

    def __init__(self, keys: list[int], words: list[int]):
        self.root = _Node(None, 0, 0, keys, words)
        self.nodes = [self.root]
        self.handles: dict[int, _Node] = {}

    def _set_handle(self, node: _Node) -> None:
        self.handles[node.keys[_two_fattest(node.above, node.end)]] = node

    def _add(self, parent: _Node, end: int, keys: list[int], words: list[int]) -> _Node:
        node = _Node(parent, parent.end, end, keys, words)
        parent.children[keys[parent.end + 1]] = node
        self.nodes.append(node)
        self._set_handle(node)
        return node

    def exit_node(self, keys: list[int]) -> _Node:
        """The deepest node whose whole run lies on the path ``keys``."""
        found, low, high = self.root, 0, len(keys) - 1
        while low < high:
            length = _two_fattest(low, high)
            node = self.handles.get(keys[length])
            if node is None:
                high = length - 1
            elif node.end < len(keys) and node.keys[node.end] == keys[node.end]:
                found, low = node, node.end
            else:  # the path leaves the trie within this node's run
                high = node.above
        return found

    def insert(self, keys: list[int], words: list[int], conversation: int) -> None:
        node, last = self.exit_node(keys), len(keys) - 1
        if node.end < last:
            below = node.children.get(keys[node.end + 1])
            if below is not None:
                # Prefixes agree up to some length and differ from there on.
                same, differ = node.end + 1, min(last, below.end) + 1
                while differ - same > 1:
                    middle = (same + differ) // 2
                    same, differ = (middle, differ) if below.keys[middle] == keys[middle] else (same, middle)
                del self.handles[below.keys[_two_fattest(below.above, below.end)]]
                node = self._add(node, same, keys, words)
                node.children[below.keys[same + 1]] = below
                below.parent, below.above = node, same
                self._set_handle(below)
            if node.end < last:
                node = self._add(node, last, keys, words)
        node.n += 1
        node.least = conversation if node.least is None else min(node.least, conversation)

    def expand(self) -> Iterator[tuple[list[int], list[int], list[int], int, int]]:
        """Per node the keys, parents' keys and words of its run, its smallest conversation and their number."""
        for node in sorted(self.nodes[1:], key=lambda x: -x.end):
            parent, run = node.parent, slice(node.above + 1, node.end + 1)
            parent.n += node.n
            parent.least = node.least if parent.least is None else min(parent.least, node.least)
            yield node.keys[run], node.keys[node.above : node.end], node.words[run], node.least, node.n


def _build_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tries: dict[int, FastTrie] = {}
        for conversation, start, keys, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "start", "keys", "words"))):
            keys, words = [start, *keys], [0, *words]
            if start not in tries:
                tries[start] = FastTrie(keys, words)
            tries[start].insert(keys, words, conversation)
        runs = [run for trie in tries.values() for run in trie.expand()]
        lengths = [len(run[0]) for run in runs]
        columns = {name: [x for run in runs for x in run[i]] for i, name in enumerate(("key", "parent", "words"))}
        columns |= {name: np.repeat(np.array([run[i] for run in runs], dtype=np.int64), lengths) for i, name in ((3, "conv_id"), (4, "n_convs"))}
        yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in columns.items()})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's texts, which arrive in order, joined by commas."""
    key, digest = None, None
    for batch in batches:
        done = []
        for next_key, text in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if next_key != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = next_key, hashlib.sha256(text.encode())
            else:
                digest.update(f",{text}".encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.int64()), "ends": pa.array([d for _, d in done], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends": [digest.hexdigest()]})


def _prefix_key(depth: Column, *sums: Column) -> Column:
    return F.xxhash64(depth.cast("long"), *sums)


def _keyed_prefixes(turns: DataFrame) -> DataFrame:
    """Of ``turns`` (conv_id, place, content, words) each prefix: conv_id, depth, key, parent, words.

    A prefix is hashed as two running sums of 40-bit hashes of its turns and their depths, which
    can't overflow within eight million turns.
    """
    numbered = keyed_scan(turns, ["conv_id"], ["place"], seq_col="depth", keep_ranges="range")
    parts = {f"s{i}": F.shiftrightunsigned(F.xxhash64("content", "depth", F.lit(i)), 24) for i in (0, 1)}
    summed = keyed_scan(numbered, ["conv_id"], ["depth"], sums=parts, seq_col="again", ranges="range")
    before = [F.col(name) - part for name, part in parts.items()]
    return summed.select(
        "conv_id", "depth", _prefix_key(F.col("depth"), F.col("s0"), F.col("s1")).alias("key"),
        _prefix_key(F.col("depth") - 1, *before).alias("parent"), "words",
    )


def conversation_tree(turns: DataFrame) -> DataFrame:
    """The prefix tree of conversations given as ``turns``: conv_id, place, content and words.

    ``place`` orders the turns of a conversation, ``content`` is equal for equal turns, and
    ``words`` counts them.  A row with a null ``place`` makes a conversation known without adding
    a turn.  Returns one row for each node: conv_id (its smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens and ends_sha256.  No conversations, no nodes.
    """
    ready(turns)
    root = _prefix_key(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))
    turns = turns.checkpoint()
    known = turns.select("conv_id").distinct()
    prefixes = _keyed_prefixes(turns.where("place is not null")).checkpoint()
    at_root = known.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("key"))
    paths = prefixes.select("conv_id", "depth", "key").unionByName(at_root)

    piece = F.floor((F.col("depth") - 1) / PIECE).alias("piece")
    steps = F.sort_array(F.collect_list(F.struct("depth", "key", "words", "parent")))
    pieces = prefixes.groupBy("conv_id", piece).agg(steps.alias("steps")).select(
        "conv_id", F.col("steps")[0]["parent"].alias("start"), F.col("steps.key").alias("keys"), F.col("steps.words").alias("words")
    )
    counted = pieces.mapInArrow(_build_tries, "key long, parent long, words long, conv_id long, n_convs long")
    nodes = counted.groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    top = known.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nothing = F.lit(None).cast("long")
    nodes = nodes.unionByName(top.select(root.alias("key"), nothing.alias("parent"), F.lit(0).cast("long").alias("words"), "conv_id", "n_convs"))
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    depths = paths.groupBy("key").agg(F.first("depth").alias("depth"))
    nodes = nodes.join(depths, "key").checkpoint()

    # Each node's own share, summed from the end of its smallest conversation's path upwards.
    shares = {"saved_tokens": (F.col("n_convs") - 1) * F.col("words"), "n_leaves": (F.col("n_children") == 0).cast("long")}
    owned = keyed_scan(nodes, ["conv_id"], [-F.col("depth")], sums=shares, seq_col="nth").select("key", *shares)
    # Nodes above the part of the path that a conversation owns get all that it owns.
    totals = nodes.groupBy("conv_id").agg(F.min("depth").alias("from_depth"), *[F.sum(share).alias(name) for name, share in shares.items()])
    above = paths.join(totals, "conv_id").where("depth < from_depth").select("key", *shares)
    sums = owned.unionByName(above).groupBy("key").agg(*[F.sum(name).alias(name) for name in shares])

    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "key")
        .join(_end_digests(paths), "key", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _end_digests(paths: DataFrame) -> DataFrame:
    """(key, ends): a digest of the ids of all conversations that end at a node, in order.

    Ids are joined in parts by many tasks; the one that hashes a node's text reads parts only.
    """
    ends = paths.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    placed = keyed_scan(ends, ["key"], ["conv_id"], seq_col="nth")
    part = F.floor((F.col("nth") - 1) / IDS_PER_PART).alias("part")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = placed.groupBy("key", part).agg(ids.alias("ids"))
    return parts.repartition("key").sortWithinPartitions("key", "part").select("key", "ids").mapInArrow(_digests, "key long, ends string")


def with_shared_openings(conversations: DataFrame, group: int = 20, most: int = 4) -> DataFrame:
    """Turns of conversations whose openings are replaced by those of their group's first one.

    Conversation ``c`` starts with the first ``h`` turns of ``c - c % group`` and goes on with its
    own turns after its first ``h``, where ``h`` is below ``most`` and follows from ``c`` alone.
    This gives every group common openings of different lengths, as prompts from templates have.

    Turns are ordered by ``turn``, null first, equal ones by content.  A null role or text counts
    as empty; rows without ``conv_id`` belong to no conversation and are left out.
    """
    ready(conversations)
    role, text = (F.coalesce(conversations[c].cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select(
        conversations["conv_id"].cast("long").alias("conv_id"), conversations["turn"].cast("long").alias("turn"),
        F.xxhash64(role, text).alias("content"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    ).where("conv_id is not null")
    placed = keyed_scan(turns.checkpoint(), ["conv_id"], ["turn", "content"], seq_col="place").drop("turn").checkpoint()
    replaced = F.crc32(F.col("conv_id").cast("string")) % most
    first = placed.where((F.col("place") < most) & (F.col("conv_id") % group == 0))
    openings = first.groupBy(F.col("conv_id").alias("leader")).agg(F.sort_array(F.collect_list(F.struct("place", "content", "words"))).alias("opening"))
    known = placed.where("place = 1").select("conv_id", (F.col("conv_id") - F.col("conv_id") % group).alias("leader"))
    opened = known.join(openings, "leader", "left").select(
        "conv_id", F.inline_outer(F.filter("opening", lambda x: x["place"] <= replaced))
    )
    return opened.unionByName(placed.where(F.col("place") > replaced).select(*opened.columns))


def conversation_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of all conversations, with common openings within groups of twenty."""
    return conversation_tree(with_shared_openings(spark.read.parquet(f"{folder}/conversations.parquet")))
