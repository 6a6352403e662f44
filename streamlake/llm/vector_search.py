"""Exact nearest neighbours by inner product, with candidates ruled out by a pivot table.

Every vector's distances to a few pivots are computed once.  By the triangle inequality the
largest difference between a query's and a candidate's distance to the same pivot is a lower
bound of their own distance, and so, with both lengths known, an upper bound of their inner
product.  Candidates are evaluated in the order of that bound until it falls below the k-th best
score found; nothing after that can enter the result.

Vectors travel in blocks.  Candidate blocks are dealt to groups, every query block visits each
group, and each group reports its best few candidates for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake.llm.tables import ready

# Components are scaled by this and rounded down to whole numbers.
SCALE = 256
NEIGHBOURS = 5
# Pivots are chosen from this many vectors, far apart from each other.
PIVOTS, PIVOT_SAMPLE = 16, 1024
BLOCK_ROWS = 4096
# Candidates for each group of blocks, and the least number of groups.
GROUP_ROWS, LEAST_GROUPS = 1 << 17, 12
# Candidates evaluated between two looks at the bound.
STEP = 64

_BLOCK = "dims int, block long, ids binary, vectors binary, distances binary"


def _whole(vectors: pa.Array, dims: int) -> np.ndarray:
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(SCALE * values).astype(np.int64).reshape(len(vectors), dims)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot, as (pivot, vector)."""
    return np.array([np.sqrt(((vectors - p).astype(np.float64) ** 2).sum(axis=1)) for p in pivots]).reshape(len(pivots), len(vectors))


def choose_pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, pivots from a bounded sample, each far from those before it."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vector").toArrow()["vector"]
    by_length: dict[int, list] = {}
    for vector in sample.to_pylist():
        by_length.setdefault(len(vector), []).append(vector)
    chosen = {}
    for dims, found in by_length.items():
        found = _whole(pa.array(found, pa.list_(pa.float64())), dims)
        picked, far = [0], _distances(found, found[:1])[0]
        while len(picked) < min(PIVOTS, len(found)):
            picked.append(int(far.argmax()))
            far = np.minimum(far, _distances(found, found[picked[-1:]])[0])
        chosen[dims] = found[picked]
    return chosen


def _blocks(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Vectors of one length packed into blocks with their pivot distances."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column("vector")))
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                for part in np.split(rows, range(BLOCK_ROWS, len(rows), BLOCK_ROWS)):
                    some = batch.take(pa.array(part))
                    ids = some.column("vec_id").to_numpy()
                    whole = _whole(some.column("vector"), int(dims))
                    near = _distances(whole, pivots.get(int(dims), whole[:0]))
                    block += 1
                    row = {"dims": [int(dims)], "block": [block], "ids": [ids.tobytes()], "vectors": [whole.tobytes()], "distances": [near.tobytes()]}
                    yield pa.RecordBatch.from_pydict(row, schema=schema)

    schema = pa.schema([("dims", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for c in ("ids", "vectors", "distances"))])
    return vectors.mapInArrow(pack, _BLOCK)


class _Side:
    """One block's ids, vectors, pivot distances and squared lengths."""

    def __init__(self, row: dict, prefix: str):
        self.ids = np.frombuffer(row[prefix + "ids"], dtype=np.int64)
        self.vectors = np.frombuffer(row[prefix + "vectors"], dtype=np.int64).reshape(len(self.ids), row["dims"])
        self.distances = np.frombuffer(row[prefix + "distances"], dtype=np.float64).reshape(-1, len(self.ids))
        self.squares = (self.vectors.astype(np.float64) ** 2).sum(axis=1)


def _search(queries: _Side, block: _Side, best: list[list[tuple]], keep: int) -> None:
    """Merge the block's candidates into each query's best (-score, vec_id, is the query's own row)."""
    for i, query in enumerate(queries.vectors):
        apart = np.zeros(len(block.ids))
        if len(block.distances):
            apart = np.abs(block.distances - queries.distances[:, i : i + 1]).max(axis=0)
        bound = (queries.squares[i] + block.squares - apart**2) / 2
        bound += np.abs(bound) * 1e-9 + 1  # rounding of the distances
        found = best[i]
        least = -found[-1][0] if len(found) == keep else -np.inf
        order = np.flatnonzero(bound >= least)
        order = order[np.argsort(-bound[order])]
        for at in range(0, len(order), STEP):
            if len(found) == keep and bound[order[at]] < -found[-1][0]:
                break
            some = order[at : at + STEP]
            scores = block.vectors[some] @ query
            if len(found) == keep:
                some, scores = some[scores >= -found[-1][0]], scores[scores >= -found[-1][0]]
            for j, score in zip(some, scores):
                own = block.ids[j] == queries.ids[i] and bool((block.vectors[j] == query).all())
                found.append((-int(score), int(block.ids[j]), own))
            found.sort()
            del found[keep:]


def _answer(batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c, pa.int64()) for c in ("query_block", "query_row", "query_id", "vec_id", "score")] + [("own", pa.bool_())])
    block, queries, best = None, None, []

    def answers() -> pa.RecordBatch:
        rows = [(block, i, int(queries.ids[i]), vec_id, -score, own) for i, found in enumerate(best) for score, vec_id, own in found]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            if row["query_block"] != block:
                if queries:
                    yield answers()
                block, queries = row["query_block"], _Side(row, "query_")
                best = [[] for _ in queries.ids]
            _search(queries, _Side(row, ""), best, keep)
    if queries:
        yield answers()


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` best candidates of each query row: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; rows where ``is_query`` holds are the queries, every other
    row a candidate for them.  Scores are inner products of the scaled whole numbers, ties go to
    the smaller vec_id.  Vectors that are null or hold a null or non-finite component, and rows
    without an id, take no part.  Only vectors of equal length are compared.  Repeated query rows
    are answered once each, and are candidates for each other.
    """
    ready(vectors)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    sound = vectors.where(F.col("vec_id").isNotNull() & finite)
    query = is_query.alias("is_query")
    sound = sound.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), query)
    pivots = choose_pivots(sound)
    groups = max(LEAST_GROUPS, sound.count() // GROUP_ROWS)
    group = F.pmod(F.xxhash64("block"), F.lit(groups).cast("long")).alias("group")
    candidates = _blocks(sound.select("vec_id", "vector"), pivots).select("*", group)
    asked = _blocks(sound.where("is_query").select("vec_id", "vector"), pivots)
    asked = asked.select(
        "dims", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"),
        *[F.col(c).alias(f"query_{c}") for c in ("block", "ids", "vectors", "distances")],
    )
    met = candidates.hint("shuffle_hash").join(asked, ["dims", "group"]).sortWithinPartitions("query_block")
    found = met.mapInArrow(
        lambda batches: _answer(batches, k + 1),
        "query_block long, query_row long, query_id long, vec_id long, score long, own boolean",
    )
    asked_row = ["query_block", "query_row", "query_id"]
    order = [F.desc("score"), F.asc("vec_id")]
    own_place = F.row_number().over(Window.partitionBy(*asked_row, "own").orderBy(*order))
    others = found.withColumn("place", own_place).where(~(F.col("own") & (F.col("place") == 1)))
    rank = F.row_number().over(Window.partitionBy(*asked_row).orderBy(*order))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_by_inner_product(vectors, F.col("vec_id") % 50 == 0)
