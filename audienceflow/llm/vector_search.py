"""Exact top-k search by inner product with M-trees.

The vectors are dealt over shards of bounded size, and each shard is stored as an M-tree: pages of
vectors under routing vectors that know their covering radius and their distance to the parent's.
A block of queries meets every shard once. Each query opens the page with the best possible score
first and stops when no page can beat what it has. By the triangle inequality the stored distances
bound the score of a page or vector before anything is computed from it.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_corpus, stored

SHARD_ROWS = 16_384
QUERIES_AT_ONCE = 4_096
PAGE_ROWS = 1024
FAN_OUT = 16
#: Bounds are widened by this share of the lengths involved, to be safe from rounding.
ROUNDING = 1e-9


class MTree:
    """Pages of vectors under two or more levels of routing vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.squares = (vectors ** 2).sum(axis=1)
        self.root = self._node(np.arange(len(ids)), np.random.default_rng(len(ids)))

    def _node(self, rows: np.ndarray, rng: np.random.Generator) -> dict:
        """A page if the rows fit in one, else the entries of up to ``FAN_OUT`` nodes below."""
        if len(rows) <= PAGE_ROWS:
            return {"rows": rows}
        seeds = self.vectors[rng.choice(rows, FAN_OUT, replace=False)]
        near = (self.vectors[rows] @ seeds.T * -2 + (seeds ** 2).sum(axis=1)).argmin(axis=1)
        if np.bincount(near).max() > 0.9 * len(rows):
            near = np.arange(len(rows)) * FAN_OUT // len(rows)  # many equal vectors: any cut will do
        parts = [rows[near == k] for k in np.unique(near)]
        centres = np.stack([self.vectors[p].mean(axis=0) for p in parts])
        to_centre = [np.sqrt(((self.vectors[p] - c) ** 2).sum(axis=1)) for p, c in zip(parts, centres)]
        below = [self._node(p, rng) for p in parts]
        for node, centre, rows_below, distance in zip(below, centres, parts, to_centre):
            if "rows" in node:
                node["to_parent"] = distance
            else:
                node["to_parent"] = np.sqrt(((node["centres"] - centre) ** 2).sum(axis=1))
        return {"centres": centres, "squares": (centres ** 2).sum(axis=1),
                "radii": np.array([d.max() for d in to_centre]), "below": below}

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) of vectors with another id; ties go to the smaller id."""
        square = float(query @ query)
        length, best, order = square ** 0.5, [], 0
        least = -np.inf
        waiting = [(-np.inf, 0, self.root, None)]
        while waiting and -waiting[0][0] >= least:
            _, _, node, distance = heapq.heappop(waiting)
            leaf = "rows" in node
            squares = self.squares[node["rows"]] if leaf else node["squares"]
            at = np.arange(len(squares))
            if distance is not None and least > -np.inf:
                # No vector is nearer to the query than its distance to the parent allows.
                bound = (square + squares - (distance - node["to_parent"]) ** 2) / 2
                bound += ROUNDING * (square + squares)
                at = np.flatnonzero((bound if leaf else bound + length * node["radii"]) >= least)
            if leaf:
                rows = node["rows"][at]
                scores = self.vectors[rows] @ query
                good = np.flatnonzero((scores >= least) & (self.ids[rows] != own_id))
                if len(good):
                    best += zip((-scores[good]).tolist(), self.ids[rows[good]].tolist())
                    best = heapq.nsmallest(k, best)
                    least = -best[-1][0] if len(best) == k else -np.inf
                continue
            dots = node["centres"][at] @ query
            away = np.sqrt(np.maximum(square + squares[at] - 2 * dots, 0))
            bounds = dots + length * node["radii"][at] + ROUNDING * (square + squares[at])
            for i, bound, d in zip(at.tolist(), bounds.tolist(), away.tolist()):
                if bound >= least:
                    order += 1
                    heapq.heappush(waiting, (-bound, order, node["below"][i], d))
        return [(int(-score), i) for score, i in best]


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k best vectors for each query, by inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. Rows with a null id or
    vector take no part, nor do vectors of another length than the query's. A query is not compared
    with rows of its own id. Ties go to the smaller id. Repeated rows of ``queries`` are answered
    once; repeated rows of ``vectors`` are all candidates. No vectors, or no queries: no rows.
    """
    present = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    rows = vectors.where(present).select(F.col("vec_id").cast("long"), "vector", F.size("vector").alias("size"))
    asked = queries.where(present).select(F.col("vec_id").cast("long"), "vector",
                                          F.size("vector").alias("size")).distinct()
    shards, blocks = (max(1, -(-n // most)) for n, most in
                      ((rows.count(), SHARD_ROWS), (asked.count(), QUERIES_AT_ONCE)))

    def tree(part: pd.DataFrame) -> pd.DataFrame:
        built = MTree(part["vec_id"].to_numpy(), _matrix(part["vector"]))
        return pd.DataFrame({"size": [part["size"].iloc[0]], "tree": [pickle.dumps(built)]})

    def block(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"size": [part["size"].iloc[0]], "block": [part["part"].iloc[0]],
                             "asked": [pickle.dumps((part["vec_id"].to_numpy(), _matrix(part["vector"])))]})

    trees = stored(rows.withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int")).groupBy("size", "part")
                   .applyInPandas(tree, "size int, tree binary"), "vector-trees")
    packed = (asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
              .groupBy("size", "part").applyInPandas(block, "size int, block int, asked binary"))

    def search(batches):
        for batch in batches:
            for built, wanted in zip(batch.column(0), batch.column(1)):
                found, (ids, vectors) = pickle.loads(built.as_py()), pickle.loads(wanted.as_py())
                out = [(q, n, i, s) for n, (q, v) in enumerate(zip(ids.tolist(), vectors))
                       for s, i in found.search(q, v, k)]
                q, n, i, s = map(list, zip(*out)) if out else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q, pa.int64()), pa.array(n, pa.int32()), pa.array(i, pa.int64()),
                     pa.array(s, pa.int64())], names=["query_id", "nth", "vec_id", "score"])

    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    meetings = trees.select("size", "tree", every_block).repartition("size", "block", F.xxhash64("tree")) \
        .join(packed, ["size", "block"]).select("tree", "asked", "block")
    best = meetings.select("tree", "asked").mapInArrow(
        search, "query_id long, nth int, vec_id long, score long")
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, on components in 256ths."""
    x = F.col("embedding")
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * 256))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = read_corpus(spark, tables_dir, "embeddings").where(x.isNotNull() & finite) \
        .select("vec_id", whole.alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
