"""Exact top-k search by inner product with ball trees.

Candidates are dealt into shards of a bounded number of rows. Each shard builds a
ball tree: nested balls around groups of vectors. For a query ``q`` no vector in
a ball scores more than ``q . centre + |q| * radius``, so the balls are opened in
the order of that bound, and the search ends when the best unopened ball can't
reach the k-th score found so far. A query first searches one shard; the k-th
score found there goes with it to all other shards, which then open few balls
and return only vectors that can still enter the result.

Queries travel in blocks of bounded size, so a task holds one shard and one block.

Defined results: scores are exact integers; equal scores go to the smaller id;
vectors that are null, empty or hold null or non-finite values take no part;
vectors are compared only with those of the same length; a repeated id is a
candidate for each of its rows.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_audit.llm.common import stored
from parcel_audit.sources.tables import read_table

SHARD_ROWS = 20_000
BLOCK_ROWS = 50_000
LEAF_ROWS = 256
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Balls around groups of rows of an integer matrix."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.centres, self.radii, self.parts = [], [], []
        self._add(np.arange(len(ids)))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _add(self, rows: np.ndarray) -> int:
        """Add the ball around ``rows``; ``parts`` gets its two halves, or the rows of a leaf."""
        points = self.vectors[rows].astype(float)
        centre = points.mean(axis=0)
        distances = np.sqrt(((points - centre) ** 2).sum(axis=1))
        node = len(self.parts)
        self.centres.append(centre)
        self.radii.append(distances.max())
        self.parts.append(rows)
        if len(rows) > LEAF_ROWS and distances.max() > 1e-6 * (1 + np.abs(centre).max()):
            far = points[distances.argmax()]
            other = points[((points - far) ** 2).sum(axis=1).argmax()]
            order = np.argsort(points @ (other - far), kind="stable")
            half = len(rows) // 2
            self.parts[node] = (self._add(rows[order[:half]]), self._add(rows[order[half:]]))
        return node

    def search(self, query: np.ndarray, own_id: int, k: int, least: float) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, -id)`` with a score of at least ``least``."""
        length = math.sqrt(float(query.astype(float) @ query.astype(float)))
        # the slack covers rounding in the bounds; scores themselves are exact
        bounds = (self.centres @ query + length * self.radii) * (1 + 1e-9 * np.sign(self.centres @ query)) + 1e-3
        best: list[tuple[int, int]] = []
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= least:
            part = self.parts[heapq.heappop(heap)[1]]
            if isinstance(part, tuple):
                for child in part:
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            scores = self.vectors[part] @ query
            ids = self.ids[part]
            good = np.flatnonzero((scores >= least) & (ids != own_id))
            if len(good) > k:
                good = good[np.lexsort((ids[good], -scores[good]))[:k]]
            best = heapq.nlargest(k, best + [(int(scores[i]), -int(ids[i])) for i in good])
            if len(best) == k:
                least = max(least, best[-1][0])
        return best


def _matrix(column: pd.Series, exact_in_floats: bool) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64 if exact_in_floats else np.int64)


def _search_shard(k: int):
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(candidates) and len(queries):
            largest = [max(abs(int(min(v.min() for v in t))), abs(int(max(v.max() for v in t))))
                       for t in (candidates["v"], queries["query"])]
            floats = largest[0] * largest[1] * len(candidates["v"].iloc[0]) < 2 ** 53
            tree = BallTree(candidates["vec_id"].to_numpy(), _matrix(candidates["v"], floats))
            asked = _matrix(queries["query"], floats)
            for own_id, least, query in zip(queries["query_id"], queries["least"], asked):
                rows += [(own_id, -i, s) for s, i in tree.search(query, own_id, k, -math.inf if pd.isna(least) else least)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")
    return search


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if any is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when((F.size(vector) > 0) & usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` candidates of highest inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``v``, an array of whole numbers. A query isn't its own candidate.
    """
    shards = max(1, math.ceil(candidates.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_ROWS))
    shard, block = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    dealt = candidates.select("vec_id", "v", F.size("v").alias("length"), shard.alias("shard"),
                              F.explode(_numbers(blocks)).alias("block"))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("query"), F.size("v").alias("length"), shard.alias("home"), block.alias("block"))

    def search(these: DataFrame) -> DataFrame:
        key = ["length", "shard", "block"]
        return dealt.groupBy(*key).cogroup(these.groupBy(*key)).applyInPandas(_search_shard(k), FOUND)

    none_yet = F.lit(None).cast("double").alias("least")
    first = stored(search(asked.select("query_id", "query", "length", F.col("home").alias("shard"), "block", none_yet)),
                   "nearest-first")
    kth = (first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least")))
    elsewhere = (asked.join(kth, "query_id", "left")
                 .withColumn("shard", F.explode(_numbers(shards)))
                 .where(F.col("shard") != F.col("home"))
                 .select("query_id", "query", "length", "shard", "block", "least"))
    found = first if shards == 1 else first.unionByName(search(elsewhere))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest other embeddings of every hundredth vector."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding"), 1024).alias("v"))
    vectors = stored(vectors.where("v IS NOT NULL"), "whole-vectors")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
