"""Hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

An anchor's positives are its best vectors of the same label by inner product. For
each of them, the negatives are the best vectors of other labels whose score lies
in a window below the positive's: near enough to be hard, far enough not to be
positives that carry a wrong label.

Both searches prune by length and by coordinate. Vectors are put into buckets of
similar length, and buckets into shards of a bounded number of rows. A score window
and the lengths give a range of angles between anchor and candidate, and by the
triangle inequality a range for every coordinate of a candidate's direction. Each
shard keeps a sorted list for every coordinate; the ranges of the anchor's focus
coordinates, its largest ones, cut pieces out of these lists, and only vectors in
all pieces are scored. Scores are exact integers.

An anchor first searches one shard. The k-th score found there narrows its windows
for all other shards; buckets too short to reach a window aren't visited.

Defined results: equal scores go to the smaller id. Rows with a null id, label or
vector, and empty vectors, take no part. Of rows that share an id the one with the
smallest label, then vector, counts. Vectors are compared only with those of the same
number of components. An anchor without positives, or without negatives in a window,
gives no rows for it. Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcel_audit.llm.common import stored

SHARD_ROWS = 20_000
BLOCK_ROWS = 50_000
FOCUS = 4
LENGTH_STEP = 1.25          # vectors of one bucket differ in length by less than this factor
FOUND = "anchor_id long, slot int, vec_id long, score long"


class CoordinateLists:
    """The vectors of a shard with a sorted list of each coordinate of their directions."""

    def __init__(self, rows: pd.DataFrame, dtype: type):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = np.stack(rows["v"].to_numpy()).astype(dtype)
        lengths = np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1))
        self.shortest, self.longest = lengths.min(), lengths.max()
        self.directions = (self.vectors / np.maximum(lengths, 1e-300)[:, None]).T.copy()
        self.order = np.argsort(self.directions, axis=1)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=1)

    def feasible(self, anchor: np.ndarray, least: float, most: float) -> np.ndarray:
        """Places of the vectors that can score between ``least`` and ``most``."""
        length = math.sqrt(float((anchor.astype(float) ** 2).sum()))
        everything = np.arange(len(self.ids))
        if not length or not self.shortest:
            return everything
        # lowest and highest cosine that reach the window with some length of this shard; the slack covers rounding
        low = least / length / (self.longest if least > 0 else self.shortest) - 1e-9
        high = most / length / (self.shortest if most > 0 else self.longest) + 1e-9
        if low > 1 or high < -1:
            return everything[:0]
        near, far = math.acos(min(high, 1.0)), math.acos(max(low, -1.0))
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        own = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        smallest = np.maximum(0, np.maximum(own - far, near - own))
        largest = np.where((own + near <= math.pi) & (own + far >= math.pi), math.pi,
                           np.maximum(np.minimum(own + near, 2 * math.pi - own - near),
                                      np.minimum(own + far, 2 * math.pi - own - far)))
        bottom, top = np.cos(largest) - 1e-9, np.cos(smallest) + 1e-9
        pieces = [(np.searchsorted(self.sorted[f], b), np.searchsorted(self.sorted[f], t, "right"))
                  for f, b, t in zip(focus, bottom, top)]
        first = min(range(len(focus)), key=lambda i: pieces[i][1] - pieces[i][0])
        places = self.order[focus[first]][slice(*pieces[first])]
        for i, f in enumerate(focus):
            if i != first and pieces[i][1] - pieces[i][0] < len(self.ids):
                values = self.directions[f][places]
                places = places[(values >= bottom[i]) & (values <= top[i])]
        return places

    def search(self, anchor, own_id: int, label: int, same_label: bool, least, most, k: int) -> list[tuple]:
        """``(slot, vec_id, score)`` of the ``k`` best vectors in each window from ``least`` to ``most``."""
        places = self.feasible(anchor, min(least), max(most))
        places = places[((self.labels[places] == label) == same_label) & (self.ids[places] != own_id)]
        many = len(places) > len(self.ids) // 4
        scores = (self.vectors @ anchor)[places] if many else self.vectors[places] @ anchor
        inside = (scores >= min(least)) & (scores <= max(most))
        scores, ids = scores[inside], self.ids[places[inside]]
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        found = []
        for slot, (low, high) in enumerate(zip(least, most)):
            start, stop = np.searchsorted(-scores, -high), np.searchsorted(-scores, -low, "right")
            found += [(slot, int(i), int(s)) for i, s in zip(ids[start:min(stop, start + k)], scores[start:stop])]
        return found


def _largest(vectors: pd.Series) -> int:
    return max(max(abs(int(v.min())), abs(int(v.max()))) for v in vectors)


def _search_shard(same_label: bool, k: int):
    def search(candidates: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(candidates) and len(anchors):
            # whole numbers below 2**53 are exact in floats, whose products are faster
            bound = _largest(candidates["v"]) * _largest(anchors["anchor"]) * len(candidates["v"].iloc[0])
            dtype = np.float64 if bound < 2 ** 53 else np.int64
            lists = CoordinateLists(candidates, dtype)
            for own, label, v, least, most in zip(anchors["anchor_id"], anchors["label"], anchors["anchor"],
                                                  anchors["least"], anchors["most"]):
                rows += [(own, *hit) for hit in lists.search(v.astype(dtype), own, label, same_label, least, most, k)]
        return pd.DataFrame(rows, columns=["anchor_id", "slot", "vec_id", "score"]).astype(
            {"anchor_id": "int64", "slot": "int32", "vec_id": "int64", "score": "int64"})
    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and slot, ranked from 1."""
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _deal(vectors: DataFrame) -> tuple[DataFrame, list]:
    """The vectors dealt into shards, and ``(size, bucket, longest, shards)`` of each length bucket.

    There is a bucket for each factor of LENGTH_STEP between the lengths, some hundred at most.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    bucket = F.when(length > 0, F.floor(F.log(length) / math.log(LENGTH_STEP))).otherwise(F.lit(-1))
    vectors = stored(vectors.withColumns({"size": F.size("v"), "length": length, "bucket": bucket}), "negatives-vectors")
    buckets = [(r["size"], r["bucket"], r["longest"], math.ceil(r["n"] / SHARD_ROWS)) for r in
               vectors.groupBy("size", "bucket").agg(F.max("length").alias("longest"), F.count("*").alias("n")).collect()]
    shards = F.create_map(*[F.lit(x) for size, b, _, n in buckets for x in (f"{size}/{b}", n)]) if buckets else F.lit(None)
    shard = F.pmod(F.xxhash64("vec_id"), F.element_at(shards, F.concat_ws("/", "size", "bucket")) if buckets else F.lit(1))
    return vectors.withColumn("shard", shard), buckets


def _search(vectors: DataFrame, buckets: list, anchors: DataFrame, blocks: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best vectors of each anchor in each of its score windows (arrays ``least`` and ``most``)."""
    keys = ["size", "bucket", "shard", "block"]
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = vectors.select("vec_id", "label", "v", "size", "bucket", "shard", block.alias("block"))
    columns = ["anchor_id", "label", "anchor", "least", "most", *keys]

    def search(asked: DataFrame) -> DataFrame:
        return dealt.groupBy(*keys).cogroup(asked.select(*columns).groupBy(*keys)).applyInPandas(
            _search_shard(same_label, k), FOUND)

    first = stored(search(anchors), "negatives-first")
    if sum(shards for *_, shards in buckets) <= 1:
        return _best(first, k)
    kth = (first.groupBy("anchor_id", "slot").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("kth"))
           .where(F.col("n") >= k)
           .groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "kth"))).alias("kth")))
    places = F.array(*[F.struct(F.lit(size).alias("size"), F.lit(b).cast("long").alias("bucket"),
                                F.lit(longest).alias("longest"), F.lit(n).alias("shards"))
                       for size, b, longest, n in buckets])
    narrowed = F.transform("least", lambda low, slot: F.greatest(low, F.coalesce(F.try_element_at("kth", slot), low)))
    elsewhere = (
        anchors.withColumnsRenamed({"bucket": "own_bucket", "shard": "own_shard"}).join(kth, "anchor_id", "left")
        .withColumn("least", narrowed)
        .withColumn("place", F.explode(F.filter(places, lambda p: (p.size == F.col("size")) & (
            p.longest * F.col("length") * (1 + 1e-9) >= F.array_min("least")))))
        .withColumns({"bucket": F.col("place.bucket"),
                      "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.col("place.shards").cast("long") - 1))})
        .where((F.col("bucket") != F.col("own_bucket")) | (F.col("shard") != F.col("own_shard")))
    )
    return _best(first.unionByName(search(elsewhere)), k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Hard negatives for each anchor and positive: ``anchor_id, positive_id, rank, negative_id`` and both scores.

    ``vectors`` has ``vec_id``, ``label`` and ``v``, an array of whole numbers; ``is_anchor`` picks
    the anchors among them. A negative's score lies between ``low_percent`` and ``high_percent``
    of the positive's.
    """
    usable = vectors.where(is_anchor.isNotNull() & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                           & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull()))
    one_each = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "v", is_anchor.alias("is_anchor"))).alias("row"))
    dealt, buckets = _deal(one_each.select("vec_id", "row.*"))
    anchors = stored(dealt.where("is_anchor").select(
        F.col("vec_id").alias("anchor_id"), "label", F.col("v").alias("anchor"), "size", "length", "bucket", "shard"),
        "negatives-anchors")
    blocks = max(1, math.ceil(anchors.count() / BLOCK_ROWS))
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id", F.lit(1)), F.lit(blocks)).cast("int"))

    def between(least: Column, most: Column) -> dict[str, Column]:
        return {"least": least, "most": most}

    anywhere = between(F.array(F.lit(-math.inf)), F.array(F.lit(math.inf)))
    best = stored(
        _search(dealt, buckets, anchors.withColumns(anywhere), blocks, True, positives)
        .select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
                F.col("score").alias("positive_score")), "negatives-positives")
    by_slot = F.array_sort(F.collect_list(F.struct("slot", "positive_score")))
    windows = (best.groupBy("anchor_id").agg(by_slot.alias("p"))
               .select("anchor_id", F.col("p.positive_score").alias("p")))
    windowed = anchors.join(windows, "anchor_id").withColumns(between(
        F.transform("p", lambda s: F.ceil(s * low_percent / 100).cast("double")),
        F.transform("p", lambda s: F.floor(s * high_percent / 100).cast("double"))))
    found = _search(dealt, buckets, windowed, blocks, False, negatives)
    return found.join(best, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
