"""Find near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is the weighted set of its five-word shingles: how often each occurs
times how rare it is in the corpus. Improved consistent weighted sampling draws
shingles so that two documents draw the same one with a probability equal to
their weighted Jaccard similarity. Draws are joined to bands, and documents that
share a band are candidates.

Exact copies are one node from the start. Each node is compared with the most
central one of each of its buckets, the one with the most company over all bands:
in a group of edited copies that is the original, which all copies resemble more
than each other. So a bucket of thousands of copies costs a few comparisons for
each, not their square. Then members of one bucket that these links leave in
different groups are compared, all but the pairs whose rarest shingles prove that
they aren't similar. Every link is verified by the exact weighted Jaccard
similarity, and each connected group is a class.

Rarity is counted in a fixed number of hash buckets, a table of bounded size that
covers every shingle of every document. It weighs between 1, for a shingle that all
documents share, and 2, so common passages count for less, but the copies in a
large group don't lose their likeness because they are many.

Defined results: null and empty texts, and texts of white space, are copies of
each other; texts under five words are one shingle; letters A-Z compare without
case; rows that share a doc_id are one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.common import SPACES, stored
from parcel_audit.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, DRAWS = 12, 4           # a pair of similarity 0.8 shares a band with probability 0.998
RARITY_BUCKETS = 1 << 18
RARE_SHARE = 0.001
ROUNDING = 1e-5                # more than the error of a sum of weights, so that bounds on it leave out no pair
CHUNK_BYTES = 2_500_000
BLOCK = 1 << 15                # shingles sampled at a time, so that their numbers stay in the CPU's cache

_random = np.random.default_rng(5)
BYTE_CODES = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
for _upper in range(ord("A"), ord("Z") + 1):
    BYTE_CODES[_upper] = BYTE_CODES[_upper + 32]
IS_SPACE = np.isin(np.arange(256), [ord(c) for c in SPACES])
PLACES = _random.integers(1, 1 << 63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
WORD_PLACES = _random.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
DRAW_SEEDS = _random.integers(1, 1 << 63, BANDS * DRAWS, np.uint64) * np.uint64(2) + np.uint64(1)
# Quantiles of the Gamma(2, 1) distribution, to draw from by 16 random bits.
GAMMA = np.sort(_random.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)
LOG_GAMMA = np.log(GAMMA)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Distinct shingles of each text: ``(text number, 32-bit shingle, count)``, sorted, and a digest of its words."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    space = IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int64), [hashlib.md5(b"").digest()] * len(texts)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))), axis=0) \
        if starts[0] == 0 else np.arange(len(data)) - starts[np.maximum(np.searchsorted(starts, np.arange(len(data)), "right") - 1, 0)]
    codes = BYTE_CODES[data] * PLACES[place & 4095]
    codes[space] = 0
    words = _mixed(np.add.reduceat(codes, starts))
    owner = np.searchsorted(text_ends, starts, "right")
    end = np.searchsorted(owner, np.arange(len(texts)), "right")
    first = np.concatenate([[0], end[:-1]])
    digests = [hashlib.md5(words[a:b].tobytes()).digest() for a, b in zip(first, end)]
    at = np.arange(len(words))
    is_start = (at + SHINGLE_WORDS <= end[owner]) | (at == first[owner])
    at, owner = at[is_start], owner[is_start]
    sums = np.zeros(len(at), np.uint64)
    for j in range(SHINGLE_WORDS):
        inside = at + j < end[owner]
        sums += np.where(inside, words[np.minimum(at + j, len(words) - 1)] * WORD_PLACES[j], np.uint64(0))
    keys = np.sort(owner.astype(np.uint64) << np.uint64(32) | _mixed(sums) >> np.uint64(32))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), counts, digests


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, words, shingles, counts``: a digest of each text's words and its packed shingles and their counts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // CHUNK_BYTES):
                owner, shingles, counts, digests = shingles_of(part["text"].tolist())
                cuts = np.searchsorted(owner, np.arange(len(part) + 1))
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64"), "words": digests,
                    "shingles": [shingles[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
                    "counts": [counts[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])]})

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return texts.mapInPandas(run, "doc_id long, words binary, shingles binary, counts binary")


def shingle_rarity(sets: DataFrame) -> np.ndarray:
    """Weight of each hash bucket of shingles: 1, plus its inverse document frequency on a scale from 0 to 1.

    Shingles in fewer than ``RARE_SHARE`` of all documents count about the same.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in batches:
            for packed in batch["shingles"]:
                np.add.at(seen, np.frombuffer(packed, np.uint32) % RARITY_BUCKETS, 1)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": used, "n": seen[used]})

    found = sets.select("shingles").mapInPandas(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(RARITY_BUCKETS)
    seen[found["bucket"]] = found["n"] / max(1, sets.count())
    return (1 + np.log1p(1 / (seen + RARE_SHARE)) / np.log1p(1 / RARE_SHARE)).astype(np.float32)


def _weights(shingles: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return counts * rarity[shingles % RARITY_BUCKETS]


def draw(shingles: np.ndarray, weights: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Consistent weighted samples, one row for each set ``cuts[i]:cuts[i + 1]``, none of them empty.

    For shingle weight S and Gamma(2, 1) variables r and c and a uniform b of the
    shingle and the draw, t = floor(ln S / r + b), and the shingle with the least
    ln c - r (t - b + 1) is drawn, together with t. The least value and what
    identifies the draw share one 64-bit number, so one minimum finds both.
    """
    logs = np.log(weights).astype(np.float32)
    out = np.empty((len(cuts) - 1, len(DRAW_SEEDS)), np.uint64)
    base = shingles.astype(np.uint64) + np.uint64(1)
    for k, seed in enumerate(DRAW_SEEDS):
        h = base * seed
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        r = GAMMA[h >> np.uint64(48)]
        b = (h >> np.uint64(8) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2 ** -16)
        t = np.floor(logs / r + b)
        value = LOG_GAMMA[h >> np.uint64(24) & np.uint64(0xFFFF)] - r * (t - b + 1) + np.float32(64)
        name = (h >> np.uint64(16) ^ t.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        ranked = np.maximum(value, 0).view(np.uint32).astype(np.uint64) << np.uint64(32) | name
        out[:, k] = np.minimum.reduceat(ranked, cuts[:-1])
    return out


def band_keys(sets: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``doc_id, words, bands, draws``: keys of the bands and the packed draws; texts without words have none."""
    given = sets.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["shingles"].str.len() // 4
            keys: list = [[]] * len(batch)
            draws = [b""] * len(batch)
            filled = np.flatnonzero(sizes)
            for rows in np.split(filled, np.flatnonzero(np.diff(sizes.iloc[filled].cumsum() // BLOCK)) + 1):
                if len(rows):
                    shingles, counts = (np.frombuffer(b"".join(batch[c].iloc[rows]), np.uint32) for c in ("shingles", "counts"))
                    cuts = np.concatenate([[0], np.cumsum(sizes.iloc[rows])])
                    drawn = draw(shingles, _weights(shingles, counts, given.value), cuts)
                    joined = (drawn.reshape(len(rows), BANDS, DRAWS) * WORD_PLACES[:DRAWS]).sum(axis=2, dtype=np.uint64)
                    joined = _mixed(joined + BYTE_CODES[:BANDS])
                    for row, bands, names in zip(rows, joined.view(np.int64), drawn.astype(np.uint32)):
                        keys[row], draws[row] = bands, names.tobytes()
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "words": batch["words"],
                                "bands": keys, "draws": draws})

    return sets.mapInPandas(run, "doc_id long, words binary, bands array<long>, draws binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """The rows of ``pairs`` (``doc, other``) whose weighted Jaccard similarity is at least ``least``."""
    given = sets.sparkSession.sparkContext.broadcast(rarity)

    def similarity(a, a_counts, b, b_counts) -> float:
        a, a_counts, b, b_counts = (np.frombuffer(x, np.uint32) for x in (a, a_counts, b, b_counts))
        shared, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        common = _weights(shared, np.minimum(a_counts[at_a], b_counts[at_b]), given.value).sum()
        return common / (_weights(a, a_counts, given.value).sum() + _weights(b, b_counts, given.value).sum() - common)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [similarity(*x) >= least for x in
                     zip(batch["shingles"], batch["counts"], batch["other_shingles"], batch["other_counts"])]
            yield batch.loc[np.array(found, bool), ["doc", "other"]]

    mine = sets.select(F.col("doc_id").alias("doc"), "shingles", "counts")
    others = sets.select(F.col("doc_id").alias("other"), F.col("shingles").alias("other_shingles"),
                         F.col("counts").alias("other_counts"))
    return pairs.join(mine, "doc").join(others, "other").mapInPandas(run, "doc long, other long")


def rare_shingles(sets: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """``doc, weight, shingle, rest``: the rarest shingles of each set, which make up more than ``1 - least`` of its weight.

    ``rest`` is the weight of the shingle and all more common ones. Two sets of at least that similarity have one of these in common: were the first
    shingle they share, in order of rarity, not among them in one set, all that they
    share would weigh less than ``least`` of that set.
    """
    given = sets.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals, rare, rests = [], [], [np.zeros(0)]
            for packed, counts in zip(batch["shingles"], batch["counts"]):
                shingles = np.frombuffer(packed, np.uint32)
                order = np.lexsort((shingles, -given.value[shingles % RARITY_BUCKETS]))
                sums = _weights(shingles, np.frombuffer(counts, np.uint32), given.value)[order].cumsum(dtype=np.float64)
                n = np.searchsorted(sums, (1 - least + ROUNDING) * sums[-1], "right") + 1
                totals.append(sums[-1])
                rare.append(shingles[order[:n]])
                rests.append(sums[-1] - np.concatenate([[0], sums[:-1]])[:n])
            sizes = [len(x) for x in rare]
            yield pd.DataFrame({"doc": np.repeat(batch["doc_id"].to_numpy(), sizes), "weight": np.repeat(totals, sizes),
                                "shingle": np.concatenate([np.zeros(0, np.uint32), *rare]).view(np.int32), "rest": np.concatenate(rests)})

    return sets.select("doc_id", "shingles", "counts").mapInPandas(run, "doc long, weight double, shingle int, rest double")


def links_between_classes(members: DataFrame, central: DataFrame, nodes: DataFrame, sets: DataFrame,
                          rarity: np.ndarray, least: float) -> DataFrame:
    """All links ``doc, other`` between similar nodes that share a band and that ``central`` doesn't connect.

    What two sets share weighs at most the ``rest`` of the first shingle they share, and
    for similar ones at least ``least / (1 + least)`` of both weights. Pairs without a
    shingle that allows this can't be similar; all others are compared.
    """
    classes = stored(members.join(connected(central), "doc", "left")
                     .select("key", "doc", F.coalesce("least", "doc").alias("class")), "classes")
    mixed = classes.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b")
    open_docs = classes.join(mixed, "key", "left_semi").select("doc", "class").distinct()
    open_docs = stored(open_docs.join(nodes.select("doc", "bands"), "doc"), "open-texts")
    rare = rare_shingles(sets.join(open_docs.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi"), rarity, least)
    rare = stored(rare.join(open_docs.select("doc", "class"), "doc"), "rare-shingles")
    common = rare.groupBy("shingle").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b")
    rare = stored(rare.join(common, "shingle", "left_semi"), "common-rare-shingles")

    others = rare.select("shingle", F.col("doc").alias("other"), F.col("class").alias("other_class"),
                         F.col("weight").alias("other_weight"), F.col("rest").alias("other_rest"))
    enough = F.least("rest", "other_rest") >= (least / (1 + least) - ROUNDING) * (F.col("weight") + F.col("other_weight"))
    pairs = (rare.join(others, "shingle")
             .where((F.col("doc") < F.col("other")) & (F.col("class") != F.col("other_class")) & enough)
             .select("doc", "other").distinct())
    bands = open_docs.select("doc", "bands")
    pairs = (pairs.join(bands, "doc").join(bands.select(F.col("doc").alias("other"), F.col("bands").alias("other_bands")), "other")
             .where(F.arrays_overlap("bands", "other_bands")).select("doc", "other"))
    return similar_pairs(stored(pairs, "open-pairs"), sets, rarity, least)


def links(nodes: DataFrame, sets: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """Links ``doc, other`` that connect all similar nodes (``doc, bands``) that share a band."""
    members = nodes.select("doc", F.explode("bands").alias("key"))
    buckets = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(buckets, "key"), "bucket-members")
    company = stored(members.groupBy("doc").agg(F.sum("n").alias("company")), "company")
    centres = (members.join(company, "doc").groupBy("key")
               .agg(F.max_by("doc", F.struct("company", -F.col("doc"))).alias("other")))
    sets = stored(sets.join(company.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi"), "candidate-sets")
    pairs = members.join(centres, "key").where("doc <> other").select("doc", "other").distinct()
    central = stored(similar_pairs(pairs, sets, rarity, least), "central-links")
    between = links_between_classes(members, central, nodes, sets, rarity, least)
    return central.unionByName(stored(between, "links-between-classes"))


def connected(edges: DataFrame) -> DataFrame:
    """``doc, least``: the smallest id that each linked document can reach.

    Every turn a document takes the least label among its neighbours and then that
    label's own label, which halves long chains.
    """
    both = stored(edges.unionByName(edges.select(F.col("other").alias("doc"), F.col("doc").alias("other"))).distinct(), "edges")
    labels = both.groupBy("doc").agg(F.least(F.col("doc"), F.min("other")).alias("least"))
    while True:
        labels = stored(labels, "labels")
        near = labels.select(F.col("doc").alias("other"), F.col("least").alias("near"))
        heard = both.join(near, "other").groupBy("doc").agg(F.min("near").alias("near"))
        told = labels.join(heard, "doc").select("doc", F.col("least").alias("old"), F.least("least", "near").alias("next"))
        told = stored(told, "told-labels")
        if told.where("next < old").isEmpty():
            return labels
        of_next = told.select(F.col("doc").alias("next"), F.col("next").alias("further"))
        labels = told.join(of_next, "next", "left").select("doc", F.least("next", "further").alias("least"))


def near_duplicate_classes(docs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for each row of ``docs``; the class is the smallest id in it."""
    sets = stored(shingle_sets(docs), "shingle-sets")
    rarity = shingle_rarity(sets)
    keyed = stored(band_keys(sets, rarity), "band-keys")
    nodes = stored(keyed.groupBy("words", "bands", "draws").agg(F.min("doc_id").alias("doc")), "distinct-texts")
    groups = connected(links(nodes.select("doc", "bands", "draws"), sets, rarity, least))
    classes = nodes.join(groups, "doc", "left").select("words", F.coalesce("least", "doc").alias("class_id"))
    return keyed.select("doc_id", "words").join(classes, "words").select("doc_id", "class_id")


def one_of_each_class(docs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` without the documents that are near duplicates of one with a smaller id."""
    copies = stored(near_duplicate_classes(docs, least).where("doc_id <> class_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))
