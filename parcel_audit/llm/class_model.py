"""Score texts with a class-based bigram model (Brown clustering).

Words are assigned to classes so that the class of a word tells as much as
possible about the class of the next one. The probability of a word is that of
its class after the previous word's class, times the word's share of its class.

Training counts all words and all pairs of neighbouring words. The exchange
algorithm visits the most frequent words, split over the cluster, and moves each
to the class where the likelihood of the pairs gains most, until few move. Every
other word then joins the class that fits the classes of its neighbours best, and
the pairs of classes are counted anew. One more class holds the words whose few
neighbours don't tell; unknown words are scored like these. Words with a number
are kept in order with their text; the rarest, whose number of kinds grows with the
corpus, are joined to the places where they stand.

Word shares are add-one smoothed with one place for unknown words, so the score of
a text is the sum of ``log10(count + 1)`` of its tokens plus a term for each pair
of classes.

Defined results: null texts are empty texts, of which the end token is scored;
documents with a null id are trained on; repeated rows are scored each for itself;
if nothing is trained on, every token is unknown.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_audit.llm.common import stored
from parcel_audit.sources.tables import read_table

CLASSES = 64
CLUSTERED_WORDS = 8_192     # words that form the classes; the others join them
COMMON_WORDS = 200_000      # words whose counts every task holds; the others are joined
WORD_BLOCKS = 64
MAX_PASSES = 12
CHUNK_BYTES = 8_000_000
MOVE_COST = np.log(CLASSES)     # log likelihood that a rare word must gain by a class: what naming the class costs
PAIR_WEIGHT = 0.98          # of the class model; the rest is the plain word frequency
PRIOR = 2.0                 # pseudo-count of the class frequencies in each row of transitions
RARE, END = CLASSES, CLASSES + 1    # classes beside the exchanged ones
KINDS = CLASSES + 2


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, A-Z in lower case; ``bytes`` methods touch ASCII letters and spaces only."""
    return text.lower().split()


def _chunks(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield from (part for _, part in batch.groupby(batch[column].str.len().cumsum() // CHUNK_BYTES))


def _bytes(docs: DataFrame, *columns: str | Column) -> DataFrame:
    return docs.select(*columns, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts."""
    def run(batches):
        for part in _chunks(batches, "text"):
            counts = Counter(chain.from_iterable(map(words_of, part["text"])))
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return _bytes(docs).mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encode(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """``row, doc_id, held_out, ids, others``: each text as numbers of ``words``, with the end after them.

    The number after the last word stands for all ``others``, which follow in order; the next one for the end.
    """
    other, end = len(words), len(words) + 1
    number = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(words)})

    def run(batches):
        get = number.value.get
        for part in _chunks(batches, "text"):
            ids, others = [], []
            for text in part.pop("text"):
                split = words_of(text)
                seen = np.fromiter(chain(map(get, split, repeat(other)), (end,)), np.int32, len(split) + 1)
                ids.append(seen.tobytes())
                others.append([split[i] for i in np.flatnonzero(seen == other)])
            yield part.assign(doc_id=part["doc_id"].astype("Int64"), ids=ids, others=others)

    return _bytes(docs, F.monotonically_increasing_id().alias("row"), "doc_id", "held_out").mapInPandas(
        run, "row long, doc_id long, held_out boolean, ids binary, others array<binary>")


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Encoded texts in chunks: their rows, all their numbers in a row, and the number before each."""
    for part in _chunks(batches, "ids"):
        ids = np.frombuffer(b"".join(part["ids"]), np.int32)
        yield part, ids, np.roll(ids, 1)    # every text ends, so an end comes before the first word too


def count_pairs(encoded: DataFrame, n_words: int, end: int) -> DataFrame:
    """``before, after, n``: how often two of the first ``n_words`` words (by number) are neighbours.

    The number after the last word stands for all other words, the next one for the end of a text.
    """
    def run(batches):
        for _, ids, before in _texts(batches):
            seen, last = (np.where(x == end, n_words + 1, np.minimum(x, n_words)).astype(np.int64) for x in (ids, before))
            pairs, n = np.unique(last * (n_words + 2) + seen, return_counts=True)
            yield pd.DataFrame({"before": pairs // (n_words + 2), "after": pairs % (n_words + 2), "n": n})

    return (encoded.select("ids").mapInPandas(run, "before long, after long, n long")
            .groupBy("before", "after").agg(F.sum("n").alias("n")))


def _neighbour_blocks(pairs: DataFrame, n_words: int) -> DataFrame:
    """Rows of (word, neighbour, after?, n) packed by block of words; a block is bounded by the vocabulary."""
    sides = pairs.select(F.col("before").alias("word"), F.col("after").alias("neighbour"), F.lit(1).alias("after"), "n") \
        .unionByName(pairs.select(F.col("after").alias("word"), F.col("before").alias("neighbour"),
                                  F.lit(0).alias("after"), "n"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows[["word", "neighbour", "after", "n"]].to_numpy(np.int64)
        return pd.DataFrame({"rows": [table[np.argsort(table[:, 0], kind="stable")].tobytes()]})

    # the two special numbers share blocks with words, and their own pairs complete the class totals
    return sides.groupBy(F.pmod("word", F.lit(WORD_BLOCKS)).alias("block")).applyInPandas(pack, "rows binary")


def _class_pairs(parts: DataFrame) -> np.ndarray:
    """The matrix of class pairs that rows of ``pair, n`` add up to."""
    sums = parts.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(KINDS ** 2)
    total[sums["pair"]] = sums["n"]
    return total.reshape(KINDS, KINDS)


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(rows: np.ndarray, classes: np.ndarray, totals: np.ndarray, movable: np.ndarray) -> list[tuple[int, int]]:
    """Move each movable word of a block to its best class; returns ``(word, class)``.

    ``rows`` has word, neighbour, after?, n, sorted by word; ``totals`` counts
    pairs of classes and is kept up to date as words move.
    """
    moved, totals, classes = [], totals.copy(), classes.copy()
    bounds = np.flatnonzero(np.diff(rows[:, 0])) + 1
    for part in np.split(rows, bounds):
        word = part[0, 0]
        if word >= len(movable) or not movable[word]:
            continue
        own = part[:, 1] == word
        itself = part[own & (part[:, 2] == 1), 3].sum()
        after, before = (np.bincount(classes[p[:, 1]], p[:, 3], minlength=len(totals))
                         for p in (part[~own & (part[:, 2] == side)] for side in (1, 0)))
        old = classes[word]
        totals[old] -= after
        totals[:, old] -= before
        totals[old, old] -= itself
        diagonal = np.diag(totals)[:CLASSES]
        row_gain = _x_log_x(totals[:CLASSES] + after) - _x_log_x(totals[:CLASSES])
        column_gain = _x_log_x(totals.T[:CLASSES] + before) - _x_log_x(totals.T[:CLASSES])
        both = (after + before)[:CLASSES] + itself
        gain = (row_gain.sum(axis=1) + column_gain.sum(axis=1)
                - np.diag(row_gain[:, :CLASSES]) - np.diag(column_gain[:, :CLASSES])
                + _x_log_x(diagonal + both) - _x_log_x(diagonal))
        for margin, count in ((totals.sum(axis=1), after.sum() + itself), (totals.sum(axis=0), before.sum() + itself)):
            gain -= _x_log_x(margin[:CLASSES] + count) - _x_log_x(margin[:CLASSES])
        new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
        totals[new] += after
        totals[:, new] += before
        totals[new, new] += itself
        if new != old:
            classes[word] = new
            moved.append((int(word), new))
    return moved


def cluster(pairs: DataFrame, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the words (and the two special numbers) and the counts of class pairs.

    Blocks of words are exchanged side by side on the class totals of the pass
    before, every second word in turn, so that neighbours don't swap for ever.
    Only class totals and moves, both bounded, return to the driver.
    """
    blocks = stored(_neighbour_blocks(pairs, n_words), "word-neighbours")
    classes = np.concatenate([np.arange(n_words) % CLASSES, [RARE, END]])
    context = pairs.sparkSession.sparkContext

    def totals_of(classes: np.ndarray) -> np.ndarray:
        given = context.broadcast(classes)

        def run(batches):
            total = np.zeros(KINDS ** 2)
            for packed in chain.from_iterable(b["rows"] for b in batches):
                rows = np.frombuffer(packed, np.int64).reshape(-1, 4)
                rows = rows[rows[:, 2] == 1]
                total += np.bincount(given.value[rows[:, 0]] * KINDS + given.value[rows[:, 1]], rows[:, 3],
                                     minlength=len(total))
            yield pd.DataFrame({"pair": np.arange(len(total)), "n": total})

        return _class_pairs(blocks.mapInPandas(run, "pair int, n double"))

    totals = totals_of(classes)
    for turn in range(MAX_PASSES):
        given = context.broadcast((classes, totals, np.arange(n_words) % (2 * WORD_BLOCKS) // WORD_BLOCKS == turn % 2))

        def run(batches):
            for packed in chain.from_iterable(b["rows"] for b in batches):
                yield pd.DataFrame(exchange(np.frombuffer(packed, np.int64).reshape(-1, 4), *given.value),
                                   columns=["word", "class"], dtype="int64")

        moves = blocks.mapInPandas(run, "word long, class long").toPandas()
        classes = classes.copy()
        classes[moves["word"]] = moves["class"]
        totals = totals_of(classes)
        if len(moves) < 0.002 * n_words:
            break
    return classes, totals


def transition_table(totals: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Probability of each class after each class, smoothed by how frequent the classes with any ``mass`` are."""
    share = (totals.sum(axis=0) + 1) * (mass > 0)
    return (totals + PRIOR * share / share.sum()) / (totals.sum(axis=1, keepdims=True) + PRIOR)


def classify_others(encoded: DataFrame, kinds: np.ndarray, n_clustered: int, fit: np.ndarray) -> DataFrame:
    """``id, word, n, class`` of all words that the exchange left out, by the classes of their neighbours.

    ``kinds`` has the class of each number; ``fit`` the log probability of each class pair, less
    the size of the class, for a word as second and as first of the pair. Words with a number have no ``word``.
    """
    other, end = len(kinds) - 2, len(kinds) - 1
    given = encoded.sparkSession.sparkContext.broadcast((kinds, fit))

    def contexts(batches):
        kinds = given.value[0]
        for part, ids, before in _texts(batches):
            at = np.flatnonzero((ids >= n_clustered) & (ids != end))
            seen = ids[at].astype(np.int64)
            pair = kinds[before[at]] * KINDS + kinds[ids[at + 1]]
            numbered = seen != other
            codes, n = np.unique(seen[numbered] * KINDS ** 2 + pair[numbered], return_counts=True)
            yield pd.DataFrame({"id": codes // KINDS ** 2, "word": None, "pair": codes % KINDS ** 2, "n": n})
            yield pd.DataFrame({"id": other, "word": list(chain.from_iterable(part["others"])),
                                "pair": pair[~numbered], "n": 1})

    def choose(batches):
        as_second, as_first = given.value[1]
        for batch in batches:
            word = np.repeat(np.arange(len(batch)), batch["pairs"].str.len()) * KINDS
            pair, n = (np.concatenate([*batch[c], np.zeros(0, np.int64)]).astype(np.int64) for c in ("pairs", "counts"))
            before, after = (np.bincount(word + side, n, minlength=len(batch) * KINDS).reshape(-1, KINDS)
                             for side in (pair // KINDS, pair % KINDS))
            gain = (before @ as_second + after @ as_first.T)[:, :END]
            gain[:, RARE] += MOVE_COST
            yield batch[["id", "word"]].assign(n=before.sum(axis=1).astype(np.int64), **{"class": gain.argmax(axis=1)})

    # one shuffle by word serves both groupings; no word left out holds more than one in ``n_clustered`` tokens
    return (encoded.select("ids", "others").mapInPandas(contexts, "id int, word binary, pair int, n long")
            .repartition("id", "word")
            .groupBy("id", "word", "pair").agg(F.sum("n").alias("n"))
            .groupBy("id", "word").agg(F.collect_list("pair").alias("pairs"), F.collect_list("n").alias("counts"))
            .mapInPandas(choose, "id int, word binary, n long, class int"))


def places_of_others(encoded: DataFrame, kinds: np.ndarray, classes: DataFrame) -> DataFrame:
    """``row, held_out, n, before, class, after`` for each word without a number, wherever it stands.

    ``before`` and ``after`` are the neighbours' classes; ``after`` is null where the next word has a row
    of its own here. Words that ``classes`` lacks are unknown: they are of class ``RARE`` and have no ``n``.
    """
    other = len(kinds) - 2
    given = encoded.sparkSession.sparkContext.broadcast(np.where(np.arange(len(kinds)) == other, -1, kinds))

    def run(batches):
        for part, ids, before in _texts(batches):
            at = np.flatnonzero(ids == other)
            rows = part.loc[:, ["row", "held_out"]].loc[part.index.repeat(part["others"].str.len())]
            yield rows.assign(place=at, word=list(chain.from_iterable(part["others"])),
                              before=given.value[before[at]], after=given.value[ids[at + 1]] if len(at) else at)

    places = encoded.select("row", "held_out", "ids", "others").where(F.size("others") > 0).mapInPandas(
        run, "row long, held_out boolean, place long, word binary, before int, after int")
    known = places.join(classes.select("word", "n", "class"), "word", "left").withColumn("class", F.coalesce("class", F.lit(RARE)))
    last = F.lag("class").over(Window.partitionBy("row").orderBy("place"))
    return known.select("row", "held_out", "n", F.when(F.col("before") < 0, last).otherwise(F.col("before")).alias("before"),
                        "class", F.when(F.col("after") >= 0, F.col("after")).alias("after"))


def score_texts(docs: DataFrame) -> DataFrame:
    """``docs``' ``doc_id`` and ``held_out`` with the token counts and scores of each text.

    The model learns from the texts that are not ``held_out``. ``base_score`` is the plain
    word-frequency model, ``score`` the class model, both as log10 probability;
    ``train_tokens`` is the size of the training texts.
    """
    context = docs.sparkSession.sparkContext
    training = docs.where(~F.col("held_out"))
    counts = stored(count_words(training), "word-counts")
    ends = training.count()
    size = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, types = size[1] + ends, size[0] + (ends > 0)

    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    words, n = [bytes(w) for w in common["word"]], common["n"].to_numpy(np.int64)
    other, end = len(words), len(words) + 1
    encoded = stored(encode(docs, words), "encoded-texts")
    learnt = encoded.where(~F.col("held_out"))
    clustered = min(CLUSTERED_WORDS, len(words))
    classes, totals = cluster(count_pairs(learnt, clustered, end), clustered)

    # the words left out by the exchange join the classes that it found
    kinds = np.concatenate([classes[:clustered], np.full(len(words) - clustered + 1, RARE), [END]])
    mass = np.bincount(classes[:clustered], n[:clustered] + 1, minlength=KINDS).astype(float)
    mass[END] = ends + 1
    mass[RARE] = tokens + types + 1 - mass.sum() + (ends == 0)
    log_transitions = np.log(np.maximum(transition_table(totals, mass), 1e-300))    # 0 for classes without words
    fit = np.stack([log_transitions - np.log(np.maximum(mass, 1)), log_transitions])
    others = stored(classify_others(learnt, kinds, clustered, fit), "classes-of-other-words")
    numbered = others.where(F.col("id") < other).select("id", "class").toPandas()
    kinds[numbered["id"]] = numbered["class"]
    moved = others.groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).toPandas()
    mass[RARE] = 1      # the place of unknown words
    mass[moved["class"]] += moved["n"]

    places = stored(places_of_others(encoded, kinds, others.where(F.col("id") == other)), "places-of-other-words")
    given = context.broadcast(kinds)

    def pairs_of_numbered(batches):
        total = np.zeros(KINDS ** 2)
        for _, ids, before in _texts(batches):
            both = (ids != other) & (before != other)
            total += np.bincount(given.value[before[both]] * KINDS + given.value[ids[both]], minlength=len(total))
        yield pd.DataFrame({"pair": np.arange(len(total)), "n": total})

    pair = F.explode(F.array(F.col("before") * KINDS + F.col("class"), F.col("class") * KINDS + F.col("after")))
    totals = _class_pairs(learnt.select("ids").mapInPandas(pairs_of_numbered, "pair int, n double").unionByName(
        places.where(~F.col("held_out")).select(pair.alias("pair"), F.lit(1.0).alias("n")).where("pair IS NOT NULL")))

    # log10 of each class pair's factor: transition * 1 / (tokens + types of the class), mixed with 1 / (all tokens + types)
    factors = np.log10(PAIR_WEIGHT * transition_table(totals, mass) / np.maximum(mass, 1)
                       + (1 - PAIR_WEIGHT) / (tokens + types + 1))
    log_counts = np.concatenate([np.log10(n + 1.0), [0.0, np.log10(ends + 1.0)]])
    model = context.broadcast((kinds, log_counts, factors))

    def score_numbered(batches):
        kinds, log_counts, factors = model.value
        for part, ids, before in _texts(batches):
            length = part["ids"].str.len().to_numpy() // ids.itemsize
            starts = length.cumsum() - length
            both = (ids != other) & (before != other)
            yield part[["row", "doc_id", "held_out"]].assign(
                doc_id=part["doc_id"].astype("Int64"), n_tokens=length,
                n_known=np.add.reduceat((ids != other).astype(np.int64), starts) - (ends == 0),
                counts=np.add.reduceat(log_counts[ids], starts),
                pairs=np.add.reduceat(np.where(both, factors[kinds[before], kinds[ids]], 0.0), starts))

    @F.pandas_udf("double")
    def pair_factor(before: pd.Series, after: pd.Series) -> pd.Series:
        here = after.notna()
        return pd.Series(np.where(here, model.value[2][before, after.where(here, 0).astype(int)], 0.0))

    scored = encoded.select("row", "doc_id", "held_out", "ids").mapInPandas(
        score_numbered, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, counts double, pairs double")
    rest = places.groupBy(F.col("row").alias("place_row")).agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_counts"),
        F.sum(pair_factor("before", "class") + pair_factor("class", "after")).alias("more_pairs"))
    all_counts = F.col("counts") + F.coalesce("more_counts", F.lit(0.0))
    return scored.join(rest, F.col("row") == F.col("place_row"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (all_counts - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (all_counts + F.col("pairs") + F.coalesce("more_pairs", F.lit(0.0))).alias("score"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model that a seventh of them, chosen by a hash of the id, is held out from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs)
