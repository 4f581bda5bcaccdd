"""Remove passages that occur earlier in the corpus, found with suffix arrays.

A string of ``LENGTH`` bytes is a repeat if it also starts earlier: in a document
with a smaller id, or further up in the same one. All bytes that repeats cover are
removed.

Where two documents share such a string, they also share its least 32-byte gram
by a fixed hash. So each text is cut into short segments, the runs of strings with
the same least gram, and only segments with equal grams are compared:

1. Equal segments need no look at the text. All but the first are repeats.
2. Different segments with one gram, at the edges of shared passages, meet in one
   task, which builds a suffix array of them with the lengths of common prefixes.
   A scan with a stack walks through the tree of common-prefix intervals. An
   interval whose suffixes are preceded by different bytes is a maximal repeat,
   and all its occurrences but the first are removed.
3. A gram with very many different segments is a phrase that a large part of the
   corpus uses. Its segments are not gathered but cut again by the least 64-byte
   gram, then the least 96-byte gram. Strings that still share a gram with too many
   others are reduced to their first occurrence by an aggregation.

Defined results: null texts are empty; texts shorter than ``LENGTH`` are kept; ids
must tell documents apart, and rows that repeat an id are taken as one document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.common import stored
from parcel_audit.sources.tables import read_table

LENGTH = 100
GRAMS = (32, 64, 96)           # bytes; the longer ones for segments whose shorter gram is too frequent
GATHERED_SEGMENTS = 300     # of one gram, for one suffix array
CHUNK_BYTES = 250_000          # so that the hashes of a chunk stay in the CPU's cache

_random = np.random.default_rng(3)
BYTE_CODES = _random.integers(1, 1 << 63, 256, np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Hashes of strings made of a left part of ``size`` bytes and a right part."""
    n = len(right) - size
    mixed = left[:n] * FACTOR
    mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xD6E8FEB86659FD93) + right[size:]


def _over_span(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``span`` neighbouring values, in steps of 1, 2, 4 ..."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def segments_of(texts: list[bytes], gram: int = GRAMS[0]) -> tuple[np.ndarray, ...]:
    """The segments of the texts: ``(gram, content, text number, start, strings, looped)``.

    A segment is a run of strings with the same least gram of ``gram`` bytes, at
    most as many as a string has grams;
    ``content`` is a hash of all its bytes, which its first and last string cover.
    A ``looped`` segment may hold a string twice, as its least gram comes again
    before the first is over.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    span = LENGTH - gram + 1       # grams in a string
    by_size = {1: BYTE_CODES[data]}
    for size in (1, 2, 4, 8, 16, 32):
        by_size[2 * size] = _joined(by_size[size], by_size[size], size)
    by_size[96] = _joined(by_size[64], by_size[32], 64)
    grams = (by_size[gram] ^ (by_size[gram] >> np.uint64(32))) * FACTOR
    strings = _joined(by_size[96], by_size[4], 96)
    del by_size
    least = _over_span(grams, span, np.minimum)
    chosen = np.flatnonzero(_over_span(np.pad(least, span - 1), span, np.maximum) == grams)   # the least of some string
    again = (grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) < span)
    looped = np.unique(grams[chosen[1:][again]])
    at = np.arange(len(least))
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[:len(at)]
    inside = at + LENGTH <= ends[owner]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])])
    run_start = np.maximum.accumulate(np.where(new, at, 0))
    first = np.flatnonzero(inside & (new | ((at - run_start) % span == 0)))
    after = np.minimum(np.append(first[1:], len(at)), ends[owner[first]] - LENGTH + 1)
    content = (strings[first] * FACTOR ^ strings[after - 1]) * FACTOR + (after - first).astype(np.uint64)
    begin = first - (ends - [len(t) for t in texts])[owner[first]]
    return (least[first].view(np.int64), content.view(np.int64), owner[first], begin, after - first,
            np.isin(least[first], looped))


SEGMENT = "gram long, doc_id long, start int, strings int, copy boolean, text binary"


def text_segments(texts: DataFrame, gram: int = GRAMS[0], with_text: bool = False) -> DataFrame:
    """The segments of pieces of documents (``doc_id, start, text`` as bytes), with their own text if asked for.

    A segment whose equal with a smaller place is in the same chunk of documents is
    known to be a ``copy``. It gets a key of its own, so copies don't meet in one task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // CHUNK_BYTES):
                part = part.sort_values(["doc_id", "start"])
                pieces = part["text"].tolist()
                least, content, owner, begin, strings, looped = segments_of(pieces, gram)
                order = np.lexsort((begin, owner, content, least))
                copy = np.zeros(len(least), bool)
                same = (least[order][1:] == least[order][:-1]) & (content[order][1:] == content[order][:-1])
                copy[order[1:]] = same
                spread = (content.view(np.uint64) + np.arange(len(least), dtype=np.uint64) * FACTOR).view(np.int64)
                cut = [None if c else pieces[i][a:a + n + LENGTH - 1]
                       for i, a, n, c in zip(owner, begin, strings, copy)] if with_text else None
                yield pd.DataFrame({"gram": np.where(copy, spread, least), "doc_id": part["doc_id"].to_numpy(np.int64)[owner],
                                    "start": part["start"].to_numpy(np.int64)[owner] + begin, "strings": strings,
                                    "copy": copy, "text": cut, "content": content, "looped": looped})

    return texts.select("doc_id", "start", "text").mapInPandas(run, SEGMENT + ", content long, looped boolean")


def compare_segments(segments: DataFrame) -> DataFrame:
    """Mark copies of equal segments; keep them, and those to be looked into."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = list(batches)
        if not tables:
            return
        rows = pd.concat(tables, ignore_index=True)
        rows = rows.iloc[np.lexsort(tuple(rows[c] for c in ("start", "doc_id", "content", "gram", "copy")))]
        gram, content, copy = (rows[c].to_numpy() for c in ("gram", "content", "copy"))
        new_gram = np.concatenate([[True], (gram[1:] != gram[:-1]) | (copy[1:] != copy[:-1])])
        new = new_gram | np.concatenate([[True], content[1:] != content[:-1]])
        number = np.cumsum(new_gram) - 1
        contents = np.bincount(number, new).astype(np.int64)[number]
        rows = rows.assign(copy=copy | ~new, contents=contents)
        yield rows.loc[rows["copy"] | rows["looped"] | (contents > 1)].drop(columns=["content", "looped"])

    return segments.repartition("gram").mapInPandas(run, SEGMENT + ", contents long")


class Interval:
    """Neighbours in a suffix array that share a prefix, or one suffix; ``first`` is their first place in the corpus."""

    __slots__ = ("length", "first", "before", "parts")

    def __init__(self, length: int, first: tuple | None = None, before: object = None):
        self.length, self.first, self.before, self.parts = length, first, before, []

    def add(self, part: Interval) -> None:
        self.before = part.before if not self.parts or self.before == part.before else None
        self.first = part.first if self.first is None else min(self.first, part.first)
        self.parts.append(part)

    def occurrences(self) -> list[tuple]:
        """The places of all its suffixes."""
        return [x for part in self.parts for x in part.occurrences()] if self.parts else [self.first]


def maximal_repeats(texts: list[tuple[int, int, bytes]], least: int = LENGTH) -> Iterator[Interval]:
    """Maximal repeats of at least ``least`` bytes in texts given as (document, start, bytes).

    The suffixes are dealt by their first ``least`` bytes, and where two or more
    have the same, sorted. The stack holds the open intervals; one whose suffixes
    are preceded by different bytes can't be extended and is a maximal repeat.
    """
    dealt = defaultdict(list)
    for number, (_, _, text) in enumerate(texts):
        for at in range(len(text) - least + 1):
            dealt[text[at:at + least]].append((number, at))
    for same in dealt.values():
        if len(same) < 2:
            continue
        same = sorted((texts[i][2][at + least:], (texts[i][0], texts[i][1] + at), texts[i][2][at - 1] if at else ~i)
                      for i, at in same)
        stack: list[Interval] = []
        for (a, place, before), (b, _, _) in zip(same, same[1:] + [(None, None, None)]):
            common = least + _common_start(a, b) if b is not None else 0
            last = Interval(least + len(a), place, before)
            while stack and stack[-1].length > common:
                stack[-1].add(last)
                last = stack.pop()
                if last.before is None:
                    yield last
            if common and (not stack or stack[-1].length < common):
                stack.append(Interval(common))
            if common:
                stack[-1].add(last)


def _common_start(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    return size - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8


def repeats_in_segments(segments: DataFrame) -> DataFrame:
    """``doc_id, start, strings`` of the repeats among segments (``gram, doc_id, start, text``) with equal grams.

    Of an interval only the first place of each part is reported; the others are
    reported by the longer repeats within.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        out = []
        for _, group in groupby(rows, key=lambda row: row[0]):
            for repeat in maximal_repeats([row[1:] for row in group]):
                out += [(*part.first, repeat.length - LENGTH + 1) for part in repeat.parts if part.first != repeat.first]
            if len(out) > 50_000:
                yield pd.DataFrame(out, columns=["doc_id", "start", "strings"])
                out = []
        yield pd.DataFrame(out, columns=["doc_id", "start", "strings"], dtype="int64")

    return (segments.repartition("gram").sortWithinPartitions("gram")
            .select("gram", "doc_id", "start", "text").mapInPandas(run, "doc_id long, start int, strings int"))


def repeats_of_phrases(segments: DataFrame) -> DataFrame:
    """The same for grams with too many segments to gather: strings are reduced to their first occurrence."""
    each = segments.select("doc_id", "start", "text", F.explode(F.expr(f"sequence(0, length(text) - {LENGTH})")).alias("at"))
    strings = each.select("doc_id", (F.col("start") + F.col("at")).alias("start"),
                          F.md5(F.expr(f"substring(text, at + 1, {LENGTH})")).alias("string"))
    place = F.struct("doc_id", "start")
    first = strings.groupBy("string").agg(F.min(place).alias("first"))
    return strings.join(first, "string").where(place > F.col("first")).select("doc_id", "start", F.lit(1).alias("strings"))


def _without(text: bytes, starts: np.ndarray, strings: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes and runs removed, and the rest, if the strings at these starts are removed."""
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + strings + LENGTH - 1, -1)
    removed = np.cumsum(change[:-1]) > 0
    runs = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
    return int(removed.sum()), runs, kept


def find_repeats(docs: DataFrame, gathered: int = GATHERED_SEGMENTS) -> DataFrame:
    """``doc_id, start, strings``: runs of repeated strings in the texts (``doc_id, text`` as bytes)."""
    pieces, found = docs.withColumn("start", F.lit(0)), []
    for gram in GRAMS:
        short = gram > GRAMS[0]   # pieces are segments, whose parts travel with their text
        compared = stored(compare_segments(text_segments(pieces, gram, short)), "compared-segments")
        different = compared.where("NOT copy")
        if not short:
            own_text = F.expr(f"substring(text, start + 1, strings + {LENGTH - 1})").alias("text")
            different = stored(different.drop("text").join(docs, "doc_id").select(
                "gram", "doc_id", "start", "contents", own_text), "edge-segments")
        found += [compared.where("copy").select("doc_id", "start", "strings"),
                  repeats_in_segments(different.where(F.col("contents") <= gathered))]
        pieces = different.where(F.col("contents") > gathered)
    return reduce(DataFrame.unionByName, found, repeats_of_phrases(pieces))


def remove_repeats(docs: DataFrame, gathered: int = GATHERED_SEGMENTS) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` with the bytes that are left of each text."""
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    packed = F.shiftleft(F.col("start").cast("long"), 16) + F.col("strings")   # a run has fewer strings than 2 ** 16
    spots = find_repeats(texts, gathered).groupBy("doc_id").agg(F.collect_list(packed).alias("spots"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, spots in batch[["doc_id", "text", "spots"]].itertuples(index=False, name=None):
                removed, runs, kept = 0, 0, text
                if spots is not None:
                    spots = np.asarray(spots, np.int64)
                    removed, runs, kept = _without(text, spots >> 16, spots & 0xFFFF)
                out.append((doc_id, len(text), removed, runs, kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spots, "doc_id", "left").mapInPandas(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated passages takes from each document, and the digest of the bytes that stay."""
    kept = remove_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
