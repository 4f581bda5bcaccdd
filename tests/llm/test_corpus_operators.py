"""The corpus operators against plain-Python versions, on small rows that include odd ones."""

from __future__ import annotations

import math
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcel_audit.llm import (
    class_model,
    licences,
    mixing,
    near_duplicates,
    nearest_vectors,
    packing,
    page_text,
    pseudonyms,
    quality_rules,
    repeats,
)

DOCS = "doc_id long, text string, lang string, source string, hash string, size string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose with copies, edited copies, nulls, empty, repeated and very long texts, and clashing column names."""
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(60, 300)) for _ in range(40)]
    texts += [texts[0], texts[1].upper(), texts[2].replace(texts[2].split()[50], "zz"), None, "", " \n\t ", "one two",
              "ab " * 400, prose(rng, 20_000), texts[3] + "\n" + texts[4]]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "h", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_mix_reaches_its_targets(spark, docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    sizes = docs.select("source", mixing.word_count(docs.text).alias("size"))
    targets = {r.source: r for r in mixing.source_targets(sizes).collect()}
    assert math.isclose(sum(t.target for t in targets.values()), sum(t.source_size for t in targets.values()))
    taken, largest = Counter(), Counter()
    for r in docs.collect():
        size = len(words(r.text or ""))
        assert copies[r.doc_id] <= 3
        taken[r.source] += copies[r.doc_id] * size
        largest[r.source] = max(largest[r.source], size)
    assert all(abs(taken[s] - t.target) <= largest[s] / 2 + 1 for s, t in targets.items())
    assert Counter(r.doc_id for r in mixing.mix_documents(docs).collect()) == copies
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_text_counts(docs):
    got = {r.doc_id: r._counts for r in quality_rules.with_text_counts(docs).collect()}
    for i, text in texts_of(docs).items():
        w = words(text)
        windows = [tuple(w[j:j + 3]) for j in range(len(w) - 2)]
        n = Counter(windows)
        inside = {j + k for j, x in enumerate(windows) if n[x] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(w), len(inside))


def test_binomial_bound_is_exact(spark):
    for x, n, p in ((0, 50, 0.1), (3, 400, 0.02), (90, 10_000, 0.01)):
        want = sum(math.comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(x + 1)) if n < 1000 else None
        got = spark.range(1).select(quality_rules.binomial_at_most(F.lit(x).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert want is None and 0.1 < got < 0.2 or math.isclose(got, want, rel_tol=1e-9)


def test_few_hundred_labels_give_safe_cutoffs(spark):
    """Each language has 300 good texts and 20 full of symbols; 5% of the good ones in "y" have many symbols too."""
    rng = random.Random(6)
    rows = []
    for lang in ("v", "w", "x", "y"):
        for i in range(320):
            junk = i >= 300 or lang == "y" and i % 20 == 0
            rows.append((len(rows), prose(rng, 60) + " #" * 60 * junk, lang, int(i < 300)))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(df, df.select("doc_id", "quality")).collect()}
    assert kept == {i for i, _, lang, quality in rows if quality or lang == "y"}


def test_pseudonyms_are_linked_permutations(spark):
    # invented personal values
    texts = ["a 4111 1111 1111 1111 b", "4111111111111111", "4111111111111112", "Mo.7@x.example.com", "on 2024-02-29.",
             "10.0.0.1 and 999.1.1.1", "+1 (212) 555-0100", None, "", "v 2.0"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    new = [r.text for r in pseudonyms.pseudonymise(df, "k").orderBy("doc_id").collect()]
    assert new[0].replace(" ", "") == f"a{new[1]}b" and new[1] != texts[1]
    assert new[2] == texts[2] and new[7:] == texts[7:] and new[5].endswith("and 999.1.1.1")
    assert re.fullmatch(r"[A-Z][a-z]\.\d@x\.example\.com", new[3]) and re.fullmatch(r"on \d{4}-\d\d-\d\d\.", new[4])
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[6])
    pairs = spark.range(100).select(F.array((F.col("id") / 10).cast("int"), (F.col("id") % 10).cast("int")).alias("v"))
    moved = pairs.select(pseudonyms.feistel(F.col("v"), F.array(F.lit(10), F.lit(10)), "k", "t").alias("v")).collect()
    assert len({tuple(r.v) for r in moved}) == 100


def test_repeats_match_brute_force(docs):
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    few = {r.doc_id: r for r in repeats.remove_repeats(docs, gathered=1).collect()}
    seen: set[bytes] = set()
    for i, text in sorted(texts_of(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - repeats.LENGTH + 1):
            string = data[at:at + repeats.LENGTH]
            if string in seen:
                gone[at:at + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (got[i].n_removed, bytes(got[i].kept)) == (sum(gone), kept)
        assert bytes(few[i].kept) == kept


def test_near_duplicates(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert (classes[40], classes[41], classes[42]) == (0, 1, 2)
    assert classes[43] == classes[44] == classes[45] == 43
    assert len(set(classes.values())) == len(classes) - 5
    assert near_duplicates.one_of_each_class(docs).count() == len(classes) - 5


def test_chains_of_revisions_are_one_class(spark):
    """Each revision resembles the ones next to it; the first and the last have nothing in common."""
    rng = random.Random(3)
    rows = []
    for chain in range(4):
        text = prose(rng, 300).split()
        for step in range(60):
            text[step * 5:step * 5 + 5] = prose(rng, 5).split()
            rows.append((chain * 100 + step, " ".join(text)))
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id) for r in classes} == {(i, i // 100 * 100) for i, _ in rows}


def test_hilbert_neighbours_are_next_to_each_other():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_packing_is_a_round_trip(docs):
    tokenizer = packing.read_tokenizer()
    plain = Tokenizer.from_str(tokenizer)

    def ids_of(text: str) -> np.ndarray:
        return np.array(plain.encode(text, add_special_tokens=False).ids, "<u4")

    encoder = packing.TextEncoder(tokenizer)
    rng = random.Random(7)
    odd = ["a  b", " a ", "it's 'd\n\n\n  end", "<|endoftext|> x", "\0 \x85 \xa0\u200b", "x" * 30_000, " " * 1_200_000 + "x"]
    odd += ["".join(rng.choices(" \t\n\r\x1c\xa0'stredX19\u0663\xe9\u6f22\U0001f600\u0301.,!-", k=30)) for _ in range(2_000)]
    for text in odd:
        assert (np.frombuffer(encoder.encode(text), encoder.kind) == ids_of(text)).all()
    rows = packing.pack(docs, tokenizer, 64).collect()
    sequences = Counter()
    for r in rows:
        sequences[r.sequence_id] += r.length
    assert all(n & (n - 1) == 0 and n <= 64 for n in sequences.values())
    for i, text in texts_of(docs).items():
        ids = np.append(ids_of(text), 0).astype("<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n, _ in pieces] == [c for _, _, c in pieces]
        assert sum(n for _, n, _ in pieces) == len(ids)


def test_class_model_beats_word_frequencies(spark):
    rng = random.Random(4)
    nouns, verbs = ([f"{k}{i}" for i in range(30)] for k in "nv")
    rows = [(i, " ".join(rng.choice(nouns if j % 2 else verbs) for j in range(80)), i % 5 == 0) for i in range(100)]
    df = spark.createDataFrame([*rows, (100, None, True), (101, "unseen words", True)], "doc_id long, text string, held_out boolean")
    got = class_model.score_texts(df).collect()
    assert all(r.score > r.base_score + 10 for r in got if r.held_out and r.doc_id < 100)
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in got if r.doc_id > 99} == {100: (1, 1), 101: (3, 1)}


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "SHARD_ROWS", 400)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-20, 20, (1500, 6))
    vectors[100:400] = vectors[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score)
           for r in nearest_vectors.top_k(df, df.where("vec_id % 100 = 0"), 7).collect()}
    for q in range(0, 1500, 100):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:7]
        assert [got[q, n + 1] for n in range(7)] == [(i, scores[i]) for i in best]


def test_main_text(spark):
    frame = "<nav><a>Home</a></nav><div>Our site</div>{}<div class='comments'><p>First!</p></div><footer>&copy; us</footer>"
    pages = [(1, "http://h.example/a/1", frame.format("<div>One  &amp; <b>only</b></div><p>text")),
             (2, "http://h.example/a/2", frame.format("<div>Two</div><script>x='</p>'</script>")),
             (3, "http://h.example/b", frame.format("<article><h1>T</h1><p>Our site</p></article>")),
             (4, None, None), (5, "http://other.example/", "<p>alone</p")]
    got = {r.page_id: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[3] == "T\n\nOur site" and got[4] == "" and got[5] == "alone"
    assert "First!" not in got[1] and got[1].startswith(("One & only", "Our site"))


def test_licences(spark):
    mit = "Copyright (c) 2020 Somebody\n\n" + licences.MIT_GRANT.lower().replace(",", " ,")
    texts = ["Some text.\nReleased under the MIT licence!\n", mit, None, "", "mit"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(licences.KNOWN_TEXTS, "licence string, text string")
    got = sorted(map(tuple, licences.find_licences(df, known).collect()))
    assert got == [(0, "MIT", False, 1), (1, "MIT", True, 0)]


def test_full_licence_texts(spark):
    known = licences.known_licences(spark)
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only",
             "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]
    texts = {r.licence: r.text for r in known.where("length(text) > 1200").collect()}
    names += ["BSD-2-Clause"] * 40
    rows = [(i, "\n\n".join(textwrap.fill(part, 30 + i) for part in texts[name].split("\n\n")) if i > 9 else texts[name].upper())
            for i, name in enumerate(names)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = licences.find_licences(df, known).where("whole_text").collect()
    assert {(r.doc_id, r.licence) for r in got} == set(enumerate(names))
