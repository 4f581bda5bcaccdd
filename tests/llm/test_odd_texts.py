"""Corpus operators on texts that are long, odd or written in several ways. All personal values are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from parcel_audit.llm import licences, mixing, page_text, pseudonyms, quality_rules
from parcel_audit.llm.packing import TextEncoder

LONG = ["a@" + "b." * 50_000 + "c", "1" * 300_000, "." * 300_000, "\n" * 300_000, "1-" * 150_000, "x" * 300_000,
        " " * 300_000, "license\n" * 30_000]


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in sorted(pseudonyms.pseudonymise(docs, key).collect(), key=lambda r: r["doc_id"])]


def test_one_number_has_one_pseudonym(spark):
    forms = ["+12125550100", "+1 212 555 0100", "212-555-0100", "212.555.0100", "1-212-555-0100", "(212) 555-0100"]
    new = replaced(spark, forms)
    digits = {"".join(c for c in n if c.isdigit())[-10:] for n in new}
    assert len(digits) == 1 and digits != {"2125550100"} and digits.pop()[0] in "23456789"
    assert [n.translate(str.maketrans("23456789", "00000000")).replace("1", "0") for n in new] == \
        [f.translate(str.maketrans("23456789", "00000000")).replace("1", "0") for f in forms]
    abroad = replaced(spark, ["+49 30 1234567", "+49301234567"])
    assert all(n.startswith("+49") for n in abroad) and abroad[0].replace(" ", "") == abroad[1]


def test_one_date_has_one_pseudonym(spark):
    christmas = replaced(spark, ["2024-12-25", "12/25/2024", "25/12/2024", "25.12.2024"])
    year, month, day = christmas[0].split("-")
    assert christmas[1:] == [f"{month}/{day}/{year}", f"{day}/{month}/{year}", f"{day}.{month}.{year}"]
    assert christmas[0] != "2024-12-25"
    short, padded = replaced(spark, ["3/7/2024", "03/07/2024"])
    assert [int(x) for x in short.split("/")] == [int(x) for x in padded.split("/")]
    assert replaced(spark, ["31/31/2024"]) == ["31/31/2024"]


def test_security_numbers_stay_valid_and_distinct(spark):
    numbers = [f"{i % 665 + 1:03d}-{i % 99 + 1:02d}-{i * 7 % 9999 + 1:04d}" for i in range(1500)]
    new = replaced(spark, numbers)
    assert len(set(new)) == len(set(numbers))
    assert not any(n[:3] in ("000", "666") or n[0] == "9" or n[4:6] == "00" or n[7:] == "0000" for n in new)


def test_long_texts_end(spark):
    docs = spark.createDataFrame(list(enumerate(LONG)), "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("s")})
    assert pseudonyms.pseudonymise(docs, "k").agg(F.sum(F.length("text"))).first()[0] == sum(map(len, LONG))
    assert licences.find_licences(docs, licences.known_licences(spark)).where("whole_text").count() == 0
    assert len(quality_rules._counts_only(docs).collect()) == len(LONG)


@pytest.mark.parametrize("stage", ["quality", "pseudonyms", "mix"])
def test_columns_of_any_name_stay(spark, stage):
    names = ["_text", "_words", "_found", "_hash", "_plan", "_copy", "row", "hash", "found", "stratum", "a.b"]
    text = " ".join(f"word{i}" for i in range(80)) + " a@b.example"
    docs = spark.createDataFrame([(i, text + str(i), "en", "s", *names) for i in range(4)],
                                 ["doc_id", "text", "lang", "source", *names])
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    out = {"quality": lambda: quality_rules.keep_good_documents(docs, labels),
           "pseudonyms": lambda: pseudonyms.pseudonymise(docs, "k"),
           "mix": lambda: mixing.mix_documents(docs)}[stage]()
    assert out.columns == docs.columns
    rows = out.collect()
    assert len(rows) == 4 and all(list(r)[4:] == names for r in rows)


def test_licences_in_their_common_forms(spark):
    known = licences.known_licences(spark)
    full = {r["licence"]: r["text"] for r in known.where("length(text) > 5000").collect()}

    def terms(name):
        return full[name][:full[name].upper().index("END OF TERMS AND CONDITIONS") + 27]

    texts = ["The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + licences.MIT_GRANT, licences.MIT_GRANT,
             terms("Apache-2.0"), terms("GPL-3.0-only") + "\n", full["Apache-2.0"], full["GPL-3.0-only"],
             terms("Apache-2.0") + "\nand something else"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["licence"]) for r in licences.find_licences(docs, known).where("whole_text").collect()}
    names = ["MIT", "MIT", "Apache-2.0", "GPL-3.0-only", "Apache-2.0", "GPL-3.0-only"]
    assert got == set(enumerate(names))


def test_text_outside_articles_and_shared_lines(spark):
    def page(body):
        return f"<main><div>Our site</div>{body}<div>Terms apply</div></main>"

    pages = [(1, "http://h.example/a/1", page("<div>One body</div><article>Card</article>")),
             (2, "http://h.example/a/2", page("<div>Two body</div><article><p>Quote</p><p>Own</p></article>")),
             (3, "http://h.example/a/3", page("<div>Three body</div><article><p>Quote</p></article>"))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(table).collect()}
    assert got == {1: "One body\n\nCard", 2: "Two body\n\nQuote\n\nOwn", 3: "Three body\n\nQuote"}


def test_special_tokens_are_encoded_as_such(tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    signs = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(models.BPE(vocab={c: i for i, c in enumerate(signs)}, merges=[]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<|end|>"])
    encoder = TextEncoder(json.dumps(json.loads(tokenizer.to_str())))
    for text in ("<|end|> x", "x <|end|><|end|>", "plain | text", ""):
        ids = encoder.encode(text)
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(memoryview(ids).cast("H")) == expected
