"""Toxicity scores by a factorization machine over hashed terms.

A term is a word of letters or the first 3 to 7 letters of one, so inflected and
compound forms share terms. Terms are hashed into buckets, and the buckets that tell
toxic from other texts best by a chi-squared test are the features: present or not,
however long the text. The factorization machine gives each feature a weight and a
short vector; the products of these vectors weigh every pair of features. So it
learns that an insult beside a mention of a group is worse than either alone, which
a sum of weights can't express.

The model is fitted by Spark on at most SAMPLE_ROWS labelled texts, chosen by a hash
of their ids; scoring is one pass over all texts without a shuffle.

Defined results: null and empty texts have no terms and get the score of a text
without features; texts are read whole; repeated rows get a row each; a text that any
of its labels calls toxic is toxic. If the labelled texts are all of one kind, every
score is that label, and 0 without any labels. Other columns don't matter.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.common import stored
from parcel_audit.sources.tables import read_table

SAMPLE_ROWS = 40_000
FEATURES = 2_000
BUCKETS = 2 ** 22
MIN_TEXTS = 5               # a feature occurs in at least this many labelled texts
FACTORS = 4
PASSES = 100
THRESHOLD = 0.3
LETTERS = re.compile(r"[^\W\d_]+")
KNOWN_WORDS = 500_000       # words whose terms a task remembers; the memory starts anew beyond


def word_buckets(word: str) -> list[int]:
    """Buckets of a lower-case word's terms: the word itself and its beginnings."""
    terms = ["=" + word] + [word[:n] for n in range(3, 8) if len(word) >= n]
    return [zlib.crc32(term.encode("utf-8", "surrogatepass")) % BUCKETS for term in terms]


def text_buckets(of_word: Callable[[str], list] = word_buckets) -> Callable[[str | None], list[int]]:
    """A function that gives the distinct buckets of a text; ``of_word`` gives those of a word."""
    known: dict[str, list[int]] = {}

    def buckets(text: str | None) -> list[int]:
        found: set[int] = set()
        for word in set(LETTERS.findall((text or "").lower())):
            if word not in known:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                known[word] = of_word(word)
            found.update(known[word])
        return sorted(found)
    return buckets


@dataclass
class ToxicityModel:
    """Weights of a factorization machine; ``places`` maps a bucket to its row in them."""

    places: dict[int, int]
    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, features: list[int]) -> float:
        """The probability that a text with these features (rows of the weights) is toxic."""
        vectors = self.factors[features]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors ** 2).sum(axis=0)).sum() / 2
        margin = self.intercept + self.weights[features].sum() + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score`` of every row of ``docs``."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            features = text_buckets(lambda word: [self.places[b] for b in word_buckets(word) if b in self.places])
            for batch in batches:
                yield pd.DataFrame({"doc_id": batch["doc_id"],
                                    "score": [self.probability(features(text)) for text in batch["text"]]})
        return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, score double")


def _telling_buckets(terms: DataFrame, n: int, toxic: float) -> list[str]:
    """The buckets whose presence depends most on the label, by the chi-squared statistic."""
    share = toxic / n
    found = terms.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic"))
    expected = F.col("texts") * share
    statistic = (F.col("toxic") - expected) ** 2 / (expected * (1 - share) * (1 - F.col("texts") / (n + 1)))
    best = found.where(F.col("texts") >= MIN_TEXTS).orderBy(statistic.desc(), "term").limit(FEATURES)
    return [row["term"] for row in best.collect()]


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels`` (``doc_id, toxic``) from the texts of ``docs`` (``doc_id, text``)."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("label"))
    # stored, so that the planner knows its size and the texts needn't move for the join
    sample = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS), "toxicity-sample")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = text_buckets()
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "terms": [
                [str(b) for b in buckets(text)] for text in batch["text"]]})

    terms = stored(docs.join(sample, "doc_id").select("label", "text")
                   .mapInPandas(run, "label double, terms array<string>"), "toxicity-terms")
    n, toxic = terms.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    chosen = _telling_buckets(terms, n, toxic) if 0 < toxic < n else []
    if not chosen:
        share = toxic / n if n else 0.0
        with np.errstate(divide="ignore"):
            return ToxicityModel({}, float(np.log(share) - np.log1p(-share)), np.zeros(0), np.zeros((0, FACTORS)))
    features = CountVectorizerModel.from_vocabulary(chosen, inputCol="terms", outputCol="features").setBinary(True)
    machine = FMClassifier(factorSize=FACTORS, maxIter=PASSES, stepSize=0.1, regParam=1e-4, seed=1)
    model = machine.fit(features.transform(terms))
    return ToxicityModel({int(bucket): place for place, bucket in enumerate(chosen)}, float(model.intercept),
                         model.linear.toArray(), model.factors.toArray())


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; a quarter of the documents, by a hash of the id, isn't learnt from."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scores = fit(docs, labels.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
