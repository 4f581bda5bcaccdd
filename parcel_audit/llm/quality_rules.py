"""Quality rules whose cutoffs limit, with proof, how many good documents they reject.

Each rule compares one rate of a document's text with a cutoff. The cutoffs of all
rules form one fixed sequence of joint cutoffs, from lenient to strict. Labelled
documents that no rule was fitted on serve as holdout: for every stratum
(language) and joint cutoff the good documents that any rule rejects are counted,
and a joint cutoff counts as safe only if an exact binomial test shows that it
rejects less than ``MAX_FALSE_REJECTION`` of the good documents. The first failure
ends the sequence, which needs no correction within a stratum; the error level is
divided by the number of strata. So with probability ``1 - ERROR_LEVEL`` all strata
keep the limit. Of the safe joint cutoffs a stratum takes the one that rejects the
most labelled bad documents less the good ones, or none when that gains nothing.

Defined results: null or empty texts have no words and fail the base test; a
null language is a stratum of its own; strata with too few labels get no
cutoffs; labels without a document, or without a quality, are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_audit.llm.common import SPACES, WORD, stored
from parcel_audit.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05
SYMBOLS = "#*$%&|<>"

RATE_CUTOFFS = (2.0, 1.5, 1.0, 0.75, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05)
RULES = {   # rule: (rate, cutoffs from lenient to strict)
    "symbols": ("n_symbols / n_words", RATE_CUTOFFS),
    "exclamations": ("n_exclamations / n_words", RATE_CUTOFFS),
    "capitals": ("n_capitals / word_chars", RATE_CUTOFFS),
    "repeated words": ("n_repeat_words / n_words", RATE_CUTOFFS),
    "repeated lines": ("n_dup_lines / n_lines", RATE_CUTOFFS),
    "word length": ("word_chars / n_words", (30.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0)),
}
# The fixed sequence of joint cutoffs: each step makes one rule stricter, the rules in turn.
STEPS = [(rule, cutoffs[level]) for level in range(len(RATE_CUTOFFS))
         for rule, (_, cutoffs) in RULES.items() if level < len(cutoffs)]


def _without(text: str, characters: str) -> Column:
    return F.translate(text, characters, "")


def with_text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` plus a struct ``_counts`` of word, line and character counts of ``text``.

    Words inside repeated 3-word windows: windows are hashed to 64 bits; only a
    text in which two hashes are equal sorts its windows to find where.
    """
    texts = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    split = (texts.withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))
             .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")))
    hashed = split.withColumn("_windows", F.expr("""
        CASE WHEN size(_words) > 3 THEN
          transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2]))
        ELSE array() END"""))
    ordered = hashed.withColumn("_ordered", F.expr("""
        CASE WHEN size(array_distinct(_windows)) < size(_windows) THEN
          sort_array(transform(_windows, (h, i) -> struct(h AS h, i AS i)))
        END"""))
    repeated = F.expr("""
        CASE WHEN _ordered IS NULL THEN 0 ELSE size(array_distinct(flatten(transform(
          filter(zip_with(_ordered, slice(_ordered, 2, size(_ordered)), (a, b) -> struct(a, b)), p -> p.a.h = p.b.h),
          p -> array(p.a.i, p.a.i + 1, p.a.i + 2, p.b.i, p.b.i + 1, p.b.i + 2))))) END""")
    length = F.length("_text")
    counts = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(_without("_text", SPACES)).cast("long").alias("word_chars"),
        (length - F.length(_without("_text", SYMBOLS))).cast("long").alias("n_symbols"),
        (length - F.length(_without("_text", "!"))).cast("long").alias("n_exclamations"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"))
    return ordered.select(*[ordered[c] for c in docs.columns], counts.alias("_counts"))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def binomial_at_most(rejected: Column, n: Column, share: float) -> Column:
    """Exact P(X <= rejected) for X ~ Binomial(n, share); 1 where ``rejected`` isn't below ``n * share``.

    Below the mean the terms fall from the last one down, so the sum is the last
    term (through its logarithm) times a series of ratios, and nothing underflows.
    """
    odds = (1 - share) / share
    steps = F.when(rejected > 0, F.sequence(rejected, F.lit(1).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"), F.lit(0.0).alias("log_ways"))

    def add(s: Column, k: Column) -> Column:
        term = s["term"] * k * odds / (n - k + 1)
        return F.struct(term.alias("term"), (s["total"] + term).alias("total"),
                        (s["log_ways"] + F.log((n - k + 1) / k)).alias("log_ways"))

    def probability(s: Column) -> Column:
        return F.exp(s["log_ways"] + rejected * math.log(share) + (n - rejected) * math.log1p(-share)) * s["total"]

    return F.when(rejected < n * share, F.aggregate(steps, start, add, probability)).otherwise(1.0)


def safe_cutoffs(counts: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                 error_level: float = ERROR_LEVEL) -> DataFrame:
    """Cutoffs by stratum: ``stratum, cutoffs`` (map of rule to cutoff).

    ``counts`` has ``doc_id, stratum`` and the text counts; ``labels`` has
    ``doc_id, quality`` (1 good, 0 bad). Only documents that pass the base test
    are judged.
    """
    judged = counts.where(~base_failed()).join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
    rejecting = F.array(*[F.when(_rate(rule) > cutoff, step) for step, (rule, cutoff) in enumerate(STEPS, 1)])
    tried = (judged.select("stratum", "quality", F.array_min(rejecting).alias("first"),
                           F.explode(F.sequence(F.lit(1), F.lit(len(STEPS)))).alias("step"))
             .withColumn("rejects", F.coalesce(F.col("first") <= F.col("step"), F.lit(False)))
             .groupBy("stratum", "step")
             .agg(F.count_if(F.col("quality") == 1).alias("good"),
                  F.count_if((F.col("quality") == 1) & F.col("rejects")).alias("good_rejected"),
                  F.count_if((F.col("quality") == 0) & F.col("rejects")).alias("bad_rejected")))
    everything = Window.partitionBy()
    strata = F.size(F.collect_set(F.coalesce(F.concat(F.lit("="), "stratum"), F.lit(""))).over(everything))
    p_value = binomial_at_most(F.col("good_rejected"), F.col("good"), max_false_rejection)
    safe = (tried.withColumn("passes", p_value <= error_level / strata)
            .withColumn("safe", F.min("passes").over(Window.partitionBy("stratum").orderBy("step"))).where("safe"))
    gain = F.col("bad_rejected") - F.col("good_rejected")
    chosen = safe.where(gain > 0).groupBy("stratum").agg(F.max_by("step", F.struct(gain, -F.col("step"))).alias("step"))
    return chosen.select("stratum", _cutoffs_at(F.col("step")).alias("cutoffs"))


def _rate(rule: str) -> Column:
    return F.expr(f"try_divide({RULES[rule][0].replace(' / ', ', ')})")


def _cutoffs_at(step: Column) -> Column:
    """Map of each rule to its cutoff at a step of the sequence, null for rules that aren't used yet."""
    entries = []
    for rule in RULES:
        used = F.lit(None).cast("double")
        for at, (changed, cutoff) in enumerate(STEPS, 1):
            if changed == rule:
                used = F.when(step >= at, cutoff).otherwise(used)
        entries += [F.lit(rule), used]
    return F.create_map(*entries)


def within_cutoffs(cutoffs: Column) -> Column:
    """Whether a document's rates stay within its stratum's cutoffs (a missing cutoff rejects nothing)."""
    ok = F.lit(True)
    for rule in RULES:
        ok = ok & F.coalesce(_rate(rule) <= cutoffs[rule], F.lit(True))
    return ok


def judge(counts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``counts`` plus ``base_failed`` and ``kept``."""
    of = cutoffs.withColumnRenamed("stratum", "cutoff_stratum")
    joined = counts.join(of, F.col("stratum").eqNullSafe(F.col("cutoff_stratum")), "left")
    return (joined.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & within_cutoffs(F.col("cutoffs")))
            .drop("cutoffs", "cutoff_stratum"))


def _counts_only(docs: DataFrame) -> DataFrame:
    return with_text_counts(docs.select("doc_id", "text", "lang")).select(
        "doc_id", F.col("lang").alias("stratum"), "_counts.*")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of ``docs`` that pass the base test and their stratum's safe cutoffs.

    Each text is counted once: the documents are stored with their counts, from
    which the cutoffs are chosen and the documents filtered without a shuffle.
    """
    whole = F.struct("*").alias("row")      # keeps columns of any name apart
    counted = stored(with_text_counts(docs.select(whole, "doc_id", "text", "lang")).drop("text"), "counted-documents")
    counts = counted.select("doc_id", F.col("lang").alias("stratum"), "_counts.*")
    cutoffs = stored(safe_cutoffs(counts, labels), "quality-cutoffs")
    rows = counted.select("row", F.col("lang").alias("stratum"), "_counts.*")
    return judge(rows, cutoffs).where("kept").select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of all documents and the verdict of the base test and the risk-controlled rules."""
    counts = stored(_counts_only(read_table(spark, sf_dir, "documents")), "quality-counts")
    cutoffs = stored(safe_cutoffs(counts, read_table(spark, sf_dir, "labels")), "quality-cutoffs")
    return judge(counts, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("stratum").alias("lang"))
