"""Mix sources of a corpus to target weights with hash-threshold histograms.

Every document gets a fixed 64-bit hash. A source whose target is ``r`` times
its size is taken ``floor(r)`` times whole, and once more for the documents
whose hash lies below the source's threshold. The threshold comes from a
histogram of words by source and hash bucket: the bucket in which the running
total passes the budget is split again, by the next bits, until it holds one
document. No document is sorted, only counts are shuffled, and a larger budget
keeps every document that a smaller one takes.

Defined results: a null source is a source of its own, null or empty texts have
size 0 and are taken 0 times when their whole source is empty, equal rows share
one hash and are taken together, and an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_audit.llm.common import stored, word_count
from parcel_audit.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BUCKET_BITS = 10


def document_hash(df: DataFrame) -> Column:
    """The hash that decides, in every run alike, how early a document enters the mix."""
    return F.xxhash64(F.lit("mix"), df["doc_id"], df["text"])


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give: ``source, source_size, target``.

    ``weights`` repeat over the sources in code-point order (null last) and share
    out all words. A target stops at ``max_repeats`` times its source; what is
    over goes to the others by weight. With sources ordered by how soon they
    fill up, the common level is the highest of "words left / weight left".
    The windows run over one row for each source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    ranked = per_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(onward))
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mix_plan(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How to take each source: ``source, source_size, target, repeats, threshold, extra``.

    ``sizes`` has ``source, hash, size`` for each document. A document is taken
    ``repeats`` times, and once more if its hash is below ``threshold`` or equals
    ``extra``: the one remaining document whose size comes nearest to the words
    still missing.
    """
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        source_targets(sizes, weights, max_repeats)
        .withColumn("repeats", repeats.cast("long"))
        .withColumn("missing", F.col("target") - F.col("repeats") * F.col("source_size")), "mix-targets")
    boundary, bits, most = targets.select("source", "missing"), 0, 2
    while most > 1 and bits < 60:
        boundary = stored(_refine(sizes, boundary, bits), "mix-boundary")
        bits += BUCKET_BITS
        most = boundary.agg(F.max("documents")).first()[0] or 0
    boundary = boundary.withColumn("threshold", F.shiftleft("bucket", 64 - bits))
    left_out = _with_plan(sizes, boundary).where(F.col("hash") >= F.col("threshold"))
    off = F.abs(F.col("size") - F.col("missing"))
    nearest = (left_out.where(off < F.col("missing")).groupBy("source")
               .agg(F.min_by("hash", F.struct(off, F.col("hash"))).alias("extra")))
    plan = targets.select("source", "source_size", "target", "repeats")
    for part in (boundary.select("source", "threshold"), nearest):
        part = part.withColumnRenamed("source", "part_source")
        plan = plan.join(part, F.col("source").eqNullSafe(F.col("part_source")), "left").drop("part_source")
    return stored(plan, "mix-plan")


def _refine(sizes: DataFrame, plan: DataFrame, bits: int) -> DataFrame:
    """Split each source's boundary bucket by the next bits and keep the part where the budget ends."""
    rows = _with_plan(sizes, plan)
    if bits:
        rows = rows.where(F.shiftright("hash", 64 - bits) == F.col("bucket"))
    part = F.shiftright("hash", 64 - bits - BUCKET_BITS)
    counts = rows.groupBy("source", part.alias("part")).agg(
        F.sum("size").alias("words"), F.count("*").alias("documents"))
    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    boundary = (_with_plan(counts, plan.select("source", "missing"))
                .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
                .where((F.col("before") <= F.col("missing")) & (F.col("missing") < F.col("before") + F.col("words"))))
    return boundary.select("source", (F.col("missing") - F.col("before")).alias("missing"),
                           F.col("part").alias("bucket"), "documents")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the per-source plan, whose stored size lets the planner broadcast it."""
    of = plan.withColumnRenamed("source", "plan_source")
    return rows.join(of, rows["source"].eqNullSafe(of["plan_source"])).drop("plan_source")


def times_taken() -> Column:
    """How often the mix takes a document, from its hash and its source's plan."""
    once_more = (F.col("hash") < F.col("threshold")) | F.col("hash").eqNullSafe(F.col("extra"))
    return F.col("repeats") + F.when(once_more, 1).otherwise(0)


def mix_documents(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with the columns of ``docs``."""
    sizes = stored(docs.select("source", document_hash(docs).alias("hash"), word_count(docs["text"]).alias("size")),
                   "mix-sizes")
    plan = mix_plan(sizes, weights, max_repeats).drop("source_size", "target")
    whole = F.struct("*").alias("row")      # keeps columns of any name apart
    taken = _with_plan(docs.select(whole, "source", document_hash(docs).alias("hash")), plan)
    return (taken.withColumn("copy", F.explode(F.array_repeat(F.lit(True), times_taken().cast("int"))))
            .select("row.*"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents by the default weights: size, target and words taken of each document."""
    docs = read_table(spark, sf_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", document_hash(docs).alias("hash"),
                               word_count(docs["text"]).alias("size")), "mix-sizes")
    taken = _with_plan(sizes, mix_plan(sizes))
    return taken.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("size") * times_taken()).alias("taken"))
