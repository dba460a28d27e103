"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash.  A source's budget becomes a threshold on that
hash: words are summed per source and hash bucket, the bucket in which the
budget falls is found from running sums, and only that bucket is split further.
Documents below the threshold are taken, so nothing is sorted, a smaller budget
always takes a subset of a larger one, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.sources.warehouse import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the hash that one histogram resolves, and bits of the hash used in all.
BITS, HASH_BITS = 12, 60
#: Up to this many sources, their per-source figures are sent to every task; beyond it they are joined by shuffling.
SMALL = 100_000


def word_count(text: Column | str) -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _by_source(docs: DataFrame, sources: DataFrame, n_sources: int) -> DataFrame:
    return docs.join(F.broadcast(sources) if n_sources <= SMALL else sources, "source_key")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: (source_key, source_size, target, n_docs).

    Sources are ordered by code point with NULL last and weigh ``weights`` in
    turn.  They share ``share`` times all words by weight; a target stops at
    ``most`` times its source's words, and what is left over is shared again by
    weight among the others until no target is above its stop.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy("source_key")) - 1  # one row per source
    sources = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place % len(weights) + 1))
    sources = sources.withColumn("stop", F.col("source_size") * F.lit(float(most))).checkpoint()
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, stopped = 0.0, F.lit(False)
    while True:
        stopped = F.col("stop") <= F.col("weight") * F.lit(level)
        row = sources.agg(F.sum(F.when(stopped, F.col("stop"))).alias("full"), F.sum(F.when(~stopped, F.col("weight"))).alias("open")).first()
        now = (budget - (row.full or 0.0)) / row.open if row.open else level
        if now <= level:
            break
        level = now
    target = F.when(stopped, F.col("stop")).otherwise(F.col("weight") * F.lit(level))
    return sources.select("source_key", "source_size", "n_docs", target.alias("target"))


def thresholds(sizes: DataFrame, budgets: DataFrame, n_sources: int) -> DataFrame:
    """Hash threshold per source below which documents sum up to nearly its ``budget`` of words.

    sizes: (source_key, hash, size); budgets: (source_key, budget).  Each round
    sums words by source and bucket of the next bits, among the documents of the
    bucket that holds the budget, until that bucket holds one hash.
    """
    state = budgets.select("source_key", F.col("budget").cast("double").alias("left"), F.lit(0).cast("long").alias("low"))
    for shift in range(HASH_BITS - BITS, -1, -BITS):
        within = _by_source(sizes, state, n_sources).filter(F.shiftright("hash", shift + BITS) == F.shiftright("low", shift + BITS))
        buckets = within.groupBy("source_key", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("left").alias("left"), F.min("hash").alias("first_hash"), F.max("hash").alias("last_hash")
        )
        running = F.sum("words").over(Window.partitionBy("source_key").orderBy("bucket"))
        crossing = buckets.withColumn("upto", running).filter(F.col("upto") > F.col("left"))
        edge = crossing.groupBy("source_key").agg(
            F.min_by(F.struct("bucket", "upto", "words", "first_hash", "last_hash"), "bucket").alias("b")
        )
        # A source whose words do not exceed its budget gets a threshold above every hash.
        joined = state.join(edge, "source_key", "left").select(
            "source_key",
            (F.col("left") - F.coalesce(F.col("b.upto") - F.col("b.words"), F.lit(0))).alias("left"),
            F.coalesce(F.shiftleft("b.bucket", shift), F.when(F.col("low") == 0, F.lit(1 << HASH_BITS)).otherwise(F.col("low"))).alias("low"),
            (F.col("b.first_hash") < F.col("b.last_hash")).alias("open"),
            F.col("b.words").alias("words"),
            F.col("b.last_hash").alias("last_hash"),
        )
        state = joined.checkpoint()
        if not state.filter("open").limit(1).count():
            break
    # The document on the edge is taken if that brings the sum nearer to the budget.
    edge = F.when(F.col("words").isNotNull() & (F.col("left") * 2 > F.col("words")), F.col("last_hash") + 1)
    return state.select("source_key", F.coalesce(edge, F.col("low")).alias("threshold"))


def _keys(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns with the source's sort key and the document's hash; equal rows share a hash."""
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))
    chance = F.xxhash64(F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")))
    return docs.select(*columns, key.alias("source_key"), F.shiftrightunsigned(chance, 64 - HASH_BITS).alias("hash"))


def mix_plan(sizes: DataFrame, weights: list[float], share: float, most: float) -> tuple[DataFrame, int]:
    """What a mix takes of each source, (source_key, source_size, target, whole, threshold), and the number of sources.

    Every document is taken ``whole`` times, and those with a hash below
    ``threshold`` once more.  sizes: (source_key, hash, size).
    """
    targets = source_targets(sizes, weights, share, most).checkpoint()
    n_sources = targets.count()
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole)
    rest = (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget")
    cuts = thresholds(sizes, targets.select("source_key", rest), n_sources)
    return targets.join(cuts, "source_key").checkpoint(), n_sources


def _copies(most: float) -> Column:
    copies = F.col("whole") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    return F.least(copies, F.floor(F.lit(float(most)))).cast("int").alias("copies")


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: float = 2.0) -> DataFrame:
    """How many times a mix takes each document: (doc_id, size, source_size, target, copies).

    docs: (doc_id, text, source).  ``source_size`` and ``target`` are the words
    of the document's source and those that the mix should take of it; no
    document is taken more than ``most`` times.  Documents without a doc_id are
    told apart by their text; equal rows are taken together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = _keys(docs, "doc_id", word_count("text").alias("size")).checkpoint()
    plan, n_sources = mix_plan(sizes, weights, share, most)
    return _by_source(sizes, plan, n_sources).select("doc_id", "size", "source_size", "target", _copies(most))


def take_mix(docs: DataFrame, weights: list[float], share: float, most: float = 2.0, copies: str = "copies") -> DataFrame:
    """The documents that a mix takes, with all their columns and how many times each is taken.

    The column ``copies`` holds that number and replaces one of the same name.
    """
    docs = docs.drop(copies)
    ensure_checkpoint_dir(docs.sparkSession)
    plan, n_sources = mix_plan(_keys(docs, word_count("text").alias("size")).checkpoint(), weights, share, most)
    taken = _by_source(_keys(docs, F.struct("*").alias("row")), plan, n_sources).select("row", _copies(most))
    return taken.filter(F.col("copies") > 0).select("row.*", F.col("copies").alias(copies))
