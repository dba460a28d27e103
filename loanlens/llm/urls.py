"""URL filters: a blocked Bloom filter of listed URL prefixes, then an exact hash join.

A list entry is a host and a path.  It fits its host and all subdomains where
the URL's path starts with the entry's.  Each URL is looked up under every
combination of host suffix and listed path length; the Bloom filter drops nearly
all combinations that are not listed before any is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Bits set per entry, all in one 64-bit block, and entries per block.
PROBES, PER_BLOCK = 4, 6
#: Most blocks of a filter (32 MB), since every task holds it; a very long list fills its blocks more and lets more through to the join.
MOST_BLOCKS = 4_000_000
#: Up to this many rules the exact join sends them to every task; a longer list is joined by shuffling.
SMALL_LIST = 1_000_000


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), CAPITALS, SMALL_LETTERS)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _block(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The bits that a key sets in its block."""
    h = F.xxhash64(F.lit("bits"), key)
    mask = F.lit(0).cast("long")
    for i in range(PROBES):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")))
    return mask


def bloom_filter(keys: DataFrame, n_blocks: int) -> DataFrame:
    """One row with the filter of column ``key``: an array of 64-bit blocks."""
    blocks = keys.groupBy(_block(F.col("key"), n_blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("mask"))
    every = keys.sparkSession.range(n_blocks).select(F.col("id").cast("int").alias("block"))
    filled = every.join(blocks, "block", "left").select(F.struct("block", F.coalesce("mask", F.lit(0).cast("long")).alias("mask")).alias("b"))
    return filled.agg(F.transform(F.sort_array(F.collect_list("b")), lambda b: b["mask"]).alias("filter"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict of the longest fitting rule for each URL: (page_id, host, path, rule, verdict).

    rules: (host, path, verdict).  A URL that no rule fits gets NULL as rule and
    the default verdict; so do NULL URLs and those without ``://``.  Of equally
    long rules the first by text wins, of repeated ones the first verdict.
    """
    listed = rules.filter(F.col("host").isNotNull()).groupBy("host", F.coalesce("path", F.lit("")).alias("path")).agg(F.min("verdict").alias("listed_verdict"))
    listed = listed.select(F.concat("host", F.lit("\n"), "path").alias("key"), F.concat("host", "path").alias("rule"), F.length("path").alias("path_length"), "listed_verdict")
    shape = listed.agg(F.count("*").alias("n"), F.collect_set("path_length").alias("lengths")).first()
    parsed = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    if not shape.n:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    n_blocks = min(MOST_BLOCKS, -(-shape.n // PER_BLOCK))
    lengths = F.array(*map(F.lit, sorted(shape.lengths)))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    heads = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(heads, lambda p: F.concat(s, F.lit("\n"), p))))
    asked = parsed.withColumn("keys", keys).withColumn("filter", bloom_filter(listed, n_blocks).scalar())

    def may_be_listed(key: Column) -> Column:
        return F.element_at(F.col("filter"), _block(key, n_blocks) + 1).bitwiseAND(_bits(key)) == _bits(key)

    possible = asked.select("page_id", "host", "path", F.filter("keys", may_be_listed).alias("keys"))
    # Pages without a possible hit keep one row, whose key is no listed one.
    no_hit = F.concat_ws("?", F.lit(""), "page_id", "host", "path")
    asked = possible.select("page_id", "host", "path", F.greatest(F.size("keys"), F.lit(1)).alias("n_keys"), F.explode_outer("keys").alias("key"))
    hits = asked.withColumn("key", F.coalesce("key", no_hit)).join(F.broadcast(listed) if shape.n <= SMALL_LIST else listed, "key", "left")
    best = F.min_by(F.struct("rule", "listed_verdict"), F.when(F.col("rule").isNotNull(), F.struct(-F.length("rule"), F.col("rule"))))
    judged = hits.groupBy("page_id", "host", "path", "n_keys").agg(best.alias("best"), F.count("*").alias("n"))
    # Equal pages were judged together; give each its row again.
    again = F.explode(F.array_repeat(F.lit(1), (F.col("n") / F.col("n_keys")).cast("int")))
    return judged.withColumn("copy", again).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.listed_verdict", F.lit(default)).alias("verdict")
    )
