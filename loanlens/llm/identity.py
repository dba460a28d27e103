"""Telling documents apart whose ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids from here on stand for documents without an id of their own.
NO_ID = 1 << 62


def with_ids(docs: DataFrame, *more: str) -> DataFrame:
    """(doc_id, text, more columns, id) where id tells different texts apart and keeps the order of doc_id."""
    instead = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(NO_ID - 1)) + F.lit(NO_ID)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)
    shared = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b"))
    shared = shared.filter("a <> b").select("doc_id", F.lit(True).alias("shared")).checkpoint()
    if shared.limit(1).count():
        docs = docs.join(shared, "doc_id", "left")
        return docs.select("doc_id", "text", *more, F.when(F.col("shared") | F.col("doc_id").isNull(), instead).otherwise(F.col("doc_id")).alias("id"))
    return docs.select("doc_id", "text", *more, F.coalesce("doc_id", instead).alias("id"))
