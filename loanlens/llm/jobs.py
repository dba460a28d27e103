"""Training-data jobs over the delivered tables; each takes (spark, folder holding the tables)."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import audit, decontamination, fingerprints, licenses, mixing, near_dedup, quality, secret_scan, substring_dedup, tokens, urls, warc, whitening
from loanlens.sources.warehouse import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern matches, and all spans."""
    docs = table(spark, folder, "documents")
    ratio = secret_scan.train_ratio(secret_scan.labelled_samples(docs))
    found = docs.select("doc_id", secret_scan.secret_spans("text", ratio).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != secret_scan.RANDOM)
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.spans_as_text(base), 256).alias("base_sha256"), secret_scan.spans_as_text(F.col("found")).alias("spans")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half corpora takes from each document, sources weighing 3, 1 and 2 in turn."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"), weights=[3, 1, 2], share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, with the places of the base phrases."""
    scan = table(spark, folder, "documents").select("doc_id", licenses.license_scan("text").alias("s"))
    labels = [F.array_join(f"s.{c}", ",").alias(c) for c in ("base_labels", "labels")]
    return scan.select("doc_id", "s.n_words", "s.n_base", "s.first_word", "s.last_word", *labels, "s.score")


#: Rules for page URLs: host, path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, folder, "pages"), rules)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, repeated payloads once, and read the records back."""
    path = f"{new_run_dir(spark, 'warc')}/{uuid.uuid4().hex}"
    warc.write_warc(table(spark, folder, "pages"), path)
    return warc.read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document as a network sees it that was trained on labels not held out."""
    docs = table(spark, folder, "documents")
    network = quality.train_quality(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality.held_out("doc_id").alias("held_out"), quality.quality_score("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, of a half-edited copy, and how alike they and the next document are."""
    prints = fingerprints.Fingerprinter()

    def compare(text: str, other: str) -> tuple:
        edited = fingerprints.edited_text(text, other)
        own, changed = prints(text), prints(edited)
        return (
            len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprints.as_text(own), fingerprints.as_text(changed),
            fingerprints.likeness(own, changed), fingerprints.likeness(own, prints(other)),
        )

    schema = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return fingerprints.with_next(table(spark, folder, "documents"), compare, schema)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    index = decontamination.index_items(table(spark, folder, "benchmark"))
    return decontamination.benchmark_hits(table(spark, folder, "documents"), index, "doc_id")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that already stand earlier in the corpus."""
    kept = substring_dedup.remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that every document belongs to, of which one is kept."""
    found = near_dedup.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings on their four strongest principal components, each scaled to unit variance."""
    return whitening.whiten_embeddings(table(spark, folder, "embeddings"), "vec_id", "embedding")


#: Most tokens that a document may have to fit a model's context.
CONTEXT = 2048


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a model's context.

    ``tokenizer`` is the path of a tokenizer's JSON file; by default a word-level BPE in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = table(spark, folder, "documents").select("doc_id", n_bytes.alias("n_bytes"), tokens.token_count("text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove, per source and for every order of applying them."""
    return audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
