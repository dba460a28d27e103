"""Substring deduplication: removing runs of words that already stand earlier in a corpus.

Hashing every window of a corpus would move far more data than the texts
themselves.  Instead short anchors are hashed, only at the positions that a
difference cover modulo a period allows.  Two equal windows, wherever they
start, hold an equal anchor at the same distance, so a window can repeat only if
one of its anchors does.  Around repeated anchors all windows are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.identity import with_ids
from loanlens.llm.near_dedup import sent_if_few
from loanlens.llm.words import U64, WordHasher, ngrams, texts_in_pieces
from loanlens.sources.warehouse import ensure_checkpoint_dir

#: Every difference modulo 13 is one of two members of this set.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Words of a window.  An anchor ends inside it from wherever the period starts.
WINDOW = 20
ANCHOR = WINDOW - PERIOD + 1
#: Words whose items a task gathers before it sends them on.
BLOCK_WORDS = 2_000_000

ITEMS = "bucket int, keys binary, docs binary, places binary"


def _packed(bucket: np.ndarray, keys: np.ndarray | None, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row per bucket; document ids are stored as differences, which compress well."""
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    rows = []
    for start, end in zip(starts, [*starts[1:], len(order)]):
        own = order[start:end]
        key = b"" if keys is None else keys[own].tobytes()
        rows.append((int(bucket[own[0]]), key, np.diff(docs[own], prepend=0).tobytes(), places[own].astype(np.int32).tobytes()))
    types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["bucket", "keys", "docs", "places"])


def _again(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, later: bool) -> tuple[np.ndarray, np.ndarray]:
    """(items whose key is not unique, or with ``later`` stands earlier; one item of each key, the earliest)."""
    order = np.lexsort((places, docs, keys)) if later else np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    size = np.diff(first, append=len(keys))
    if later:
        lead = np.repeat(order[first], size)
        again = (docs[order] != docs[lead]) | (places[order] != places[lead])
    else:
        again = np.repeat(size > 1, size)
    return order[again], order[first]


def _sent(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, n_buckets: int, later: bool) -> Iterator[pa.RecordBatch]:
    """What a block tells about its items: each distinct key once, and as known repeats the rest.

    So a key that stands in every document is sent once per block.  Known
    repeats go to buckets by document, without keys.
    """
    again, one = _again(keys, docs, places, later)
    if len(again):
        yield _packed(docs[again] % n_buckets, None, docs[again], places[again])
    one.sort()  # back in text order
    bucket = (keys[one] % U64(n_buckets)).astype(np.int64)
    # Anchors only choose candidates, so half of the hash will do for them.
    yield _packed(bucket, keys[one] if later else (keys[one] >> U64(32)).astype(np.uint32), docs[one], places[one])


def repeats(items: DataFrame, later: bool) -> DataFrame:
    """(id, places) of the items whose key stands elsewhere too, or with ``later`` also earlier."""
    width = np.uint64 if later else np.uint32

    def compare(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_pylist() for c in ("keys", "docs", "places")]
        known, keys, docs, places = [], [], [], []
        for key, doc, place in zip(*columns):
            doc, place = np.cumsum(np.frombuffer(doc, np.int64)), np.frombuffer(place, np.int32)
            if key:
                keys.append(np.frombuffer(key, width))
                docs.append(doc)
                places.append(place)
            else:
                known.append((doc, place))
        if keys:
            key, doc, place = map(np.concatenate, (keys, docs, places))
            again, _ = _again(key, doc, place, later)
            known.append((doc[again], place[again]))
        doc, place = (np.concatenate(c) for c in zip(*known))
        return pa.table({"id": doc, "place": place})

    found = items.groupBy("bucket").applyInArrow(compare, "id long, place int")
    return found.groupBy("id").agg(F.collect_list("place").alias("places"))


def _blocks(batches: Iterator[pa.RecordBatch], items_of) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(keys, document ids, places) of the items of some texts at a time, gathered to blocks of bounded size."""
    hasher, waiting, size = WordHasher(), [], 0
    for piece in texts_in_pieces(batches, "text"):
        words, ends = hasher(piece.column("text"))
        starts = np.concatenate(([0], ends[:-1]))
        doc = np.repeat(np.arange(len(ends)), ends - starts)
        place = np.arange(len(words)) - starts[doc]
        keys, at = items_of(piece, words, ends, doc, place)
        waiting.append((keys, piece.column("id").to_numpy()[doc[at]], place[at]))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield tuple(map(np.concatenate, zip(*waiting)))
            waiting, size = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting)))


def anchors(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Anchor hashes at the positions of each text that the cover allows; docs: (id, text)."""
    allowed = np.isin(np.arange(PERIOD), COVER)

    def items_of(piece, words, ends, doc, place):
        hashes = ngrams(words, ANCHOR)
        at = np.flatnonzero(allowed[place[: len(hashes)] % PERIOD] & (np.arange(len(hashes)) + ANCHOR <= ends[doc[: len(hashes)]]))
        return hashes[at], at

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, places in _blocks(batches, items_of):
            if len(keys):
                yield from _sent(keys, ids, places, n_buckets, later=False)

    return docs.select("id", "text").mapInArrow(run, ITEMS)


def windows(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Hashes of all windows around repeated anchors; docs has id, text and places, the repeated anchors or NULL."""

    def items_of(piece, words, ends, doc, place):
        hashes = ngrams(words, WINDOW)
        starts = np.concatenate(([0], ends[:-1]))
        lists = piece.column("places")
        where = np.repeat(starts, pc.fill_null(pc.list_value_length(lists), 0).to_numpy()) + lists.flatten().to_numpy()
        # An anchor belongs to the windows that start up to a period before it.
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, np.maximum(where - PERIOD + 1, starts[doc[where]] if len(where) else where), 1)
        np.add.at(change, where + 1, -1)
        near = np.cumsum(change)[: len(hashes)] > 0
        at = np.flatnonzero(near & (np.arange(len(hashes)) + WINDOW <= ends[doc[: len(hashes)]]))
        return hashes[at], at

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, places in _blocks(batches, items_of):
            if len(keys):
                yield from _sent(keys, ids, places, n_buckets, later=True)

    return docs.mapInArrow(run, ITEMS)


def _copies(docs: DataFrame) -> DataFrame:
    """Ids of documents whose whole text also belongs to a smaller id."""
    marks = docs.select("id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), F.col("text")).alias("b")).checkpoint()
    first = marks.groupBy("a", "b").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n").checkpoint()
    return marks.join(sent_if_few(first), ["a", "b"]).filter("id > first").select("id").distinct()


def kept_words(text: Column | str, places: Column | str, copy: Column | str) -> Column:
    """(n_words, n_removed, kept): what is left of a text without the windows that start at ``places``."""

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def keep(texts: pa.Array, places: pa.Array, copies: pa.Array) -> pa.Array:
        rows = []
        for value, starts, copy in zip(texts, places, copies):
            words = value.as_py().encode().split()
            n, removed = len(words), np.zeros(len(words), bool)
            if copy.as_py() and n >= WINDOW:
                removed[:] = True
            elif starts.is_valid:
                change = np.zeros(n + 1, np.int64)
                at = np.unique(starts.values.to_numpy())
                change[at] += 1
                change[at + WINDOW] -= 1
                removed = np.cumsum(change)[:n] > 0
            if removed.any():
                words = [w for w, r in zip(words, removed) if not r]
            rows.append((n, n - len(words), b" ".join(words).decode()))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])

    return keep(text, places, copy)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the words of windows that also start earlier: (doc_id, n_words, n_removed, kept).

    docs: (doc_id, text).  Earlier means a smaller doc_id, or an earlier start in
    the same document; windows are judged on the texts as given.  Equal rows are
    one document.  Documents without a doc_id, or that share one although their
    texts differ, come after all others, in a fixed order.  NULL texts are empty.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    n_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = with_ids(docs)
    copies = _copies(docs).withColumn("copy", F.lit(True)).checkpoint()
    marked = docs.join(copies, "id", "left")
    first = marked.filter("copy IS NULL")
    repeated = repeats(anchors(first, n_buckets), later=False)
    # Both joins below take the same columns of all documents, so Spark shuffles the texts once for the two.
    around = marked.join(repeated, "id", "left")
    removed = repeats(windows(around, n_buckets), later=True)
    return marked.join(removed, "id", "left").select("doc_id", kept_words("text", "places", "copy").alias("k")).select("doc_id", "k.*")
