"""Document fingerprints by order MinHash, which follow edit distance rather than shared content alone.

For each of many random orders the smallest k-mers of a text are selected, where
repeated k-mers are told apart by their occurrence number.  The selected ones are
put back in text order and hashed together, so a component of two fingerprints
agrees only if both texts hold the same k-mers in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.words import U64, WordHasher, mix, ngrams

#: Words in a k-mer, k-mers in a component, and components of a fingerprint, of 16 bits each.  Texts that share
#: half their words in order agree in a ninth of the components, so all of 128 differ once in 3.5 million texts.
K, PICKED, COMPONENTS = 3, 2, 128


def numbered(kmers: np.ndarray) -> np.ndarray:
    """K-mer hashes mixed with how often the same k-mer stood before in the text."""
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if first.all():
        return kmers
    place = np.arange(len(kmers))
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return np.where(occurrence == 0, kmers, mix(kmers + occurrence * U64(0xA24BAED4963EE407)))


def fingerprint(words: np.ndarray) -> np.ndarray:
    """Order MinHash of a text's word hashes; shorter texts than K words form one k-mer, empty texts all zeros."""
    if not len(words):
        return np.zeros(COMPONENTS, np.uint16)
    kmers = numbered(ngrams(words, min(K, len(words))))
    factors = np.random.default_rng(11).integers(1, 1 << 63, COMPONENTS, dtype=np.uint64) | U64(1)
    picked = np.zeros((COMPONENTS, PICKED), np.uint64)
    at_once = max(1, (1 << 18) // len(kmers))
    for i in range(0, COMPONENTS, at_once):
        rank = kmers[None, :] * factors[i : i + at_once, None]
        rank ^= rank >> U64(32)
        rows, places = np.arange(len(rank)), []
        for _ in range(min(PICKED, len(kmers))):
            places.append(rank.argmin(axis=1))
            rank[rows, places[-1]] = U64(0xFFFFFFFFFFFFFFFF)
        picked[i : i + at_once, : len(places)] = kmers[np.sort(np.array(places), axis=0).T]
    tuples = ngrams(np.concatenate([picked.ravel(), np.zeros(PICKED - 1, np.uint64)]), PICKED)[::PICKED]
    return np.maximum(tuples >> U64(48), U64(1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal components."""
    return float((a == b).mean())


def as_text(print_: np.ndarray) -> str:
    return print_.astype(">u2").tobytes().hex()


def with_next(docs: DataFrame, compute: Callable[[str, str], tuple], schema: str, parts: int | None = None) -> DataFrame:
    """``compute(text, text of the next document)`` for each document, by descending doc_id; the first follows the last.

    docs: (doc_id, text).  Documents are dealt into ranges of ids once, and the
    largest document of a range is also sent to the range above, so each task
    finds every next text in the rows it reads in order.  Documents with one
    doc_id follow each other by text; those without id come last.  NULL texts are
    empty.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"))
    found = ids.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)], 10 * parts).alias("cuts"), F.max("id").alias("top")).first()
    if found.top is None:
        return spark.createDataFrame([], f"doc_id long, {schema}")
    cuts = np.unique(np.array([*found.cuts, found.top], np.int64))  # each is the largest id of a range

    @F.arrow_udf("array<int>")
    def ranges(id_: pa.Array) -> pa.Array:
        """The range that a document belongs to, then the one above if it is also needed there."""
        value = id_.to_numpy(zero_copy_only=False)
        own = np.searchsorted(cuts, value)
        return pa.array([[r, (r + 1) % len(cuts)] if cuts[r] == v else [r] for r, v in zip(own.tolist(), value.tolist())], pa.list_(pa.int32()))

    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"))
    dealt = keyed.select("doc_id", "text", "id", F.posexplode(ranges("id")).alias("guest", "part"))
    dealt = dealt.repartition("part").sortWithinPartitions("part", "guest", F.desc("id"), "text")

    names = ["doc_id", *(c.split()[0] for c in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, followed = None, None, False
        for batch in batches:
            rows = []
            for doc_id, text, guest, now in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "guest", "part"))):
                if now != part:
                    part, before, followed = now, None, False
                if before is not None and not followed:
                    rows.append([before[0], *compute(before[1], text)])
                before, followed = (doc_id, text), bool(guest)
            if rows:
                ids_, *values = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(ids_, pa.int64()), *map(pa.array, values)], names)

    return dealt.select("doc_id", "text", "guest", "part").mapInArrow(run, f"doc_id long, {schema}")


class Fingerprinter:
    """Fingerprints whole texts; the last few are remembered, since a next text is soon the current one."""

    def __init__(self) -> None:
        self.words, self.recent = WordHasher(), {}

    def __call__(self, text: str) -> np.ndarray:
        if text not in self.recent:
            if len(self.recent) > 2:
                del self.recent[next(iter(self.recent))]
            self.recent[text] = fingerprint(self.words(pa.array([text], pa.large_string()))[0])
        return self.recent[text]


def edited_text(text: str, other: str) -> str:
    """The text with its last half (rounded down) replaced by as much of the other text's start."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]
