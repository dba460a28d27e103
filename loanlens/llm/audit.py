"""Audit of how text filters interact: what each removes in every order of applying them.

With five filters there are 32 subsets that could be applied.  Each document
becomes a 32-bit word: bit s is set if the document survives subset s.  How many
words have each bit set gives the survivors of every subset, and from these
follow the figures of all 120 orders without looking at a document again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.near_dedup import sent_if_few
from loanlens.llm.words import texts_in_pieces
from loanlens.sources.warehouse import ensure_checkpoint_dir

CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
#: Bytes that continue a character in UTF-8; all others begin one.
CONTINUED = bytes(range(0x80, 0xC0))

#: Filters by name: whether a text fails, given its UTF-8 bytes and its words.
TextFilter = Callable[[bytes, list[bytes]], bool]
TEXT_FILTERS: dict[str, TextFilter] = {
    "A": lambda text, words: len(words) < 50,
    "B": lambda text, words: 100 * len(set(words)) < 65 * len(words),
    "C": lambda text, words: 100 * (len(text) - len(text.translate(None, CAPITALS))) > 5 * len(text.translate(None, CONTINUED)),
    "D": lambda text, words: len(text.translate(None, SYMBOLS)) < len(text),
}
#: Name of the filter that texts fail which a document with a smaller id has too.
COPIES = "E"

REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def survival_word(failed: int, n_filters: int) -> int:
    """Bit s is set if a document that fails the filters in ``failed`` survives the subset s."""
    return sum(1 << s for s in range(1 << n_filters) if not s & failed)


def positional_popcounts(words: np.ndarray, bits: int = 32) -> np.ndarray:
    """How many words have each bit set.

    Carry-save adders turn three words of one weight into a sum of that weight
    and a carry of twice the weight, for all bits at once, until at most two
    words of each weight are left to be counted bit by bit.
    """
    total, weight, places = np.zeros(bits, np.int64), 1, np.arange(bits, dtype=np.uint32)
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c, rest = words[:n], words[n : 2 * n], words[2 * n : 3 * n], words[3 * n :]
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, rest])
        total += weight * ((words[:, None] >> places) & np.uint32(1)).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return total


def survival_words(docs: DataFrame, filters: dict[str, TextFilter]) -> DataFrame:
    """(doc_id, part, text_key, word) of every document (doc_id, text, source), copies not yet looked for.

    ``text_key`` is a digest that only equal texts share.
    """
    n = len(filters) + 1
    table = [survival_word(failed, n) for failed in range(1 << n)]
    tests = list(filters.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts_in_pieces(batches, "text"):
            keys, found = [], []
            for value in piece.column("text"):
                text = value.as_buffer().to_pybytes() if value.is_valid else b""
                words = text.split()  # at the six ASCII white-space characters
                found.append(table[sum(test(text, words) << i for i, test in enumerate(tests))])
                keys.append(hashlib.blake2b(text, digest_size=16).digest())
            columns = [piece.column("doc_id"), piece.column("part"), pa.array(keys, pa.binary()), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "text_key", "word"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text")
    return rows.mapInArrow(run, "doc_id long, part string, text_key binary, word long")


def subset_survivors(words: DataFrame) -> DataFrame:
    """(part, subset, n, good, toxic): survivors of each subset, from (part, good, toxic, word)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = pc.dictionary_encode(batch.column("part"))
            good, toxic = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("good", "toxic"))
            group = part.indices.to_numpy() * np.int64(4) + 2 * good + toxic
            order = np.argsort(group, kind="stable")
            kinds, starts = np.unique(group[order], return_index=True)
            word = batch.column("word").to_numpy().astype(np.uint32)[order]
            for kind, own in zip(kinds.tolist(), np.split(word, starts[1:])):
                counts = positional_popcounts(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part.dictionary[kind // 4], 32), pa.array(np.arange(32, dtype=np.int32))]
                    + [pa.array(counts * used) for used in (1, kind // 2 % 2, kind % 2)],
                    ["part", "subset", "n", "good", "toxic"],
                )

    counted = words.select("part", "good", "toxic", "word").mapInArrow(count, "part string, subset int, n long, good long, toxic long")
    return counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def report_orders(survivors: DataFrame, names: str) -> DataFrame:
    """What each filter removes at each step of every order, per part; survivors: as ``subset_survivors`` gives them."""
    every = (1 << len(names)) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [c.split()[0] for c in REPORT.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                left = {s["subset"]: (s["n"], s["good"], s["toxic"]) for s in row["survivors"]}
                share = dict.fromkeys(names, 0)
                for f, name in enumerate(names):
                    for s in (s for s in range(every + 1) if not s >> f & 1):
                        orders = math.factorial(s.bit_count()) * math.factorial(len(names) - 1 - s.bit_count())
                        share[name] += orders * (left[s][0] - left[s | 1 << f][0])
                rows = []
                for order in permutations(names):
                    before = 0
                    for step, name in enumerate(order, 1):
                        own = 1 << names.index(name)
                        removed, good, toxic = (a - b for a, b in zip(left[before], left[before | own]))
                        redundant = left[0][0] - left[own][0] - removed
                        before |= own
                        alone = left[every ^ own][0] - left[every][0]
                        rows.append((row["part"], "".join(order), step, left[before][0], removed, redundant, alone, good, toxic, share[name]))
                kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], columns)

    # A part has one row for each of its 32 subsets.
    return survivors.groupBy("part").agg(F.collect_list(F.struct("subset", "n", "good", "toxic")).alias("survivors")).mapInArrow(run, REPORT)


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, TextFilter] = TEXT_FILTERS, copies: str = COPIES) -> DataFrame:
    """Figures of every filter at every step of every order, per source.

    docs: (doc_id, text, source); labels: (doc_id, quality, toxic).  The four
    ``filters`` look at one text each; the filter named ``copies`` fails texts
    that a document with a smaller doc_id has too, wherever it stands and
    whether it was removed or not.  NULL texts count as empty, NULL sources as
    the empty source.  A missing doc_id counts as larger than all others, and of
    equal rows one is taken as the first.  A document labelled more than once is
    good or toxic if any of its labels says so.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    labelled = labelled.filter("doc_id IS NOT NULL AND (good OR toxic)").checkpoint()
    words = survival_words(docs, filters).join(sent_if_few(labelled), "doc_id", "left").fillna(False, ["good", "toxic"]).checkpoint()

    # Only the first document of each text survives subsets with the filter for copies, so those bits are counted for it alone.
    with_copies = sum(1 << s for s in range(32) if s >> len(filters) & 1)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "part", "good", "toxic", "word")).alias("first")
    firsts = words.groupBy("text_key").agg(first).select("first.*")
    parts = [
        rows.select("part", "good", "toxic", F.col("word").bitwiseAND(F.lit(bits)).alias("word"))
        for rows, bits in ((words, with_copies >> (1 << len(filters))), (firsts, with_copies))
    ]
    return report_orders(subset_survivors(parts[0].unionByName(parts[1])), "".join(filters) + copies)
