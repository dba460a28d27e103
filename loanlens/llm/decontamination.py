"""Benchmark decontamination: finding test items inside training texts.

The test items form a BM25 inverted index.  Every passage of every text queries
it, and block-max pruning in the manner of WAND keeps the work small: frequent
terms, which together cannot reach the threshold, start no candidates, and a
block of items is scored only if the largest weights of its terms could reach
it.  What passes must also hold most of the item's question and of its answer.

Frequencies, lengths and the length of passages are those of the whole
benchmark.  A large one is indexed in parts, which tasks build and of which a
task searches one at a time; an item scores the same in whatever part it is.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.near_dedup import sent_if_few
from loanlens.llm.words import WordHasher, ngrams, rows_per_batch, texts_in_pieces
from loanlens.sources.warehouse import ensure_checkpoint_dir

K1, B = 1.2, 0.75
#: Share of an item's score against itself that a passage must reach.
THRESHOLD = 0.6
#: Share of the word triples of question and of answer that a passage must hold.
OVERLAP = 0.5
#: Items per block of the index.
BLOCK = 32
#: Words of the items of one part, which then takes about 100 MB in a task.
PART_WORDS = 3_000_000
#: Words that a passage moves on by; raised to the longest item's length.
STRIDE = 64
#: Passages scored at once.
SLICE = 2048
#: Whole texts handed to a Python worker at once.
TEXTS = 1000

HITS = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def split_item(text: str) -> tuple[str, str]:
    """(question, answer) of an item: its last line is the answer, of a single line the last third of the words."""
    question, _, answer = text.strip().rpartition("\n")
    if question.strip() and answer.strip():
        return question, answer
    words = text.split()
    cut = len(words) - max(1, len(words) // 3)
    return " ".join(words[:cut]), " ".join(words[cut:])


def overlap(item: np.ndarray, passage: np.ndarray) -> float:
    """Share of an item part's word triples that the passage holds; shorter parts count as one, empty ones are held."""
    n = min(3, len(item))
    return float(np.isin(np.unique(ngrams(item, n)), ngrams(passage, n)).mean()) if n else 1.0


def expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which range, index) of every index in the ranges that begin at ``starts``."""
    which = np.repeat(np.arange(len(starts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[which]


@dataclass
class Benchmark:
    """What the scores need to know of all items: their number, mean and greatest length, and the items that hold each term."""

    n_items: int
    mean_length: float
    longest: int
    frequency: dict[int, int]


class ItemIndex:
    """BM25 weights of the items' terms, as shares of each item's score against itself.

    ``whole`` describes the benchmark that the items are a part of.
    """

    def __init__(self, items: list[tuple[int, str]], whole: Benchmark):
        hasher = WordHasher(lower=True, alphanumeric=True)

        def hashed(texts: list[str]) -> list[np.ndarray]:
            words, ends = hasher(pa.array(texts, pa.large_string()))
            return np.split(words, ends[:-1])

        parts = [split_item(t) for _, t in items]
        self.questions, self.answers = (hashed([p[i] for p in parts]) for i in (0, 1))
        words = [np.concatenate(p) for p in zip(self.questions, self.answers)]
        self.ids = np.array([i for i, _ in items], np.int64)
        lengths = np.array([len(w) for w in words])
        self.stride = max(STRIDE, whole.longest)
        self.n_items, self.n_blocks = len(items), -(-len(items) // BLOCK)

        item = np.repeat(np.arange(len(items)), lengths)
        self.terms, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_inverse=True)
        pair, count = np.unique(term * len(items) + item, return_counts=True)
        term, self.item = np.divmod(pair, max(1, len(items)))
        frequency = np.bincount(term, minlength=len(self.terms))
        everywhere = np.array([whole.frequency[t] for t in self.terms.view(np.int64).tolist()], float)
        idf = np.log1p((whole.n_items - everywhere + 0.5) / (everywhere + 0.5))
        size = K1 * (1 - B + B * lengths[self.item] / whole.mean_length)
        weight = idf[term] * count * (K1 + 1) / (count + size)
        self.weight = weight / np.bincount(self.item, weight, len(items))[self.item]
        self.counts = frequency
        self.starts = np.cumsum(frequency) - frequency

        # The most frequent terms that together stay below the threshold in every item.
        rank = np.empty(len(self.terms), np.int64)
        rank[np.argsort(-frequency, kind="stable")] = np.arange(len(self.terms))
        common = np.zeros(len(self.terms), bool)
        share = np.zeros(len(items))
        for t in np.argsort(rank):
            own = slice(self.starts[t], self.starts[t] + frequency[t])
            if share[self.item[own]].max() + self.weight[own].max() >= THRESHOLD / 2:
                break
            share[self.item[own]] += self.weight[own]
            common[t] = True
        self.common = common
        self.common_share = np.zeros(self.n_blocks)
        np.maximum.at(self.common_share, np.arange(len(items)) // BLOCK, share)

        key, at = np.unique(term * max(1, self.n_blocks) + self.item // BLOCK, return_index=True)
        self.block_max = np.maximum.reduceat(self.weight, at) if len(at) else self.weight
        block_term, self.block = np.divmod(key, max(1, self.n_blocks))
        self.block_counts = np.bincount(block_term, minlength=len(self.terms)) * ~common
        every = np.bincount(block_term, minlength=len(self.terms))
        self.block_starts = np.cumsum(every) - every

    @classmethod
    def of(cls, arrays: dict) -> ItemIndex:
        """An index from the attributes of a built one, which is how it travels between tasks."""
        index = cls.__new__(cls)
        index.__dict__.update(arrays)
        return index

    def search(self, passage: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, item, score) of all pairs that reach the threshold; each (passage, term) is given once."""
        which, at = expand(self.block_starts[term], self.block_counts[term])
        bound = np.bincount(passage[which] * self.n_blocks + self.block[at], self.block_max[at], n * self.n_blocks)
        likely = bound.reshape(n, self.n_blocks) + self.common_share >= THRESHOLD - 1e-9
        kept = likely.any(axis=1)[passage]
        passage, term = passage[kept], term[kept]
        which, at = expand(self.starts[term], self.counts[term])
        kept = likely[passage[which], self.item[at] // BLOCK]
        pair, place = np.unique(passage[which[kept]] * self.n_items + self.item[at[kept]], return_inverse=True)
        score = np.bincount(place, self.weight[at[kept]], len(pair))
        good = score >= THRESHOLD
        return *np.divmod(pair[good], self.n_items), score[good]

    def hits(self, words: np.ndarray, ends: np.ndarray) -> dict[int, dict[int, tuple]]:
        """For each text its items with (score, question overlap, answer overlap), the best passage of each."""
        stride = self.stride
        lengths = np.diff(ends, prepend=0)
        # Strides of words; a passage is two neighbouring ones of a text, so it holds any item that starts in the first.
        doc, at = expand(np.zeros(len(lengths), np.int64), lengths)
        n_strides = -(-lengths // stride)
        first = np.cumsum(n_strides) - n_strides
        strip = first[doc] + at // stride
        last_of_doc = first + n_strides - 1
        found = np.searchsorted(self.terms, words)
        known = self.terms[np.minimum(found, len(self.terms) - 1)] == words
        pairs = np.unique(strip[known] * len(self.terms) + found[known])
        out: dict[int, dict[int, tuple]] = {}
        total = int(n_strides.sum())
        strip_doc = np.repeat(np.arange(len(lengths)), n_strides)
        for low in range(0, total, SLICE):
            high = min(low + SLICE, total)
            strips, terms = np.divmod(pairs[np.searchsorted(pairs, low * len(self.terms)) : np.searchsorted(pairs, (high + 1) * len(self.terms))], len(self.terms))
            before = (strips > low) & (strips > first[strip_doc[np.minimum(strips, total - 1)]])
            own = strips < high
            both = np.concatenate([(strips[own] - low) * len(self.terms) + terms[own], (strips[before] - 1 - low) * len(self.terms) + terms[before]])
            passage, term = np.divmod(np.unique(both), len(self.terms))
            for p, item, score in zip(*self.search(passage, term, high - low)):
                strip_ = int(p) + low
                d = int(strip_doc[strip_])
                start = int(ends[d] - lengths[d]) + (strip_ - int(first[d])) * stride
                part = words[start : min(start + 2 * stride, int(ends[d]))]
                result = (float(score), overlap(self.questions[item], part), overlap(self.answers[item], part))
                if min(result[1:]) >= OVERLAP and result > out.setdefault(d, {}).get(int(self.ids[item]), (0.0,)):
                    out[d][int(self.ids[item])] = result
        return out


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, text, n_words, terms): the distinct terms of each item, as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True, alphanumeric=True)
        for batch in texts_in_pieces(batches, "text"):
            words, ends = hasher(batch.column("text"))
            own = np.split(words, ends[:-1])
            columns = [pa.array([len(w) for w in own], pa.int64()), pa.array([np.unique(w).view(np.int64) for w in own], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), batch.column("text"), *columns], ["item_id", "text", "n_words", "terms"])

    return items.mapInArrow(run, "item_id long, text string, n_words long, terms array<long>")


def index_items(benchmark: DataFrame, part_words: int = PART_WORDS) -> list[Broadcast]:
    """Index of all test items (item_id, text), in parts of about ``part_words`` words.

    Items without an id or without words are left out; of repeated ids every
    text is kept.  The driver sees one part at a time.
    """
    spark = benchmark.sparkSession
    ensure_checkpoint_dir(spark)
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    items = item_terms(items).filter("n_words > 0").checkpoint()
    all_items = items.agg(F.count("*").alias("n"), F.avg("n_words").alias("mean"), F.max("n_words").alias("longest"), F.sum("n_words").alias("words")).first()
    if not all_items.n:
        return []
    terms = items.select("item_id", "text", F.explode("terms").alias("term"))
    frequency = terms.groupBy("term").agg(F.count("*").alias("n")).checkpoint()
    known = terms.join(sent_if_few(frequency), "term").groupBy("item_id", "text").agg(F.collect_list(F.struct("term", "n")).alias("frequency"))
    n_parts = -(-all_items.words // part_words)

    def build(part: pa.Table) -> pa.Table:
        rows = sorted(part.select(["item_id", "text", "frequency"]).to_pylist(), key=lambda r: (r["item_id"], r["text"]))
        found = {t["term"]: t["n"] for r in rows for t in r["frequency"]}
        index = ItemIndex([(r["item_id"], r["text"]) for r in rows], Benchmark(all_items.n, all_items.mean, all_items.longest, found))
        return pa.table({"index": pa.array([pickle.dumps(vars(index))], pa.binary())})

    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)).alias("part")
    parts = known.select(part, "item_id", "text", "frequency").groupBy("part").applyInArrow(build, "index binary").checkpoint()
    return [spark.sparkContext.broadcast(pickle.loads(row["index"])) for row in parts.toLocalIterator()]


def benchmark_hits(docs: DataFrame, index: list[Broadcast], *keys: str) -> DataFrame:
    """Test items that whole texts hold: (keys, item_id, score, question_overlap, answer_overlap), one row each.

    docs: (keys, text).  NULL texts hold none.  Each part of the index is
    searched in tasks of its own, so a task holds one part.
    """

    def search(part: Broadcast) -> DataFrame:
        hasher = WordHasher(lower=True, alphanumeric=True)

        @F.arrow_udf(HITS)
        def hits(texts: pa.Array) -> pa.Array:
            index, rows = ItemIndex.of(part.value), []
            for piece in texts_in_pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
                found = index.hits(*hasher(piece.column(0)))
                rows += [
                    [dict(zip(("item_id", "score", "question_overlap", "answer_overlap"), (i, *r))) for i, r in sorted(found.get(d, {}).items())]
                    for d in range(piece.num_rows)
                ]
            kind = [("item_id", pa.int64()), *((c, pa.float64()) for c in ("score", "question_overlap", "answer_overlap"))]
            return pa.array(rows, pa.list_(pa.struct(kind)))

        return docs.select(*keys, F.explode(hits("text")).alias("hit")).select(*keys, "hit.*")

    if not index:
        return docs.select(*keys, F.explode(F.from_json(F.lit("[]"), HITS)).alias("hit")).select(*keys, "hit.*")
    return reduce(DataFrame.unionByName, map(search, index))


def drop_leaks(docs: DataFrame, index: list[Broadcast]) -> DataFrame:
    """The documents (doc_id, text, more columns) that hold no test item."""
    ensure_checkpoint_dir(docs.sparkSession)
    # Rows with one doc_id may have different texts.
    key = {"leak_id": F.col("doc_id"), "leak_text": F.xxhash64("text")}
    with rows_per_batch(docs.sparkSession, TEXTS):
        leaks = benchmark_hits(docs.select("text", *[c.alias(n) for n, c in key.items()]), index, *key).select(*key).distinct().checkpoint()
    leaks = sent_if_few(leaks)
    return docs.join(leaks, [c.eqNullSafe(leaks[n]) for n, c in key.items()], "left_anti")
