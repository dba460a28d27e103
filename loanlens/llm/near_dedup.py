"""MinHash near-deduplication of whole texts.

A document is its set of five-word shingles.  Equal sets are one document from
the start.  Many universal hash functions each keep their minimum over a set;
groups of minima form band keys, and documents that share a key are candidates.
Candidates are checked on their signatures, then on their full sets, and what is
linked is joined to components by alternating large-star and small-star steps.

No group of candidates is turned into all of its pairs: each document is first
compared with the smallest document under its keys.  Only where a key still
holds several components are their members compared with each other, inside the
task, which returns no more links than join these components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.identity import NO_ID, with_ids
from loanlens.llm.words import U64, WordHasher, mix, ngrams, rows_per_batch, texts_in_pieces
from loanlens.sources.warehouse import ensure_checkpoint_dir

SHINGLE = 5
#: Two sets are linked from this percentage of shared shingles on.
PERCENT = 75
#: Minima per band key, and bands: a pair at the limit shares no key once in 17,000 pairs.
ROWS, BANDS = 5, 36
#: Estimated similarity below which a pair cannot reach the limit: five standard errors of 180 minima.
SURELY_LESS = 0.59
#: Shingles hashed at once, which then stay in a core's cache.
SLICE = 1 << 16
#: Whole texts, or pairs of them, handed to a Python worker at once.
TEXTS = 1000
#: Members of one key in a block; a task compares two blocks.
MEMBERS = 2000
#: Up to this many ids are sent to every task for a join; more are joined by shuffling.
SMALL = 1_000_000
#: Pairs of ids per partition of a stored table of pairs, and its least number of partitions.
PAIRS, PARTS = 500_000, 8


def stored(pairs: DataFrame, most: int) -> DataFrame:
    """Checkpoint of at most ``most`` pairs in as few partitions as that needs, since many steps read it again."""
    return pairs.coalesce(max(PARTS, most // PAIRS)).checkpoint()


def sent_if_few(rows: DataFrame) -> DataFrame:
    """A stored table for a join: sent to every task if small, so that no hot key gathers in one of them."""
    return F.broadcast(rows) if rows.limit(SMALL + 1).count() <= SMALL else rows


def shingle_sets(texts: pa.Array, hasher: WordHasher) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; the whole text is one shingle if it has fewer words."""
    words, ends = hasher(texts)
    starts = np.concatenate(([0], ends[:-1]))
    hashes = ngrams(words, SHINGLE)
    return [
        np.unique(hashes[a : b - SHINGLE + 1]) if b - a >= SHINGLE else ngrams(words[a:b], b - a) if b > a else words[a:b]
        for a, b in zip(starts.tolist(), ends.tolist())
    ]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """Signature of each non-empty set: its minimum under every hash function (sets x functions)."""
    random = np.random.default_rng(5)
    factors, shifts = (random.integers(1, 1 << 63, ROWS * BANDS, dtype=np.uint64) | U64(1) for _ in range(2))
    out = np.empty((len(sets), ROWS * BANDS), np.uint32)
    sizes = np.cumsum([len(s) for s in sets])
    at = 0
    while at < len(sets):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE, side="right")))
        together = np.concatenate(sets[at:end])
        starts = np.concatenate(([0], np.cumsum([len(s) for s in sets[at : end - 1]], dtype=np.int64)))
        for i, (factor, shift) in enumerate(zip(factors, shifts)):
            out[at:end, i] = np.minimum.reduceat((together * factor + shift) >> U64(32), starts)
        at = end
    return out


def signatures(docs: DataFrame) -> DataFrame:
    """(id, n_shingles, set_a, set_b, keys, signature) of every document (id, text).

    set_a and set_b are equal for equal sets only; keys are the band keys;
    signature holds one byte of each minimum.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        powers = np.cumprod(np.full(ROWS, 0x9E3779B97F4A7C15, np.uint64))
        for piece in texts_in_pieces(batches, "text", 4 << 20):
            sets = shingle_sets(piece.column("text"), hasher)
            full = np.flatnonzero([len(s) for s in sets])
            least = minima([sets[i] for i in full])
            bands = least.reshape(len(full), BANDS, ROWS).astype(np.uint64)
            keys = mix((bands * powers).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * U64(0xD1342543DE82EF95))
            place = np.full(len(sets), -1)
            place[full] = np.arange(len(full))
            mixed = [(int(mix(s).sum()), int(mix(s ^ U64(0x5851F42D4C957F2D)).sum())) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(np.array([m[i] for m in mixed], np.uint64).view(np.int64)) for i in (0, 1)),
                    pa.array([keys[p].view(np.int64) if p >= 0 else [] for p in place], pa.list_(pa.int64())),
                    pa.array([least[p].astype(np.uint8).tobytes() if p >= 0 else b"" for p in place], pa.binary()),
                ],
                ["id", "n_shingles", "set_a", "set_b", "keys", "signature"],
            )

    return docs.select("id", "text").mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, keys array<long>, signature binary")


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity from signatures of one byte per function, which agree by chance once in 256."""
    return (np.count_nonzero(a == b, axis=-1) / a.shape[-1] - 1 / 256) / (1 - 1 / 256)


def likely_pairs(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (a, b) with their estimated similarity, without those that cannot be linked."""

    @F.arrow_udf("double")
    def estimate(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(len(side), -1) for side in (left, right)]
        return pa.array(alike(*rows) if len(left) else [], pa.float64())

    sides = [signed.select(F.col("id").alias(c), F.col("signature").alias(f"of_{c}")) for c in ("a", "b")]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    return both.select("a", "b", estimate("of_a", "of_b").alias("alike")).filter(F.col("alike") >= SURELY_LESS)


def linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the limit; docs: (id, text)."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    texts = docs.select("id", "text").join(sent_if_few(wanted), "id", "left_semi")
    both = pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for piece in texts_in_pieces(batches, "text_a", 4 << 20):
            kept = []
            for left, right in zip(*(shingle_sets(piece.column(c), hasher) for c in ("text_a", "text_b"))):
                shared = len(np.intersect1d(left, right, assume_unique=True))
                kept.append(100 * shared >= PERCENT * (len(left) + len(right) - shared))
            yield pa.RecordBatch.from_arrays([piece.column("a"), piece.column("b")], ["a", "b"]).filter(pa.array(kept))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, component) of all linked ids, the smallest reachable id each, by alternating large-star and small-star."""
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct()
    edges, state = stored(edges, links.count()), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        state = now
        # An edge has two ends, so this bounds the ids sent to every task.
        sent = F.broadcast if 2 * now[0] <= SMALL else lambda side: side
        back = F.struct(F.col("v").alias("u"), F.col("u").alias("v"))
        both = edges.select(F.inline(F.array(F.struct("u", "v"), back)))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(sent(least), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(sent(least), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), 2 * now[0])


def missed_links(keyed: DataFrame, found: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that join components which share a key; keyed: (key, id), found: (id, component).

    The members of every key that holds several components meet in one task with
    their full sets, in blocks if there are many.  Members outside the largest
    component are compared with all others; components that turn out linked are
    one from then on, so a task gives fewer links than it has components.
    """
    placed = keyed.join(sent_if_few(found), "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
    sizes = sizes.agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("outside"))
    rows = placed.join(sizes.filter("outside > 0"), "key").withColumn("seeks", F.col("component") != F.col("largest")).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for piece in texts_in_pieces(batches, "text", 4 << 20):
            sets = [s.tobytes() for s in shingle_sets(piece.column("text"), hasher)]
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    wanted = rows.select("id").distinct().checkpoint()
    sets = docs.select("id", "text").join(sent_if_few(wanted), "id", "left_semi").mapInArrow(run, "id long, shingles binary")
    sets = sets.dropDuplicates(["id"]).join(signed.select("id", "signature").dropDuplicates(["id"]), "id")
    # Cell (i, j) holds block i of the members outside and block j of all members.
    def block(total: str) -> tuple[Column, Column]:
        count = F.ceil(F.col(total) / MEMBERS).cast("int")
        return F.pmod(F.xxhash64("id"), count).cast("int"), F.sequence(F.lit(0), count - 1)

    (own_i, every_i), (own_j, every_j) = block("outside"), block("n")
    met = F.transform(every_i, lambda i: F.struct(i.alias("i"), own_j.alias("j")))
    meets = F.transform(every_j, lambda j: F.struct(own_i.alias("i"), j.alias("j")))
    cells = F.when(F.col("seeks"), F.array_union(met, meets)).otherwise(met)
    rows = rows.select("key", "id", "component", "seeks", F.inline(cells)).join(sets, "id")

    def compare(table: pa.Table) -> pa.Table:
        ids, component = (table.column(c).to_numpy() for c in ("id", "component"))
        _, part = np.unique(component, return_inverse=True)
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        codes = np.split(codes, np.cumsum(sizes)[:-1])
        held, links = np.zeros(sizes.sum(), bool), []
        for x in np.flatnonzero(table.column("seeks").to_numpy()):
            others = np.flatnonzero(part != part[x])
            others = others[alike(signature[others], signature[x]) >= SURELY_LESS]
            if not len(others):
                continue
            held[codes[x]] = True
            starts = np.cumsum(sizes[others]) - sizes[others]
            shared = np.add.reduceat(held[np.concatenate([codes[y] for y in others])], starts, dtype=np.int64)
            held[codes[x]] = False
            others = others[100 * shared >= PERCENT * (sizes[others] + sizes[x] - shared)]
            joined, one = np.unique(part[others], return_index=True)
            links += [(ids[x], ids[y]) for y in others[one]]
            part[np.isin(part, joined)] = part[x]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    columns = ["key", "i", "j", "id", "component", "seeks", "signature", "shingles"]
    return rows.select(columns).groupBy("key", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-copies of every document: (doc_id, id, n_shingles, component_id, kept).

    docs: (doc_id, text).  component_id is the smallest doc_id reachable over
    links, and kept is true for that document alone.  Texts without words are
    linked with nothing.  ``id`` is the doc_id, or a number of its own for
    documents without a doc_id or that share one although their texts differ;
    these count as larger than all others, and component_id is NULL where it
    would be such a number.  Equal rows are one document and get equal results.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = with_ids(docs)
    with rows_per_batch(docs.sparkSession, TEXTS):
        placed = grouped(docs)
    return docs.select("doc_id", "id").join(placed, "id").select(
        "doc_id",
        "id",
        "n_shingles",
        F.when(F.col("component") < NO_ID, F.col("component")).alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def grouped(docs: DataFrame) -> DataFrame:
    """(id, n_shingles, component) of every document (id, text); the component is the smallest id that links reach."""
    signed = signatures(docs).checkpoint()
    sets = signed.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    sets = sets.filter("n > 1").drop("n").checkpoint()
    same = signed.join(sent_if_few(sets), ["set_a", "set_b"], "left").select("id", "n_shingles", F.coalesce("first", "id").alias("first")).distinct().checkpoint()
    own = signed.join(same.filter("id = first AND n_shingles > 0").select("id"), "id", "left_semi").dropDuplicates(["id"])
    keyed = own.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("n")).filter("n > 1").drop("n")
    keyed = keyed.join(shared, "key").checkpoint()

    pairs = keyed.filter("id > least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()
    likely = likely_pairs(pairs, signed)
    nearest = likely.groupBy("a").agg(F.max_by("b", F.struct("alike", -F.col("b"))).alias("b")).checkpoint()
    links = linked(nearest, docs).checkpoint()
    more = missed_links(keyed.select("key", "id"), components(links).checkpoint(), signed, docs).distinct().checkpoint()
    found = components(links.unionByName(more)).checkpoint()

    placed = same.join(sent_if_few(found.withColumnRenamed("id", "first")), "first", "left")
    return placed.select("id", "n_shingles", F.coalesce("component", "first").alias("component"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without near-copies of smaller ones and without repeated rows."""
    found = near_duplicates(docs).groupBy("id").agg(F.first("kept").alias("kept"), F.count("*").alias("n")).checkpoint()
    dropped = found.filter("NOT kept").select("id")
    rows = with_ids(docs.select("doc_id", "text", F.struct("*").alias("row")), "row")
    rows = rows.join(sent_if_few(dropped), "id", "left_anti")
    if found.filter("kept AND n > 1").limit(1).count():
        rows = rows.dropDuplicates(["id"])
    return rows.select("row.*")
