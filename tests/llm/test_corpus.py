"""Source mixes, benchmark leaks and WARC archives against plain versions on small rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanlens.llm import decontamination, mixing, warc
from loanlens.llm.words import WordHasher


def plain_targets(sizes: dict, weights: list[float], share: float, most: float) -> dict:
    """Share the words by weight; give back what is above a source's stop until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in order:
            over = target[s] - most * sizes[s]
            if over > 0:
                left, target[s] = left + over, most * sizes[s]
                open_.discard(s)
    return target


def test_mix_comes_near_its_targets(spark):
    r = random.Random(5)
    sources = ["hot"] * 6 + ["b", "c", "é", None, "tiny"]
    rows = [(i, "w " * r.randrange(0, 50), r.choice(sources) if i else "tiny", "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    sizes: dict = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want = plain_targets(sizes, [3, 1, 2], 1.5, 2)
    got = mixing.mix_sources(docs, [3, 1, 2], 1.5, 2).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mixing.mix_sources(docs.repartition(5), [3, 1, 2], 1.5, 2).collect())
    taken: dict = {}
    for row in got:
        source = rows[row.doc_id][2]
        assert row.size == len(rows[row.doc_id][1].split()) and row.copies in (0, 1, 2)
        assert row.source_size == sizes[source] and row.target == pytest.approx(want[source])
        taken[source] = taken.get(source, 0) + row.copies * row.size
    assert all(abs(taken[s] - want[s]) <= 25 for s in want)
    mixed = mixing.take_mix(docs, [3, 1, 2], 1.5, 2)
    assert mixed.columns == [*docs.columns, "copies"] and mixed.count() == sum(row.copies > 0 for row in got)
    again = mixing.take_mix(mixed, [3, 1, 2], 1.5, 2)
    assert again.columns == mixed.columns and again.count() <= mixed.count()


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs, [1], 1.5).count() == 0
    assert mixing.mix_sources(spark.createDataFrame([(1, None, None)], docs.schema), [1], 1.5).first().size == 0


def test_leaks_are_found_in_long_texts_and_clean_ones_left(spark):
    r = random.Random(2)
    vocabulary = [f"t{i}" for i in range(300)]
    items = [(i, " ".join(r.choices(vocabulary, k=r.choice([8, 40, 90])))) for i in range(70)]
    noise = lambda n: " ".join(r.choices(vocabulary, k=n))
    rows = [(i, f"{noise(r.randrange(0, 900))} {text.upper()}, {noise(r.randrange(0, 200))}", {i}) for i, text in items]
    rows += [(100 + i, noise(400), set()) for i in range(40)] + [(200, None, set()), (201, "", set()), (202, items[3][1] + " x " + items[4][1], {3, 4})]
    # Half an item is no leak: its answer is missing.
    rows.append((203, " ".join(items[5][1].split()[: len(items[5][1].split()) // 2]), set()))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (None, "x"), (900, None), (901, "..."), items[0]], "item_id long, text string")
    index = decontamination.index_items(benchmark)
    hits = sorted(decontamination.benchmark_hits(docs, index, "doc_id").collect())
    got: dict = {i: set() for i, _, _ in rows}
    for hit in hits:
        got[hit.doc_id].add(hit.item_id)
    assert got == {i: leaked for i, _, leaked in rows}
    clean = decontamination.drop_leaks(docs.withColumn("leak_id", F.lit("x")), index)
    assert clean.columns == ["doc_id", "text", "leak_id"] and {r.doc_id for r in clean.collect()} == {i for i, _, leaked in rows if not leaked}
    # Scores do not depend on how many parts the index has.
    parts = decontamination.index_items(benchmark, part_words=300)
    assert len(parts) > 5 and sorted(decontamination.benchmark_hits(docs, parts, "doc_id").collect()) == hits
    none = decontamination.index_items(benchmark.limit(0))
    assert decontamination.benchmark_hits(docs, none, "doc_id").count() == 0 and decontamination.drop_leaks(docs, none).count() == len(rows)


def test_pruned_search_equals_full_scores():
    r = random.Random(4)
    vocabulary = [f"t{i}" for i in range(120)]
    items = [(i, " ".join(r.choices(vocabulary, k=12))) for i in range(100)]
    holders: dict = {}
    for _, text in items:
        for term in set(WordHasher(lower=True, alphanumeric=True)(pa.array([text]))[0].view(np.int64).tolist()):
            holders[term] = holders.get(term, 0) + 1
    index = decontamination.ItemIndex(items, decontamination.Benchmark(100, 12.0, 12, holders))

    for _ in range(30):
        terms = np.array(sorted(r.sample(range(len(index.terms)), 60)))
        full = np.zeros(100)
        for t in terms:
            own = slice(index.starts[t], index.starts[t] + index.counts[t])
            full[index.item[own]] += index.weight[own]
        _, items, scores = index.search(np.zeros(len(terms), np.int64), terms, 1)
        assert items.tolist() == np.flatnonzero(full >= decontamination.THRESHOLD).tolist() and np.allclose(scores, full[items])


def test_damaged_payloads_show_in_size_and_digest(spark, tmp_path):
    # A record made up for the test: its payload is not the one that the header describes.
    header = f"WARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Payload-Digest: sha1:{hashlib.sha1(b'whole').hexdigest()}\r\nX-Payload-Length: 5\r\n"
    (tmp_path / "a.warc").write_bytes(f"WARC/1.1\r\n{header}Content-Length: 4\r\n\r\nhole\r\n\r\n".encode())
    row = warc.read_warc(spark, str(tmp_path)).first()
    assert (row.payload, row.payload_bytes, row.payload_digest) == (b"hole", 4, hashlib.sha1(b"hole").hexdigest())


def test_archives_of_both_versions_are_read_and_other_files_refused(spark, tmp_path):
    for version in ("1.0", "1.1"):
        records = "".join(f"WARC/{version}\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n{p}\r\n\r\n" for p in (version, "abc"))
        (tmp_path / f"{version}.warc").write_text(records, newline="")
    assert sorted(r.payload for r in warc.read_warc(spark, str(tmp_path)).collect()) == [b"1.0", b"1.1", b"abc", b"abc"]
    (tmp_path / "notes.txt").write_text("no archive")
    with pytest.raises(ValueError, match="1 files"):
        warc.read_warc(spark, str(tmp_path))
