"""The filter audit against applying every order of filters to each document in turn."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from loanlens.llm import audit


def fails(text: str, smaller: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None, "E": smaller,
    }
    return {name for name, failed in tests.items() if failed}


def plain_audit(rows: list, labels: dict) -> dict:
    seen: dict = {}
    for i, text, _, _ in rows:
        seen[text or ""] = min(i, seen.get(text or "", i))
    out: dict = defaultdict(lambda: [0] * 7)
    for i, text, source, _ in rows:
        part, failed = source or "", fails(text or "", seen[text or ""] < i)
        quality, toxic = labels.get(i, (None, None))
        for order in permutations("ABCDE"):
            first = next((k for k, f in enumerate(order) if f in failed), 5)
            for k, f in enumerate(order):
                row = out[part, "".join(order), k + 1]
                row[0] += k < first
                row[1] += k == first
                row[2] += k > first and f in failed
                row[3] += failed == {f}
                row[4] += k == first and quality == 1
                row[5] += k == first and toxic == 1
    removed: dict = defaultdict(int)
    for (part, order, step), row in out.items():
        removed[part, order[step - 1]] += row[1]
    return {key: (*row[:6], removed[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_report_equals_applying_every_order(spark):
    r = random.Random(4)
    texts = [" ".join(r.choices(["the", "Cat", "É", "x#y", *map(str, range(40 if r.random() < 0.5 else 400))], k=r.choice([10, 49, 50, 80]))) for _ in range(60)]
    texts += [None, "", "   ", " ".join("ab" for _ in range(60))]
    rows = [(i, r.choice(texts), r.choice(["hot", "hot", "b", None, ""]), "z") for i in range(300)]
    # A third of all documents are copies of one text.
    rows += [(300 + i, texts[0], "hot", "z") for i in range(150)]
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1, None])) for i in range(0, 450, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string").repartition(7)
    labelled = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {tuple(row[:3]): tuple(row[3:]) for row in audit.audit_filters(docs, labelled).collect()}
    assert got == plain_audit(rows, labels)
    assert len(got) == 3 * 600


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a", None), (None, "a", None), (1, "a", "s"), (2, None, "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order): r for r in audit.audit_filters(docs, labels).where("step = 1").collect()}
    assert (got["", "EABCD"].removed, got["s", "EABCD"].removed, got["s", "ABCDE"].removed) == (2, 0, 2)
    assert audit.audit_filters(docs.limit(0), labels).count() == 0


def test_popcounts_equal_counting_bit_by_bit():
    random = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 4, 100, 1001):
        words = random.integers(0, 1 << 32, n, dtype=np.uint32)
        assert audit.positional_popcounts(words).tolist() == [int(((words >> np.uint32(b)) & np.uint32(1)).sum()) for b in range(32)]
