"""Substring and near deduplication and fingerprints against brute force on small corpora."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import fingerprints, near_dedup, substring_dedup

WORDS = [f"w{i}" for i in range(400)]


def corpus() -> list[tuple[int | None, str | None]]:
    """Texts with exact copies, near copies, a shared passage, a text that repeats itself, and odd rows."""
    r = random.Random(3)
    base = [r.choices(WORDS, k=r.choice([3, 19, 20, 60, 150])) for _ in range(60)]
    passage = r.choices(WORDS, k=30)
    rows = [" ".join(b) for b in base]
    rows += [rows[4]] * 12 + [rows[7].upper()]
    for i in range(40):
        near = list(base[10] if len(base[10]) > 50 else r.choices(WORDS, k=100))
        near[r.randrange(len(near))] = "changed"
        rows.append(" ".join(near))
        rows.append(" ".join(r.choices(WORDS, k=r.randrange(5, 30)) + passage + r.choices(WORDS, k=5)))
    rows += [" ".join(passage * 4), "", "  \n ", None, "é ü " * 30]
    r.shuffle(rows)
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark):
    rows = corpus()
    # One row stands twice; ``id`` and ``places`` are names that the operators use themselves.
    return spark.createDataFrame([(*row, 0, "x") for row in [*rows, rows[3]]], "doc_id long, text string, id int, places string")


def test_repeated_windows_are_removed(docs):
    seen, want = set(), {}
    for i, text in corpus():
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    rows = substring_dedup.remove_repeats(docs).collect()
    assert len(rows) == len(want) + 1
    assert {r.doc_id: tuple(r)[1:] for r in rows} == want


def test_documents_without_or_with_shared_ids_are_told_apart(spark):
    long = " ".join(WORDS[:40])
    rows = [(None, long), (1, long + " a"), (1, "other text"), (None, None), (5, "short")]
    kept = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_words, r.n_removed) for r in kept if r.n_words > 30) in ([(40, 0), (41, 40)], [(40, 40), (41, 0)])
    near = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert near.count() == 5 and near.where("kept").count() == 4


def test_near_copies_form_components(docs):
    lower = {i: (t or "").encode().lower().split() for i, t in corpus()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in lower.items()}
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            if group[a] != least or group[b] != least:
                group[a] = group[b] = least
                changed = True
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if group[i] == i)


def test_signatures_keep_pairs_at_the_limit():
    n, equal = near_dedup.ROWS * near_dedup.BANDS, near_dedup.PERCENT / 100
    equal += (1 - equal) / 256  # one byte of each minimum is compared
    estimates = near_dedup.alike(np.arange(n) < np.arange(n + 1)[:, None], np.ones(n, bool))
    lost = sum(math.comb(n, k) * equal**k * (1 - equal) ** (n - k) for k in np.flatnonzero(estimates < near_dedup.SURELY_LESS).tolist())
    assert lost < 1e-5


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in near_dedup.components(links.checkpoint()).collect()} == {0}


def test_each_document_meets_the_next(spark, docs):
    rows = near = fingerprints.with_next(docs, lambda a, b: (a, b), "own string, next string", parts=7).collect()
    order = sorted([*corpus(), corpus()[3]], key=lambda r: -r[0])
    texts = [t or "" for _, t in order]
    want = sorted(zip([i for i, _ in order], texts, [*texts[1:], texts[0]]))
    assert sorted(map(tuple, rows)) == want and near
    single = spark.createDataFrame([(None, "a")], "doc_id long, text string")
    assert [tuple(r) for r in fingerprints.with_next(single, lambda a, b: (a, b), "own string, next string").collect()] == [(None, "a", "a")]
    assert fingerprints.with_next(single.limit(0), lambda a, b: (a, b), "own string, next string").count() == 0


def test_fingerprints_follow_edits():
    prints = fingerprints.Fingerprinter()
    r = random.Random(1)
    text = r.choices(WORDS, k=600)
    own, edited, moved = prints(" ".join(text)), text.copy(), text[300:] + text[:300]
    edited[100] = "changed"
    likeness = [fingerprints.likeness(own, prints(" ".join(t))) for t in (text, edited, moved, r.choices(WORDS, k=600))]
    assert likeness[0] == 1 and likeness[0] >= likeness[1] > likeness[2] > likeness[3]
    assert fingerprints.likeness(prints(""), prints("")) == 1 and fingerprints.likeness(prints(""), own) == 0
    assert fingerprints.edited_text("abcde", "xyz") == "abcxy" and fingerprints.edited_text("abcdef", "x") == "abcx"


def test_half_edited_texts_never_look_unrelated():
    prints, r = fingerprints.Fingerprinter(), random.Random(6)
    for _ in range(400):
        text, other = (" ".join(r.choices(WORDS, k=r.randrange(50, 400))) for _ in range(2))
        edited = fingerprints.edited_text(text, other)
        assert fingerprints.likeness(prints(text), prints(edited)) > fingerprints.likeness(prints(text), prints(other))
