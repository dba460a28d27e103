"""Secret scans: key patterns, and two Markov models that tell random strings from ordinary words.

A pair of character Markov models is trained on labelled samples, one model on
random strings and one on ordinary text.  A token counts as a secret when its
log-likelihood under the first exceeds that under the second by a margin, which
short tokens cannot reach.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.words import texts_in_pieces

#: Named patterns with the group whose length counts and the characters it needs.
PATTERNS = {
    "assign": (r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
#: Marks that tokens may hold beside letters and digits.
MARKS = "+/_=-"
#: Natural-log margin by which the random model must win over the whole token: odds of one to nine million, as a corpus has very many short tokens.
MARGIN = 16.0
#: Observations that the overall character frequencies count as in each context.
BACKOFF = 20.0

SPANS = "array<struct<kind:string,start:int,end:int>>"
CLASSES = 64


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Class of each byte: digits, capitals and small letters have their own, token marks share one; 63 is the rest."""
    table = np.full(256, CLASSES - 1, np.uint16)
    letters = [*range(48, 58), *range(65, 91), *range(97, 123)]
    table[letters] = np.arange(len(letters))
    table[[ord(c) for c in MARKS]] = len(letters)
    return table


def transition_counts(samples: DataFrame) -> DataFrame:
    """Counts of neighbouring characters per label over samples (sample string, is_random boolean).

    NULL samples add nothing.  Each task sums its own samples first, so at most
    2 x 64 x 64 rows per task are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _character_classes()
        total = np.zeros((2, CLASSES * CLASSES), np.int64)
        for batch in batches:
            for text, is_random in zip(batch.column(0), batch.column(1)):
                if text.is_valid:
                    code = classes[np.frombuffer(text.as_buffer(), np.uint8)]
                    pairs = code[:-1] * np.uint16(CLASSES) + code[1:]
                    total[int(is_random.as_py())] += np.bincount(pairs, minlength=CLASSES * CLASSES)
        label, pair = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(label == 1), pa.array(pair, pa.int32()), pa.array(total[label, pair])], ["is_random", "pair", "n"]
        )

    return (
        samples.select("sample", F.coalesce("is_random", F.lit(False)).alias("is_random"))
        .mapInArrow(count, "is_random boolean, pair int, n long")
        .groupBy("is_random", "pair")
        .agg(F.sum("n").alias("n"))
    )


def train_ratio(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character given the one before it, random against ordinary (64 x 64)."""
    counts = np.zeros((2, CLASSES, CLASSES))
    for row in transition_counts(samples).collect():  # at most 2 x 64 x 64 rows
        counts[int(row.is_random), row.pair // CLASSES, row.pair % CLASSES] += row.n
    # Token marks and characters outside tokens say nothing about randomness.
    known = counts[:, :-2, :-2]
    # Rare contexts lean on how frequent the next character is in all.
    overall = known.sum(axis=1, keepdims=True) + 1
    overall /= overall.sum(axis=2, keepdims=True)
    chance = (known + BACKOFF * overall) / (known.sum(axis=2, keepdims=True) + BACKOFF)
    ratio = np.zeros((CLASSES, CLASSES))
    ratio[:-2, :-2] = np.log(chance[1]) - np.log(chance[0])
    return ratio


#: Strings that a key pattern marks: after a key name, and keys known by their own form.
NAMED_KEY = r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]{12,})"
KNOWN_KEY = r"AKIA[A-Z0-9]{14,}|[0-9a-f]{16,}"


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples taken from a corpus: strings that a key pattern marks as random, and the texts without them as ordinary."""
    marked = [F.regexp_extract_all(text, F.lit(NAMED_KEY), F.lit(1)), F.regexp_extract_all(text, F.lit(KNOWN_KEY), F.lit(0))]
    found = docs.select(F.explode(F.concat(*marked)).alias("sample"), F.lit(True).alias("is_random"))
    ordinary = F.regexp_replace(text, f"{NAMED_KEY}|{KNOWN_KEY}", " ")
    return found.unionByName(docs.select(ordinary.alias("sample"), F.lit(False).alias("is_random")))


def random_tokens(text: bytes, ratio: np.ndarray, margin: float) -> list[tuple[int, int]]:
    """(start, end) in bytes of the tokens whose characters favour the random model by the margin."""
    classes = _character_classes()[np.frombuffer(b" " + text + b" ", np.uint8)]
    inside = classes < CLASSES - 1
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    total = np.concatenate(([0.0], np.cumsum(ratio[classes[:-1], classes[1:]])))
    starts, ends = edges[::2], edges[1::2]
    likely = total[ends] - total[starts + 1] >= margin
    return list(zip(starts[likely].tolist(), ends[likely].tolist()))


def span_finder(ratio: np.ndarray, margin: float = MARGIN) -> Callable[[str | None], list[tuple[str, int, int]]]:
    """A function that lists the secrets of a text; see ``secret_spans``."""
    patterns = [(kind, re.compile(p), group, least) for kind, (p, group, least) in PATTERNS.items()]
    order = [*PATTERNS, RANDOM]

    def scan(value: str | None) -> list[dict]:
        found = []
        for kind, pattern, group, least in patterns:
            for m in pattern.finditer(value or ""):
                if m.end(group) - m.start(group) >= least:
                    found.append((m.start(), order.index(kind), m.end()))
        covered: list[list[int]] = []
        for start, _, end in sorted(found):
            if covered and start <= covered[-1][1]:
                covered[-1][1] = max(covered[-1][1], end)
            else:
                covered.append([start, end])
        text, at, chars, seen = (value or "").encode(), 0, 0, 0
        for first, last in random_tokens(text, ratio, margin):
            chars += len(text[seen:first].decode())  # tokens are ASCII, what stands between them need not be
            start, end = chars, chars + last - first
            chars, seen = end, last
            while at < len(covered) and covered[at][1] < end:
                at += 1
            if at == len(covered) or covered[at][0] > start:
                found.append((start, len(order) - 1, end))
        return [(order[k], a, b) for a, k, b in sorted(found)]

    return scan


def each_text(texts: pa.Array) -> Iterator[str | None]:
    """The texts one by one, without holding all of them as Python strings."""
    for piece in texts_in_pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 1 << 20):
        yield from piece.column(0).to_pylist()


def secret_spans(text: Column | str, ratio: np.ndarray, margin: float = MARGIN) -> Column:
    """Every secret of a whole text as (kind, start, end): code points, end exclusive, by start, then kind.

    Pattern matches are leftmost and non-overlapping per kind; matches that are
    too short are dropped.  Tokens that these do not cover whole and that look
    random get kind ``random``.  NULL and empty texts have none.
    """
    find = span_finder(ratio, margin)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find(t)] for t in each_text(texts)], kind)

    return spans(text)


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column | str, ratio: np.ndarray, margin: float = MARGIN, mark: str = "[secret]") -> Column:
    """The text with each of its secrets replaced by a mark; overlapping secrets share one mark.

    Texts without secrets stay as they are, NULL stays NULL.
    """
    find = span_finder(ratio, margin)

    def cut(value: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in find(value):
            if start >= at:
                parts += [value[at:start], mark]
            at = max(at, end)
        return "".join([*parts, value[at:]]) if parts else value

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array(map(cut, each_text(texts)), pa.string())

    return clean(text)
