"""License scans: Aho-Corasick finds notice phrases and identifier tags; tags are evaluated as expressions.

Texts are compared as words of letters and digits in lower case, so line
breaks, punctuation and capitals do not matter.  What follows an
``SPDX-License-Identifier:`` tag is parsed as a licence expression with the
operators ``with``, ``and`` and ``or``, in this order of precedence.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Notice phrases, as words, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices that this scan knows.
MORE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "all rights reserved": "all-rights-reserved",
}
#: How far each licence family restricts reuse, from 0 (free) to 1 (no reuse).
RESTRICTION = {
    "cc0": 0.0, "unlicense": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.1, "zlib": 0.1, "cc-by": 0.2,
    "mpl": 0.4, "lgpl": 0.5, "epl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8, "cc-by-nd": 0.9, "cc-by-nc": 0.9,
    "all-rights-reserved": 1.0,
}
UNKNOWN = 0.5
#: A linking exception lowers the restriction of the licence it belongs to by this factor.
EXCEPTION = 0.5
TAG = " spdx license identifier "
RAW_TAG = re.compile(r"(?ai:spdx-license-identifier:)[\x20\t]*([^\r\n]*)")
PARTS = re.compile(r"[()]|[A-Za-z0-9.+-]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

RESULT = (
    "struct<n_words:long,n_base:long,first_word:long,last_word:long,"
    "base_labels:array<string>,labels:array<string>,score:double>"
)


def restriction(label: str) -> float:
    """Restriction of the longest known licence family that the label starts with."""
    known = [k for k in RESTRICTION if label == k or label.startswith(k + "-")]
    return RESTRICTION[max(known, key=len)] if known else UNKNOWN


def evaluate(expression: str) -> tuple[set[str], float]:
    """(labels, restriction) of a licence expression, by operator precedence with two stacks.

    ``a or b`` may be used under the freer one, ``a and b`` binds to the
    stricter one, ``a with b`` is a licence with an exception.  Reading stops
    where the text no longer continues an expression.
    """
    labels: set[str] = set()
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        kind, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": min(left, right), "and": max(left, right), "with": left * EXCEPTION}[kind])

    operand_next = True
    for part in PARTS.findall(expression):
        word = part.lower()
        if operand_next and word == "(":
            waiting.append(word)
        elif operand_next and word not in PRECEDENCE and word != ")":
            if not (waiting and waiting[-1] == "with"):
                labels.add(word)
            values.append(restriction(word))
            operand_next = False
        elif not operand_next and word in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                apply()
            waiting.append(word)
            operand_next = True
        elif not operand_next and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    while operand_next and waiting:  # open brackets, and the operator that then has no right side
        operand_next = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return labels, values[0] if values else 0.0


def word_table() -> bytes:
    """Byte translation: capitals to small letters, other ASCII than letters and digits to spaces."""
    return bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def license_scan(text: Column | str, phrases: dict[str, str] = PHRASES, more: dict[str, str] = MORE_PHRASES) -> Column:
    """Licences named in a whole text, as one struct.

    ``n_base`` counts all places of the base phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start (NULL without any);
    ``labels`` adds other notices and tagged expressions; ``score`` is the
    restriction of the strictest licence found, 0 without any.  NULL and empty
    texts have no words.
    """
    table = word_table()
    found_by = ahocorasick.Automaton()
    for phrase, label in {**more, **phrases}.items():
        found_by.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in phrases))
    found_by.add_word(TAG, (len(TAG), None, False))
    found_by.make_automaton()

    def scan(value: str | None) -> dict:
        words = (value or "").encode().translate(table).split()
        plain = " " + b" ".join(words).decode() + " "
        starts, base, labels, tagged = [], set(), {}, False
        at = seen = 0
        hits = [(end + 1 - length, label or "", is_base) for end, (length, label, is_base) in found_by.iter(plain)]
        for start, label, is_base in sorted(hits):
            if not label:
                tagged = True
                continue
            labels[label] = restriction(label)
            if is_base:
                seen += plain.count(" ", at, start)
                at = start
                starts.append(seen)
                base.add(label)
        if tagged:
            for m in RAW_TAG.finditer(value):
                names, strict = evaluate(m.group(1))
                labels.update(dict.fromkeys(names, strict))
        return {
            "n_words": len(words), "n_base": len(starts),
            "first_word": starts[0] if starts else None, "last_word": starts[-1] if starts else None,
            "base_labels": sorted(base), "labels": sorted(labels), "score": max(labels.values(), default=0.0),
        }

    @F.arrow_udf(RESULT)
    def scanned(texts: pa.Array) -> pa.Array:
        names = pa.list_(pa.string())
        kinds = [(k, pa.int64()) for k in ("n_words", "n_base", "first_word", "last_word")]
        return pa.array([scan(t.as_py()) for t in texts], pa.struct([*kinds, ("base_labels", names), ("labels", names), ("score", pa.float64())]))

    return scanned(text)
