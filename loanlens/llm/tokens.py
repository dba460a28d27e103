"""Token counts of whole texts under a stored tokenizer.

Texts are cut where the tokenizer never joins characters: before a single space
or line break that a word follows.  The pieces of an Arrow batch are encoded in
batches of about equal bytes, each distinct piece once, and only their lengths
are kept, so neither a long text nor its tokens are ever held as one encoding.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.words import texts_in_pieces

#: Places where tokenizers that split at white space never join characters.
BOUNDARY = r"(?<=\S)(?=[ \n]\w)"
#: Characters of a text worked on at once, bytes encoded at once, and characters of pieces whose length is remembered.
STRETCH, BATCH, REMEMBERED = 1 << 20, 1 << 20, 1 << 25


class TokenCounter:
    """Counts tokens piece by piece and remembers the pieces it has seen."""

    def __init__(self, definition: str, boundary: str = BOUNDARY):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.boundary = re.compile(boundary)
        self.known: dict[str, int] = {}
        self.size = 0

    def _encode(self, pieces: list[str]) -> None:
        """Learn the lengths of new pieces, in batches balanced by bytes."""
        batch, size = [], 0
        for i, piece in enumerate(pieces, 1):
            batch.append(piece)
            size += len(piece.encode())
            if size >= BATCH or i == len(pieces):
                self.known.update(zip(batch, map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))))
                batch, size = [], 0

    def _stretch(self, text: str) -> int:
        pieces = self.boundary.split(text)
        new = [p for p in dict.fromkeys(pieces) if p not in self.known]
        if new:
            self.size += sum(map(len, new))
            if self.size > REMEMBERED:
                self.known.clear()
                new = list(dict.fromkeys(pieces))
                self.size = sum(map(len, new))
            self._encode(new)
        return sum(map(self.known.__getitem__, pieces))

    def __call__(self, text: str) -> int:
        total = at = 0
        while at < len(text):
            cut = self.boundary.search(text, at + STRETCH)
            end = cut.start() if cut else len(text)
            total += self._stretch(text[at:end])
            at = end
        return total


@lru_cache(maxsize=2)
def counter(definition: str, boundary: str) -> TokenCounter:
    """One counter per Python worker, which later tasks use again."""
    return TokenCounter(definition, boundary)


def token_count(text: Column | str, tokenizer: str, boundary: str = BOUNDARY) -> Column:
    """Number of tokens of a whole text; 0 for NULL and empty texts.

    ``tokenizer`` is the path of a JSON file of the tokenizers library, read
    once and sent to the tasks.  No begin, end or other special token is added;
    the strings of special tokens inside a text count as these tokens, and
    nothing is truncated or padded.  ``boundary`` matches the places where this
    tokenizer never joins characters.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        count_of, counts = counter(definition, boundary), []
        for piece in texts_in_pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            counts += [count_of(t or "") for t in piece.column(0).to_pylist()]
        return pa.array(counts, pa.int64())

    return count(text)
