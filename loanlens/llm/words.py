"""Hashes of the words of whole texts, computed with NumPy inside Spark tasks.

Texts are worked on as UTF-8 bytes in slices of bounded size, so the extra
memory stays near one 64-bit hash per word however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

U64 = np.uint64
SLICE = 1 << 18
BASE = U64(0x9E3779B97F4A7C15)
STEP = U64(0xD6E8FEB86659FD93)

WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def separators(keep_only_alphanumeric: bool = False) -> np.ndarray:
    """For each byte, whether it separates words: whitespace, or all ASCII but letters and digits."""
    table = np.zeros(256, bool)
    table[list(WHITESPACE)] = True
    if keep_only_alphanumeric:
        table[:128] = [not chr(b).isalnum() for b in range(128)]
    return table


def byte_codes(lower: bool) -> np.ndarray:
    """One random 64-bit number per byte value; with ``lower`` capital A-Z share those of a-z."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | U64(1)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each input bit moves all output bits."""
    h = (h ^ (h >> U64(32))) * STEP
    h = (h ^ (h >> U64(29))) * BASE
    return h ^ (h >> U64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = U64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(n, BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class WordHasher:
    """Turns a column of texts into one array of word hashes with the number of words of each text."""

    def __init__(self, lower: bool = False, alphanumeric: bool = False):
        self.space = separators(alphanumeric)
        self.codes = byte_codes(lower)
        self.up, self.down = _powers(2 * SLICE)

    def _slice(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and start offsets of the words of a slice that ends with a separator."""
        if len(data) > len(self.up):
            self.up, self.down = _powers(len(data))
        space = self.space[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate(([0], edges))
        starts, ends = edges[::2], edges[1::2]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.down[starts]), starts

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(hash of every word in order, end of each text's words in that array); NULL has no words."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        nothing, line_end = (pa.scalar(x, pa.large_binary()) for x in (b"", b"\n"))
        texts = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_binary()), nothing, line_end)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at, hashes, starts = int(offsets[0]), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        while at < offsets[-1]:
            end = self._cut(data, at, int(offsets[-1]))
            h, s = self._slice(data[at:end])
            hashes.append(h)
            starts.append(s + at)
            at = end
        ends = np.searchsorted(np.concatenate(starts), offsets[1:])
        return np.concatenate(hashes), ends

    def _cut(self, data: np.ndarray, at: int, last: int) -> int:
        """End of the slice that starts at ``at``: just behind a separator."""
        size = SLICE
        while at + size < last:
            found = np.flatnonzero(self.space[data[at + size // 2 : at + size]])
            if len(found):
                return at + size // 2 + int(found[-1]) + 1
            size *= 2
        return last


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each n consecutive words, by their first word; built by doubling window lengths."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)

    def factor(width: int) -> np.uint64:
        return U64(pow(int(BASE), width, 1 << 64))

    done, length, doubled, width = np.zeros(len(hashes) + 1, np.uint64), 0, hashes, 1
    while width <= n:
        if n & width:
            size = len(hashes) - length - width + 1
            done = done[:size] * factor(width) + doubled[length : length + size]
            length += width
        if 2 * width <= n:
            doubled = doubled[:-width] * factor(width) + doubled[width:]
        width *= 2
    return mix(done)


def texts_in_pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The batches again, cut between rows so that each holds about ``most_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end
    # Workers stay for later tasks and would keep what the largest batch took.
    pa.default_memory_pool().release_unused()


@contextmanager
def rows_per_batch(spark: SparkSession, most: int) -> Iterator[None]:
    """While this holds, plans that run hand at most so many rows at once to Python; whole texts make rows large."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(most, int(before)) if int(before) > 0 else most))
    try:
        yield
    finally:
        spark.conf.set(key, before)
