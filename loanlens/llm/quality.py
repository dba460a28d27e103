"""Quality classifier: a small byte-level convolutional network in NumPy.

Learned filters slide over the bytes of a whole text.  Their responses are
max-pooled over overlapping chunks; the largest and the mean response over all
chunks are combined into one probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.words import texts_in_pieces

WIDTH, FILTERS = 4, 12
#: Score from which a document counts as good.
ACCEPTED = 0.3
#: Bytes between chunk starts; a chunk covers two of these blocks, so chunks overlap by half.
BLOCK = 128
#: Longest run of text convolved at once, to bound memory.
STRETCH = BLOCK * 2048


class ByteNetwork:
    """Filters as one table of byte weights per position, and a logistic layer over the pooled responses."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.weights = random.normal(0, 0.1, 2 * FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def _blocks(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(largest response, its position) per block and filter; bytes behind the end count as zero bytes."""
        n = -(-len(data) // BLOCK)
        padded = np.zeros(n * BLOCK + WIDTH - 1, np.uint8)
        padded[: len(data)] = data
        response = self.filters[0].take(padded[: n * BLOCK], axis=0)
        for i in range(1, WIDTH):
            response += self.filters[i].take(padded[i : i + n * BLOCK], axis=0)
        response = response.reshape(n, BLOCK, FILTERS)
        return response.max(axis=1), response

    def pooled(self, data: np.ndarray) -> np.ndarray:
        """Responses of overlapping chunks (chunks x filters) of a text."""
        if not len(data):
            return np.zeros((1, FILTERS), np.float32)
        best = np.concatenate([self._blocks(data[at : at + STRETCH])[0] for at in range(0, len(data), STRETCH)])
        return np.maximum(best[:-1], best[1:]) if len(best) > 1 else best

    def score(self, data: np.ndarray) -> float:
        chunks = np.tanh(self.pooled(data))
        pooled = np.concatenate([chunks.max(axis=0), chunks.mean(axis=0)])
        return float(1 / (1 + np.exp(-(pooled @ self.weights + self.bias[0]))))

    def gradients(self, data: np.ndarray, label: int, share: float) -> list[np.ndarray]:
        """Gradients of the log loss of one text for filters, weights and bias; ``share`` weighs the text."""
        best, response = self._blocks(data)
        where = response.argmax(axis=1) + np.arange(len(best))[:, None] * BLOCK
        if len(best) > 1:
            later = best[1:] > best[:-1]
            where, best = np.where(later, where[1:], where[:-1]), np.maximum(best[:-1], best[1:])
        chunks = np.tanh(best)
        pooled = np.concatenate([chunks.max(axis=0), chunks.mean(axis=0)])
        error = share * (1 / (1 + np.exp(-(pooled @ self.weights + self.bias[0]))) - label)
        back = np.repeat(self.weights[None, FILTERS:] / len(chunks), len(chunks), axis=0)
        back[chunks.argmax(axis=0), np.arange(FILTERS)] += self.weights[:FILTERS]
        back *= error * (1 - chunks**2)
        padded = np.zeros(len(response) * BLOCK + WIDTH, np.uint8)
        padded[: len(data)] = data
        filters = np.zeros_like(self.filters)
        for i in range(WIDTH):
            np.add.at(filters[i], (padded[where + i], np.arange(FILTERS)[None, :]), back)
        return [filters, (error * pooled).astype(np.float32), np.array([error], np.float32)]

    def fit(self, texts: list[bytes], labels: list[int], steps: int = 2000, batch: int = 16, rate: float = 0.01, seed: int = 2) -> ByteNetwork:
        """Adam over random batches, both labels weighing the same in all; texts without bytes are left out."""
        rows = [(np.frombuffer(t, np.uint8), y) for t, y in zip(texts, labels) if t]
        share = {y: len(rows) / 2 / sum(z == y for _, z in rows) for y in {z for _, z in rows}}
        random, values = np.random.default_rng(seed), [self.filters, self.weights, self.bias]
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1 if rows else 1):
            found = [self.gradients(*rows[i], share[rows[i][1]]) for i in random.integers(0, len(rows), batch)]
            size = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for value, mean, square, *gradient in zip(values, means, squares, *found):
                g = sum(gradient) / batch
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                value -= size * mean / (np.sqrt(square) + 1e-6)
        return self


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text is divisible by 5; false for NULL."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, most_bytes: int = 20_000) -> ByteNetwork:
    """Fit the network on a bounded sample of labelled documents that are not held out.

    docs: (doc_id, text); labels: (doc_id, quality).  The sample holds up to
    ``most_rows`` labels, those with the smallest hash of their id, and of these
    the texts of up to ``most_bytes`` bytes.
    """
    known = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    sample = known.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") <= most_bytes).join(F.broadcast(sample), "doc_id")
    rows = sorted((r.doc_id, r.text, int(r.quality)) for r in texts.collect())
    return ByteNetwork().fit([t.encode() for _, t, _ in rows], [q for _, _, q in rows])


def quality_score(text: Column | str, network: ByteNetwork) -> Column:
    """Probability between 0 and 1 that a whole text is of good quality; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        pieces = texts_in_pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text")
        return pa.array([network.score(np.frombuffer(t.as_buffer() if t.is_valid else b"", np.uint8)) for p in pieces for t in p.column(0)], pa.float64())

    return score(text)
