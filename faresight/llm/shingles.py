"""Word shingles of texts with TF-IDF weights, and their weighted Jaccard similarity.

How common a shingle is, is read from a table of fixed size that counts, for
all documents, in how many of them a shingle of each cell occurs. Cells are
shared by many rare shingles, which sets a floor of a fraction of a percent of
the documents; what matters here, text that a notable share of all documents
has, stands out at any corpus size.

A shingle's weight is its count times a damped inverse document frequency
between 1 and 1 + RARE. The damping keeps the copies of a much-copied document
similar: what they share is common because of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.words import Words, mix, slices, split_words, windows

SHINGLE_WORDS = 5
CELL_BITS = 16
RARE = 0.2


def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one shingle."""
    if 0 < len(words) < width:
        return windows(words, len(words)) ^ np.uint64(len(words))
    return windows(words, width)


def each_text(words: Words) -> Iterator[np.ndarray]:
    for begin, end in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        yield words.hashes[begin:end]


def words_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed words of each text; those of a few texts are held at a time."""
    for _, part in slices(texts):
        yield from each_text(split_words(part))


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def document_shares(texts: DataFrame) -> np.ndarray:
    """For each cell, the share of documents with a shingle in it, over the one column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents = np.zeros(1 << CELL_BITS, dtype=np.int64), 0
        for batch in batches:
            for words in words_of(batch.column(0)):
                documents += 1
                found[np.unique(cells(shingles(words)))] += 1
        cell = np.append(np.flatnonzero(found), -1)
        yield pa.record_batch({"cell": cell, "documents": np.append(found[cell[:-1]], documents)})

    counted = texts.mapInArrow(count, "cell long, documents long").groupBy("cell").agg(F.sum("documents").alias("documents"))
    # As Arrow columns: Python objects for each cell would take many times as much memory.
    rows = counted.toArrow()
    cell, documents = rows["cell"].to_numpy(), rows["documents"].to_numpy()
    shares = np.zeros(1 << CELL_BITS)
    shares[cell[cell >= 0]] = documents[cell >= 0]
    return shares / max(int(documents[cell < 0].sum()), 1)


def rarity(shares: np.ndarray) -> np.ndarray:
    """The weight of one occurrence of a shingle, by cell: 1 if every document has it, 1 + RARE for the rarest."""
    present = shares[shares > 0]
    least = np.log(present.min()) if len(present) else -1.0
    depth = np.log(np.where(shares > 0, shares, 1.0 if not len(present) else present.min())) / min(least, -1e-9)
    return (1 + RARE * depth).astype(np.float32)


def weighted_shingles(words: np.ndarray, rarities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in ascending order, and their weights."""
    distinct, counts = np.unique(shingles(words), return_counts=True)
    return distinct, counts * rarities[cells(distinct)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over sum of the larger ones; 0 if either text is empty."""
    if not len(a[0]) or not len(b[0]):
        return 0.0
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = float(np.minimum(a[1][i], b[1][j]).sum())
    return both / (float(a[1].sum()) + float(b[1].sum()) - both)


class WeightedSampler:
    """Improved consistent weighted sampling: equal samples are as likely as the weighted Jaccard similarity.

    For every shingle and sample, three random numbers follow from the
    shingle's hash: two of a gamma distribution and one uniform. They are drawn
    once into tables, and bits of the hash choose the entries.
    """

    ENTRY_BITS = 12
    ROWS = 2048

    def __init__(self, bands: int, rows: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        n = 1 << self.ENTRY_BITS
        self.bands, self.rows = bands, rows
        self.steps = draw.integers(1, 1 << 63, bands * rows, dtype=np.uint64) | np.uint64(1)
        self.scale = draw.gamma(2, 1, n).astype(np.float32)
        self.log_size = np.log(draw.gamma(2, 1, n)).astype(np.float32)
        self.shift = draw.uniform(size=n).astype(np.float32)

    def _smallest(self, hashes: np.ndarray, log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = hashes[:, None] * self.steps
        entry = np.uint64((1 << self.ENTRY_BITS) - 1)
        scale = self.scale[turned >> np.uint64(52)]
        shift = self.shift[(turned >> np.uint64(40)) & entry]
        level = np.floor(log_weights[:, None] / scale + shift)
        rank = self.log_size[(turned >> np.uint64(28)) & entry] - scale * (level - shift) - scale
        first, every = rank.argmin(axis=0), np.arange(len(self.steps))
        sample = mix(hashes[first] + level[first, every].astype(np.int64).astype(np.uint64))
        return rank[first, every], sample

    def samples(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """All samples of a text; nothing for an empty text."""
        if not len(hashes):
            return np.zeros(0, dtype=np.uint64)
        best, samples = self._smallest(hashes[: self.ROWS], np.log(weights[: self.ROWS]))
        for i in range(self.ROWS, len(hashes), self.ROWS):
            rank, sample = self._smallest(hashes[i : i + self.ROWS], np.log(weights[i : i + self.ROWS]))
            samples, best = np.where(rank < best, sample, samples), np.minimum(rank, best)
        return samples

    def banded(self, samples: np.ndarray) -> np.ndarray:
        """One value for each band, made of its samples."""
        if not len(samples):
            return np.zeros(0, dtype=np.int64)
        joined = np.arange(self.bands, dtype=np.uint64)
        for row in samples.reshape(self.bands, self.rows).T:
            joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + row)
        return joined.view(np.int64)

    def signature(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One value for each band of the text's samples; nothing for an empty text."""
        return self.banded(self.samples(hashes, weights))
