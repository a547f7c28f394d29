"""Words of whole texts as numpy arrays, one Arrow batch at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Words are represented by 64-bit hashes that
are the same in every process, so they can be shuffled and joined. Long
batches are hashed in ranges of about 128 KB, so the working memory does
not depend on the length of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
RANGE_BYTES = 1 << 17

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
_IS_WORD = (_BYTE_VALUES != 0).astype(np.int8)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(4096)


@dataclass
class Words:
    """The words of a batch: word i of text t is at ``offsets[t] + i``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts) or bounds[0] == bounds[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _split_range(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in a range; a word also ends at each of ``bounds``."""
    word = np.ones(len(data) + 2, dtype=np.int8)
    word[0] = word[-1] = 0
    np.take(_IS_WORD, data, out=word[1:-1])
    edges = np.diff(word)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    inside = bounds[(bounds > 0) & (bounds < len(data))]
    inside = np.unique(inside[(word[inside] == 1) & (word[inside + 1] == 1)])
    if len(inside):
        starts, ends = np.sort(np.concatenate((starts, inside))), np.sort(np.concatenate((ends, inside)))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts, ends
    lengths = np.diff(starts, append=len(data)).astype(np.int32)
    place = np.arange(starts[0], len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    powers = _POWERS if lengths.max() <= len(_POWERS) else _powers(int(lengths.max()))
    weighed = _BYTE_VALUES[data[starts[0] :]] * powers[place]
    return mix(np.add.reduceat(weighed, starts - starts[0])), starts, ends


def _word_end(data: np.ndarray, place: int) -> int:
    """The end of the word at ``place``, searched in ranges."""
    while place < len(data):
        spaces = np.flatnonzero(_IS_WORD[data[place : place + RANGE_BYTES]] == 0)
        if len(spaces):
            return place + int(spaces[0])
        place += RANGE_BYTES
    return len(data)


def split_words(texts: pa.Array) -> Words:
    """Every word of every text of an Arrow string array."""
    data, bounds = text_bytes(texts)
    parts, first = [], 0
    while first < len(data):
        last = _word_end(data, min(len(data), first + RANGE_BYTES))
        inner = bounds[np.searchsorted(bounds, first) : np.searchsorted(bounds, last)]
        hashes, starts, ends = _split_range(data[first:last], inner - first)
        parts.append((hashes, starts + first, ends + first))
        first = last
    if not parts:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), bounds * 0, none, none)
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values (none where fewer are left)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    rolled = hashes[:n].copy()
    for i in range(1, width):
        rolled *= _STEP
        rolled += hashes[i : i + n]
    return mix(rolled)


def shared_words(n_words: np.ndarray) -> np.ndarray:
    """The text each word belongs to."""
    return np.repeat(np.arange(len(n_words)), n_words)


def slices(texts: pa.Array, most_bytes: int = 1 << 22):
    """The array in parts of about ``most_bytes`` of text, so that work on their words stays small; (first, part)."""
    bounds = np.concatenate(([0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1)
        yield first, texts[first:last]
        first = last
