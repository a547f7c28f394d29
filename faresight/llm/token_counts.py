"""Exact token counts of whole texts with a byte-level BPE vocabulary.

A text is first split into pre-tokens, which BPE never merges across. Most
pre-tokens of ordinary text are in the vocabulary as a whole. Which of its
strings really encode alone as one token is proved once, by encoding each of
them; these count as one wherever they occur. Only the other pre-tokens go
through the merges, once per distinct string while it stays in the cache.

Texts that hold a special token's string, or characters that not every
version of Unicode classifies alike, are encoded whole by the library.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faresight.llm.frames import column, columns_except

PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Letters from U+0378 on; below, every character has long been assigned.
_RARE = re.compile("[\u0378-\U0010ffff]")
CACHED = 500_000
UNSPLIT = 1 << 60


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that, encoded alone, give exactly their own token."""
    ids = list(range(tokenizer.get_vocab_size(with_added_tokens=False)))
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for i, s, e in zip(ids, strings, encoded, strict=True) if e.ids == [i] and s not in special]


@lru_cache(1)
def _unsettled() -> re.Pattern:
    """Matches a character that this Python's Unicode tables leave unassigned or private."""
    odd = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("Cn", "Co")]
    runs = np.split(np.array(odd), np.flatnonzero(np.diff(odd) > 1) + 1)
    return re.compile("[" + "".join(f"\\U{a[0]:08x}-\\U{a[-1]:08x}" for a in runs) + "]")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Costs(dict):
    """Costs by string; a missing one is computed and kept until there are too many."""

    def __init__(self, cost, known=()):
        super().__init__(known)
        self.cost, self.known = cost, known

    def __missing__(self, string: str) -> int:
        if len(self) >= CACHED + len(self.known):
            self.clear()
            self.update(self.known)
        found = self[string] = self.cost(string)
        return found


class TokenCounter:
    """Counts the tokens of texts, keeping the costs of strings seen before.

    A pre-token never runs on over a space that follows a visible character,
    so a text is split at its spaces, and the pattern has to find the
    pre-tokens of each distinct stretch only once.
    """

    def __init__(self, definition: str, whole: list[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.letters = _byte_letters()
        self.pieces = _Costs(self._merged, dict.fromkeys(whole, 1))
        self.stretches = _Costs(self._stretch)

    def _merged(self, piece: str) -> int:
        return len(self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.letters)))

    def _split(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, PRE_TOKEN.findall(text)))

    def _stretch(self, after_space: str) -> int:
        """The cost of a space and what follows it, or UNSPLIT if the next space does not follow a visible character."""
        return self._split(" " + after_space) if after_space and not after_space[-1].isspace() else UNSPLIT

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special.search(text) or _RARE.search(text) and _unsettled().search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *others = text.split(" ")
        total = sum(map(self.stretches.__getitem__, others))
        return self._split(text) if total >= UNSPLIT or first[-1:].isspace() else total + self._split(first)


_counters: dict[int, TokenCounter] = {}


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of ``text`` by the byte-level BPE tokenizer file at ``tokenizer_path``.

    No begin, end or padding tokens are added and nothing is cut off. A null
    text has none. The vocabulary, a few megabytes, is sent to the executors.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    splits = repr(tokenizer.pre_tokenizer)
    plain = all(x in splits for x in ("ByteLevel", "add_prefix_space=False", "use_regex=True"))
    if not plain or tokenizer.normalizer is not None:
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    shared = spark.sparkContext.broadcast((tokenizer.to_str(), whole_tokens(tokenizer)))
    name = hash(shared.value[0])

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if name not in _counters:
            _counters.clear()
            _counters[name] = TokenCounter(*shared.value)
        return pa.array([_counters[name].count(x) for x in texts.to_pylist()], type=pa.int64())

    return count(text)


def count_tokens(documents: DataFrame, tokenizer_path: str, most: int = 1024) -> DataFrame:
    """Every document with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``most`` tokens).

    A null text counts as empty. Columns with the names of result columns are
    replaced; repeated rows are counted alike.
    """
    text, names = column(documents, "text"), ["n_bytes", "n_tokens", "over_limit"]
    counted = documents.select(
        *columns_except(documents, names),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(documents.sparkSession, text, tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > most)
