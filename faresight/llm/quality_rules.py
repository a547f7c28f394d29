"""Quality rules: counted facts about a text, two fixed limits, and boosted trees over the facts.

Every text is read whole. Two limits reject a document outright: fewer than
20 words, or more than 30 % of its words inside eight-word runs that occur
twice or more in the text. The others are judged by gradient-boosted trees
trained on labelled documents; more symbols, repetition, capitals or
exclamation marks can only lower a document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from faresight.llm.frames import with_fields
from faresight.llm.words import slices, split_words, text_bytes, windows

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
RUN_WORDS = 8
SPACES = " \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclaims", "n_distinct_words")
#: The trees' features and how each may move the score.
FEATURES = {
    "words": 0,
    "word_length": 0,
    "distinct_share": 0,
    "symbols_per_word": -1,
    "dup_lines_per_word": -1,
    "repeat_share": -1,
    "capital_share": -1,
    "exclaims_per_word": -1,
}
RESULT = ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, quality_score double, kept boolean"


def _byte_flags(members: bytes) -> np.ndarray:
    flags = np.zeros(256, dtype=np.uint8)
    flags[list(members)] = 1
    return flags


_SYMBOLS = _byte_flags(b"#*$%&|<>")
_CAPITALS = _byte_flags(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_EXCLAIMS = _byte_flags(b"!")
#: One byte of each character that is not white space: all but UTF-8 continuation bytes.
_WORD_CHARS = 1 - _byte_flags(SPACES.encode() + bytes(range(0x80, 0xC0)))


def _sums(flags: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    sums, full = np.zeros(len(bounds) - 1, dtype=np.int64), np.diff(bounds) > 0
    if full.any():
        sums[full] = np.add.reduceat(flags[data], bounds[:-1][full], dtype=np.int64)
    return sums


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _repeated_words(words: np.ndarray) -> int:
    """Words inside runs of RUN_WORDS words that occur at least twice."""
    runs = windows(words, RUN_WORDS)
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    found = np.flatnonzero(np.isin(runs, again))
    np.add.at(inside, found, 1)
    np.add.at(inside, found + RUN_WORDS, -1)
    return int((inside.cumsum() > 0).sum())


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The facts named in COUNTS for each text of an Arrow string array; a null text has none of anything."""
    parts = [_counts(part) for _, part in slices(texts)] or [_counts(texts)]
    return {name: np.concatenate([p[name] for p in parts]) for name in COUNTS}


def _counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = text_bytes(texts)
    words = split_words(texts)
    each = [words.hashes[a:b] for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
    return {
        "n_words": words.counts(),
        "word_chars": _sums(_WORD_CHARS, data, bounds),
        "n_symbols": _sums(_SYMBOLS, data, bounds),
        "n_dup_lines": np.array([_repeated_lines(x) for x in texts.to_pylist()], dtype=np.int64),
        "n_repeat_words": np.array([_repeated_words(x) for x in each], dtype=np.int64),
        "n_capitals": _sums(_CAPITALS, data, bounds),
        "n_exclaims": _sums(_EXCLAIMS, data, bounds),
        "n_distinct_words": np.array([len(np.unique(x)) for x in each], dtype=np.int64),
    }


def tree_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row per text, one column per entry of FEATURES."""
    words = np.maximum(counts["n_words"], 1)
    return np.stack(
        [
            np.log1p(counts["n_words"]),
            counts["word_chars"] / words,
            counts["n_distinct_words"] / words,
            counts["n_symbols"] / words,
            counts["n_dup_lines"] / words,
            counts["n_repeat_words"] / words,
            counts["n_capitals"] / np.maximum(counts["word_chars"], 1),
            counts["n_exclaims"] / words,
        ],
        axis=1,
    )


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    too_short = counts["n_words"] < MIN_WORDS
    return too_short | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def labelled_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled ids in a pseudorandom order that is the same on every run."""
    known = labels.where(f"doc_id is not null and `{label}` is not null").select("doc_id", F.col(label).alias("label"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)


def fit_quality_trees(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> BoostedTrees:
    """Trees that tell good documents (``quality`` 1) from bad ones.

    Only the fit is bounded: it takes at most ``max_labelled`` labelled
    documents. Labels without a document are ignored.
    """

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = tree_features(text_counts(texts))
        return pa.array(list(rows), type=pa.list_(pa.float64()))

    sample = F.broadcast(labelled_sample(labels, "quality", max_labelled))
    rows = documents.select("doc_id", "text").join(sample, "doc_id").select(features("text").alias("x"), "label")
    found = rows.limit(max_labelled).toPandas()
    x = np.array(found["x"].tolist(), dtype=float).reshape(len(found), len(FEATURES))
    return fit_boosted_trees(x, found["label"].to_numpy(dtype=float), tuple(FEATURES.values()))


def judge_quality(documents: DataFrame, trees: BoostedTrees, least_score: float = 0.5) -> DataFrame:
    """Every document with its counts, ``base_failed``, ``quality_score`` and ``kept``.

    The score is the trees' probability that the document is good. A null or
    empty text has no words and so fails; repeated rows are judged alike. An
    input column with the name of a result column is replaced.
    """

    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        counts = text_counts(texts)
        failed, score = base_failed(counts), trees.probability(tree_features(counts))
        columns = [*counts.values(), failed, score, ~failed & (score >= least_score)]
        names = [*counts, "base_failed", "quality_score", "kept"]
        return pa.StructArray.from_arrays([pa.array(x) for x in columns], names=names)

    return with_fields(documents, judge("text"), [*COUNTS, "base_failed", "quality_score", "kept"])
