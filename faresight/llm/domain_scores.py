"""Language-model scores: how much more a text resembles a target corpus than the whole corpus.

Two bigram models with the same vocabulary and smoothing are counted, one on
the target documents and one on all documents. A document's score is the mean,
over its words, of the target model's loss minus the background model's; the
lower, the more the text is like the target.

The models hold every word and every pair of words above a small fixed count,
so they grow with the corpus. They are a Spark table of entries, each with what
one occurrence adds to the log-probability of a text under either model. The
most frequent entries, at most MOST_SENT, are sent to all tasks; they settle
most words of a text. What a text has beyond them is joined with the other
entries, none of which is frequent, so no key of that join is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.frames import column, columns_except, cut_lineage, free_name
from faresight.llm.words import Words, mix, slices, split_words

#: Words and pairs that occur less often, and once less in the target documents, share one entry or none.
LEAST_COUNT = 3
PAIR_WEIGHT = 0.6
MOST_SENT = 1 << 20
#: Bits, as a power of two, of the filter that spares words and pairs without any entry the join with rare ones.
FILTER_BITS = 26
#: What stands before the first word of a text, and before a word that is counted by itself.
START, ALONE = 1, 0
RESULT = ("n_words", "target_loss", "background_loss", "score")


def _word_items(words: Words) -> np.ndarray:
    """The upper half of each word's hash; the few words that have it in common are one word here."""
    return np.maximum(words.hashes >> np.uint64(32), np.uint64(START + 1)).view(np.int64)


def _pair_items(words: Words, items: np.ndarray) -> np.ndarray:
    """Each word with the one before it, or with START, in the upper half."""
    before = np.concatenate(([START], items[:-1]))[: len(items)]
    before[words.offsets[:-1][words.counts() > 0]] = START
    return before << 32 | items


BEFORE, WORD = "shiftrightunsigned(item, 32)", "item & 4294967295"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words, of pairs, and (as item 0) of words in all, in (text, target)."""
    for batch in batches:
        for first, part in slices(batch.column(0)):
            words = split_words(part)
            target = np.repeat(batch.column(1)[first : first + len(part)].to_numpy(zero_copy_only=False), words.counts()).astype(bool)
            own = _word_items(words)
            yield pa.record_batch({"item": [0], "n": [len(own)], "n_target": [int(target.sum())]})
            for items in (own, _pair_items(words, own)):
                found, place = np.unique(items, return_inverse=True)
                n, n_target = (np.bincount(p, minlength=len(found)).astype(np.int64) for p in (place, place[target]))
                yield pa.record_batch({"item": found, "n": n, "n_target": n_target})


@dataclass
class DomainModel:
    """Entries (item, background, target), frequent ones as arrays and the ``rare`` ones as a table if there are any.

    ``other`` is the log-probability of a word without an entry under both models.
    """

    items: np.ndarray
    logs: np.ndarray
    other: np.ndarray
    rare: DataFrame | None


def fit_domain_model(texts: DataFrame, least_count: int = LEAST_COUNT, most_sent: int = MOST_SENT) -> DomainModel:
    """Count both models over (text, target), with ``target`` true for the documents to resemble."""
    counted = texts.mapInArrow(_count, "item long, n long, n_target long").groupBy("item")
    counted = counted.agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))
    counted = cut_lineage(counted.where(f"n >= {least_count} or n_target >= {max(least_count - 1, 1)} or item = 0"))
    words = counted.where(f"{BEFORE} = {ALONE} and item != 0")
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "n_target")]
    totals, known = counted.where("item = 0").agg(*sums).first(), words.agg(*sums, F.count("*")).first()
    entries = known[2] + 1
    other = np.array([np.log((1 - PAIR_WEIGHT) * (t - k + 1) / (t + entries)) for t, k in zip(totals, known[:2], strict=True)])

    singles, doubles = [], []
    for name, n, total, without in zip(("background", "target"), ("n", "n_target"), totals, other, strict=True):
        single = f"{1 - PAIR_WEIGHT}D * (w.{n} + 1) / {total + entries}"
        follows = f"greatest(coalesce(b.{n}, {total}), 1)"
        singles.append(f"ln({single}) - ({float(without)!r}D) as {name}")
        doubles.append(f"ln({PAIR_WEIGHT}D * p.{n} / {follows} + {single}) - ln({single}) as {name}")
    pairs = counted.where(f"{BEFORE} != {ALONE}").selectExpr("*", f"{BEFORE} as before", f"{WORD} as word").alias("p")
    pairs = pairs.join(words.alias("w"), F.expr("p.word = w.item")).join(words.alias("b"), F.expr("p.before = b.item"), "left")
    model = cut_lineage(words.alias("w").selectExpr("item", "n", *singles).union(pairs.selectExpr("p.item", "p.n", *doubles)))

    # At most one row for each power of two.
    level = F.expr("cast(log2(n) as int)")
    sent, lowest = 0, 64
    for row in model.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        sent += row["count"]
        if sent > most_sent:
            break
        lowest = row["level"]
    # As Arrow columns: a Python object for each of up to MOST_SENT rows would take hundreds of megabytes.
    frequent = model.where(level >= lowest).drop("n").orderBy("item").toArrow()
    rare = model.where(level < lowest).drop("n") if sent > most_sent else None
    logs = np.stack([frequent[name].to_numpy().astype(np.float32) for name in ("background", "target")])
    return DomainModel(frequent["item"].to_numpy(), logs, other, rare)


def _found(items: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted numbers among the ascending ``items``, and whether they are there."""
    if not len(items):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(items, wanted), len(items) - 1)
    return at, items[at] == wanted


def _both(words: Words) -> tuple[np.ndarray, np.ndarray]:
    own = _word_items(words)
    return own, _pair_items(words, own)


def _filter_places(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each number's word in the filter, and its bit there."""
    places = (mix(items.view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).view(np.int64)
    return places >> 6, places & 63


def _item_filter(items: DataFrame) -> np.ndarray:
    """A bit for each number in the one column of ``items``; numbers may share bits."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, bit = _filter_places(batch.column(0).to_numpy())
            yield pa.record_batch({"word": word, "bits": np.left_shift(np.int64(1), bit)})

    rows = items.mapInArrow(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, dtype=np.int64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def _rare_logs(documents: DataFrame, rare: DataFrame, shared) -> DataFrame:
    """(node, background, target): what rare entries add to each text, named by its hash."""
    marked = documents.sparkSession.sparkContext.broadcast(_item_filter(rare.select("item")))

    def beyond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column(1)):
                words = split_words(part)
                nodes = np.repeat(batch.column(0)[first : first + len(part)].to_numpy(), words.counts())
                for wanted in _both(words):
                    word, bit = _filter_places(wanted)
                    left = ((marked.value[word] >> bit) & 1 == 1) & ~_found(shared.value[0], wanted)[1]
                    yield pa.record_batch({"node": nodes[left], "item": wanted[left]})

    texts = documents.select(F.xxhash64(column(documents, "text")).alias("node"), column(documents, "text").alias("text"))
    sums = texts.mapInArrow(beyond, "node long, item long").join(rare, "item").groupBy("node").agg(F.sum("background").alias("background"), F.sum("target").alias("target"))
    # Equal texts have been added up.
    copies = texts.groupBy("node").agg(F.count("*").alias("copies"))
    return sums.join(copies, "node").selectExpr("node", "background / copies as background", "target / copies as target")


def score_domain(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Every document with ``n_words``, ``target_loss``, ``background_loss`` and their difference, ``score``.

    Losses are in nats per word; a text without words has null losses. Columns
    with the names of result columns are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.items, model.logs))

    @F.arrow_udf("n long, background double, target double")
    def frequent_logs(texts: pa.Array) -> pa.Array:
        counts, sums = [np.zeros(0, dtype=np.int64)], [np.zeros((2, 0))]
        items, logs = shared.value
        for _, part in slices(texts):
            words = split_words(part)
            total = np.zeros((2, len(words.hashes) + 1))
            for wanted in _both(words):
                at, known = _found(items, wanted)
                total[:, 1:][:, known] += logs[:, at[known]]
            counts.append(words.counts())
            sums.append(np.diff(np.cumsum(total, axis=1)[:, words.offsets], axis=1))
        columns = [pa.array(np.concatenate(counts)), *map(pa.array, np.concatenate(sums, axis=1))]
        return pa.StructArray.from_arrays(columns, names=["n", "background", "target"])

    held, node, beyond = (free_name(documents, x) for x in ("_logs", "_node", "_rare"))
    text = column(documents, "text")
    rows = documents.select(*columns_except(documents, RESULT), frequent_logs(text).alias(held), F.xxhash64(text).alias(node))
    result = columns_except(rows, [held, node])
    added = {"background": F.lit(0.0), "target": F.lit(0.0)}
    if model.rare is not None:
        rare = _rare_logs(documents, model.rare, shared).select(F.col("node").alias(node), F.struct("background", "target").alias(beyond))
        rows = rows.join(rare, node, "left")
        result = columns_except(rows, [held, node, beyond])
        added = {name: F.coalesce(F.col(f"{beyond}.{name}"), F.lit(0.0)) for name in added}
    n = F.col(f"{held}.n")
    background, target = (
        F.when(n > 0, -(F.col(f"{held}.{name}") + added[name]) / n - float(without)) for name, without in zip(added, model.other, strict=True)
    )
    return rows.select(*result, n.alias("n_words"), target.alias("target_loss"), background.alias("background_loss"), (target - background).alias("score"))
