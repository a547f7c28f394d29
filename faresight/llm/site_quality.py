"""Quality judged from a document's text and from the sites it comes from.

A classifier gives each document's evidence, as log-odds relative to the share
of such documents among those it was trained on. Grouped sums of its
probabilities give a rate for the whole corpus, for each site and for each path
of a site. A rate with little behind it is drawn towards that of the level
above; how strongly follows from how much the groups really differ (empirical
Bayes). A document's posterior adds its evidence to the log-odds of its path.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.frames import column, cut_lineage
from faresight.llm.quality_rules import labelled_sample, text_counts, tree_features
from faresight.llm.words import slices, split_words, text_bytes

CELL_BITS = 20
CHOSEN_WORDS = 300


def _plain_bytes() -> np.ndarray:
    """Each byte as the classifier reads it: letters in lower case, ASCII punctuation as a space."""
    plain = [chr(b).lower() if chr(b).isalnum() else " " for b in range(128)]
    return np.array([*map(ord, plain), *range(128, 256)], dtype=np.uint8)


_PLAIN = _plain_bytes()


def _distinct_cells(texts: pa.Array) -> list[np.ndarray]:
    """The cells of each text's distinct words, without regard to case and punctuation."""
    data, bounds = text_bytes(texts)
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_PLAIN[data])]
    words = split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))
    cells = (words.hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    return [np.unique(cells[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on the presence of chosen words and on counted facts of the text."""

    cells: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, cells: list[np.ndarray], facts: np.ndarray) -> np.ndarray:
        present = np.zeros((len(cells), len(self.cells)))
        for row, own in zip(present, cells, strict=True):
            row[np.isin(self.cells, own, assume_unique=True)] = 1
        return np.concatenate((np.ones((len(cells), 1)), np.clip((facts - self.middle) / self.spread, -8, 8), present), axis=1)

    def evidence(self, cells: list[np.ndarray], facts: np.ndarray) -> np.ndarray:
        """Log-odds of the label beyond its share in training."""
        return np.clip(self.features(cells, facts) @ self.weights, -15, 15) - self.prior


def fit_text_classifier(cells: list[np.ndarray], facts: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> TextClassifier:
    """Choose the words that tell most about the label, then fit by Newton's method."""
    n, yes = len(labels), labels.sum()
    share = (yes + 1) / (n + 2)
    with_yes = np.bincount(np.concatenate([c for c, y in zip(cells, labels, strict=True) if y] or [np.zeros(0, int)]), minlength=1 << CELL_BITS)
    with_any = np.bincount(np.concatenate(cells or [np.zeros(0, int)]), minlength=1 << CELL_BITS)
    surprise = (with_yes - share * with_any) ** 2 / (share * (1 - share) * np.maximum(with_any, 1)) * (with_any >= 3)
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:CHOSEN_WORDS])
    middle, spread = (facts.mean(axis=0), facts.std(axis=0) + 1e-6) if n else (np.zeros(facts.shape[1]), np.ones(facts.shape[1]))
    prior = float(np.log(share / (1 - share)))
    model = TextClassifier(chosen, middle, spread, np.zeros(1 + facts.shape[1] + len(chosen)), prior)
    x, weights = model.features(cells, facts), model.weights.copy()
    weights[0] = prior
    if 0 < yes < n:
        penalty = np.full(len(weights), ridge)
        penalty[0] = 0
        for _ in range(12):
            chance = 1 / (1 + np.exp(-np.clip(x @ weights, -15, 15)))
            slope = x.T @ (labels - chance) - penalty * weights
            curve = (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + np.diag(penalty + 1e-9)
            weights = weights + np.linalg.solve(curve, slope)
    return TextClassifier(chosen, middle, spread, weights, prior)


def train_on_labels(documents: DataFrame, labels: DataFrame, label: str, max_labelled: int = 10_000) -> TextClassifier:
    """A classifier for a 0/1 label, fitted to at most ``max_labelled`` labelled documents."""
    sample = F.broadcast(labelled_sample(labels, label, max_labelled))
    found = documents.select("doc_id", "text").join(sample, "doc_id").select("text", "label")

    @F.arrow_udf("cells array<long>, facts array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        facts = tree_features(text_counts(texts))
        columns = [pa.array(_distinct_cells(texts), type=pa.list_(pa.int64())), pa.array(list(facts), type=pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(columns, names=["cells", "facts"])

    rows = found.select(describe("text").alias("x"), "label").select("x.*", "label").limit(max_labelled).toPandas()
    width = tree_features(text_counts(pa.array([], type=pa.string()))).shape[1]
    facts = np.array(rows["facts"].tolist(), dtype=float).reshape(len(rows), width)
    return fit_text_classifier(list(rows["cells"]), facts, rows["label"].to_numpy(dtype=float))


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _rates(scored: DataFrame, levels: tuple[str, ...], chance: str) -> DataFrame:
    """The shrunk rate of each group of the lowest level, from grouped sums of ``chance``."""
    groups = cut_lineage(scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum(chance).alias("yes")))
    total = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("yes"), F.lit(0.0)).alias("yes")).first()
    overall = (total["yes"] + 0.5) / (total["n"] + 1)
    rates, above = None, []
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        own = groups.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("yes").alias("yes"))
        if rates is None:
            own = own.withColumn("upper", F.lit(overall))
        else:
            parent = rates.select(*(F.col(k).alias(f"of_{k}") for k in above), F.col("rate").alias("upper"))
            own = own.join(parent, reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in above))).drop(*(f"of_{k}" for k in above))
        # Variance between groups beyond what chance alone gives them.
        noise = F.col("upper") * (1 - F.col("upper"))
        moments = own.agg(F.sum(F.expr("n * pow(yes / n - upper, 2)")), F.sum(noise), F.sum("n"), F.avg(noise)).first()
        between = max(((moments[0] or 0) - (moments[1] or 0)) / max(moments[2] or 1, 1), 1e-6)
        strength = max((moments[3] or 0) / between - 1, 1.0)
        rates = cut_lineage(own.withColumn("rate", (F.col("yes") + strength * F.col("upper")) / (F.col("n") + strength)).select(*keys, "rate"))
        above = keys
    return rates


def judge_by_site(
    documents: DataFrame, good: TextClassifier, toxic: TextClassifier, levels: tuple[str, ...] = ("source", "lang"), key: str = "doc_id"
) -> DataFrame:
    """(key, levels, quality_probability, toxic_probability, kept) for every document.

    ``levels`` names the site's column, then finer ones. A document is kept if
    it is rather good than not and rather not toxic. Null is a site or path of
    its own; a null text is judged as an empty one; repeated rows alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast((good, toxic))

    @F.arrow_udf("good double, toxic double")
    def evidence(texts: pa.Array) -> pa.Array:
        found = [np.zeros((2, 0))]
        for _, part in slices(texts):
            cells, facts = _distinct_cells(part), tree_features(text_counts(part))
            found.append(np.stack([m.evidence(cells, facts) for m in shared.value]))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=["good", "toxic"])

    columns = [column(documents, key).alias("key"), *(column(documents, c).alias(f"level{i}") for i, c in enumerate(levels))]
    scored = documents.select(*columns, evidence(column(documents, "text")).alias("e")).select("*", "e.*").drop("e")
    priors = {"good": good.prior, "toxic": toxic.prior}
    scored = cut_lineage(scored.select("*", *((1 / (1 + F.exp(-F.col(c) - p))).alias(f"{c}_chance") for c, p in priors.items())))
    groups = tuple(f"level{i}" for i in range(len(levels)))
    for name in priors:
        rates = _rates(scored, groups, f"{name}_chance").select(*(F.col(g).alias(f"of_{g}") for g in groups), "rate")
        same = reduce(Column.__and__, (F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in groups))
        posterior = 1 / (1 + F.exp(-F.col(name) - _log_odds(F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("rate"))))))
        scored = scored.join(rates, same).withColumn(f"{name}_posterior", posterior).drop("rate", *(f"of_{g}" for g in groups))
    return scored.select(
        F.col("key").alias(key),
        *(F.col(f"level{i}").alias(c) for i, c in enumerate(levels)),
        F.col("good_posterior").alias("quality_probability"),
        F.col("toxic_posterior").alias("toxic_probability"),
        F.expr("good_posterior >= 0.5 and toxic_posterior < 0.5").alias("kept"),
    )
