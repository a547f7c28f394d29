"""The counts against a plain count, and the trees against held-out labels."""

import re

import numpy as np
import pyarrow as pa
from faresight.llm.boosted_trees import fit_boosted_trees
from faresight.llm.quality_rules import fit_quality_trees, judge_quality, text_counts
from faresight.sources.tables import read_source

# Made-up texts with unusual white space, repetition and symbols.
TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "a b c d e f g h " * 3,
    "same line\nsame line\n\n \nother\x0bline\nsame line",
    "Ünï cödé #tag $5 <b>|</b> & 100%* x",
    " ".join(f"w{i}" for i in range(5000)) + " " + " ".join(f"w{i}" for i in range(100, 120)),
    "x" * 20000 + " y",
]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)} if len(words) < 1000 else None
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": 40 if inside is None else len(inside),
    }


def test_counts_equal_a_plain_count():
    found = text_counts(pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        assert {k: int(found[k][i]) for k in plain_counts(text)} == plain_counts(text), repr(text)[:60]


def test_scores_respect_monotonic_constraints():
    draw = np.random.default_rng(5)
    x = draw.uniform(size=(3000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + draw.normal(0, 0.2, 3000) > 0.6).astype(int)
    trees = fit_boosted_trees(x, y, (1, 0))
    grid = np.stack([np.linspace(-1, 2, 500), np.full(500, 0.4)], axis=1)
    assert (np.diff(trees.log_odds(grid)) >= -1e-12).all()
    assert ((trees.probability(x) > 0.5) == y).mean() > 0.85


def test_held_out_documents_are_judged_as_labelled(spark, sf_small, sf_tiny):
    documents, labels = (read_source(spark, sf_small, name) for name in ("documents", "labels"))
    trees = fit_quality_trees(documents, labels.where("doc_id % 3 != 0"))
    held = judge_quality(documents, trees).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    good = held[held.quality == 1]
    assert (held.kept == (held.quality == 1)).mean() > 0.9
    assert good[~good.base_failed].kept.mean() > 0.97


def test_odd_rows_and_clashing_columns(spark):
    rows = [(None, "a", 1.5), (1, None, None), (1, None, None), (2, "word " * 30, 0.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, Kept double")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = judge_quality(documents, fit_quality_trees(documents, labels)).collect()
    assert len(found) == 4 and not any(r.kept for r in found)
    assert judge_quality(documents.limit(0), fit_quality_trees(documents, labels)).count() == 0
