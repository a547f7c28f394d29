"""Targets against sharing out by hand, spans against the texts, and limits per document."""

import re
from collections import defaultdict

import pytest
from faresight.llm.source_mix import mix_sources, mixed_texts, source_targets
from faresight.sources.tables import read_source
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shared_out(sizes, weights=(5, 2, 1), most=3):
    """Share by weight again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        rest, total = sum(sizes.values()) - sum(fixed.values()), sum(weight[s] for s in free)
        above = [s for s in free if rest * weight[s] / total > most * sizes[s] + 1e-9]
        if not above:
            return fixed | {s: rest * weight[s] / total for s in free}
        fixed |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, None: 5, "": 700, "é": 3, "Z": 0}, {"a": 7}, {"a": 0, "b": 0}, {f"s{i}": i**3 for i in range(40)}])
def test_targets_are_shared_out_by_weight(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    assert {r.source: r.target for r in source_targets(frame, (5, 2, 1), 3).collect()} == pytest.approx(shared_out(sizes))


def test_every_source_gives_its_target(spark, data_root):
    for folder in ("sf0.01", "odd"):
        documents = read_source(spark, f"{data_root}/{folder}", "documents")
        rows = mix_sources(documents).collect()
        assert len(rows) == documents.count()
        sizes, taken, target = defaultdict(int), defaultdict(int), {}
        for r in rows:
            assert r["size"] == len(WORD.findall(r.text or "")) and r.taken <= 3 * r["size"]
            sizes[r.source] += r["size"]
            taken[r.source] += r.taken
            target[r.source] = r.target
        assert target == pytest.approx(shared_out(sizes))
        assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)


def test_texts_of_the_mix_are_the_spans_of_the_documents(spark, sf_tiny):
    documents = read_source(spark, sf_tiny, "documents")
    mixed = mix_sources(documents, block_words=100)
    expected = defaultdict(int)
    for r in mixed.collect():
        assert r.taken == sum(s.length for s in r.spans)
        for s in r.spans:
            expected[r.doc_id, tuple(WORD.findall(r.text)[s.first : s.first + s.length])] += 1
    found = defaultdict(int)
    whole = {r.doc_id: r.text for r in documents.collect()}
    for r in mixed_texts(mixed, documents.columns).collect():
        assert r.text in whole[r.doc_id] and r.n_chars == len(r.text)
        found[r.doc_id, tuple(WORD.findall(r.text))] += 1
    assert found == expected


def test_odd_rows(spark):
    rows = [(1, None, None, 1), (2, "a b c", None, 1), (2, "a b c", None, 1), (None, "d e f g h i", "s", 1), (3, "", "t", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, Taken int")
    found = mix_sources(documents, block_words=2).collect()
    assert len(found) == 5 and sum(r.taken for r in found) == 12
    assert mix_sources(documents.limit(0)).count() == 0
