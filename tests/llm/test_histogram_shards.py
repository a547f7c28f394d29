"""Shards hold every document once, in gapless slots, with nearly equal bytes."""

from collections import defaultdict

from faresight.llm.histogram_shards import shard_documents
from faresight.sources.tables import read_source
from pyspark.sql import functions as F


def check(rows, n_shards):
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) <= set(range(n_shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return [sizes[i] for i in range(n_shards)]


def test_documents_are_shared_out_evenly(spark, data_root):
    for folder in ("sf0.01", "odd"):
        documents = read_source(spark, f"{data_root}/{folder}", "documents").select("doc_id", "text")
        rows = shard_documents(documents).collect()
        assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((r.doc_id, r.text or "") for r in documents.collect())
        sizes, longest = check(rows, 16), max(r.size for r in rows)
        assert max(sizes) - min(sizes) <= 2 * longest


def test_small_groups_stay_whole_and_a_large_one_is_split(spark):
    documents = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.expr("case when id % 3 = 0 then 'the same text' else concat('text no. ', id div 6) end").alias("text")
    )
    rows = shard_documents(documents, n_shards=7).collect()
    sizes = check(rows, 7)
    assert max(sizes) < 1.02 * min(sizes)
    shards = defaultdict(set)
    for r in rows:
        shards[r.text].add(r.shard)
    assert len(shards.pop("the same text")) > 1
    assert all(len(s) == 1 for s in shards.values())


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, None, 1), (None, "a", 2), (1, "a", 3), (1, "a", 4)], "doc_id long, text string, Slot int")
    check(shard_documents(rows).collect(), 16)
    assert shard_documents(rows.limit(0)).count() == 0
