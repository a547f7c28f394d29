"""Least padding against all possible boundaries, and batches that hold every token once."""

from collections import defaultdict
from itertools import combinations

import numpy as np
from faresight.llm.length_buckets import best_boundaries, pack
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F


def padding(lengths, counts, ends):
    return sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 9), min_size=1, max_size=8), st.integers(1, 4))
def test_boundaries_give_the_least_padding(histogram, n_buckets):
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths])
    found = best_boundaries(lengths, counts, n_buckets)
    size = min(n_buckets, len(lengths))
    least = min(padding(lengths, counts, (*c, lengths[-1])) for c in combinations(lengths[:-1], size - 1))
    assert len(found) <= size and padding(lengths, counts, found) == least


def test_every_token_has_one_place(spark):
    documents = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("case when id % 3 = 0 then 7 else id * id % 5000 end").alias("n"), F.lit("x").alias("Batch")
    )
    rows = pack(documents, F.col("n"), max_length=600, batch_tokens=2000, n_buckets=5).collect()
    spans, batches = defaultdict(list), defaultdict(list)
    for r in rows:
        spans[r.doc_id, r.n].append((r.first_token, r.length))
        if r.length:
            assert r.length <= r.bucket_length
            batches[r.bucket_length, r.batch].append(r.place)
    for (_, n), parts in spans.items():
        parts.sort()
        assert [a for a, _ in parts] == list(range(0, max(n, 1), 600)) and sum(b for _, b in parts) == n
    assert len(spans) == 3000 and len({length for length, _ in batches}) == 5
    for (length, batch), places in batches.items():
        assert sorted(places) == list(range(len(places))) and len(places) * length <= 2000
        assert len(places) == 2000 // length or (length, batch + 1) not in batches


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, None), (1, 0), (1, 0), (2, 5), (2, 5)], "doc_id long, n long")
    found = pack(rows, F.col("n")).collect()
    assert sorted((r.length, r.place) for r in found if r.length) == [(5, 0), (5, 1)]
    assert [r.batch for r in found if not r.length] == [None] * 3
    assert pack(rows.limit(0), F.col("n")).count() == 0
