"""Counts gathered from the whole corpus must reach the caller as arrays, not as a Python object for each."""

import tracemalloc

import numpy as np
import pytest
from faresight.llm.domain_scores import fit_domain_model
from faresight.llm.ngram_join import ngram_counts
from faresight.llm.shingles import document_shares


def frequent_entries(texts):
    return fit_domain_model(texts.selectExpr("text", "true as target"), least_count=1).items


@pytest.mark.parametrize("gather", [frequent_entries, ngram_counts, document_shares])
def test_a_count_takes_few_bytes(spark, gather):
    # Made-up texts of random numbers, in which nearly every run of words is new.
    draw = np.random.default_rng(1).integers(0, 5000, (40, 5000))
    texts = spark.createDataFrame([(" ".join(map(str, row)),) for row in draw], "text string").repartition(2)
    tracemalloc.start()
    try:
        before = tracemalloc.get_traced_memory()[0]
        found = gather(texts)
        peak = tracemalloc.get_traced_memory()[1] - before
    finally:
        tracemalloc.stop()
    counts = np.count_nonzero(found)
    assert counts > 60_000
    assert peak < 3 * found.nbytes + 40 * counts
