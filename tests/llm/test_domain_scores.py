"""Losses against counting by hand, and the order of documents of two domains."""

import numpy as np
import pytest
from faresight.llm.domain_scores import PAIR_WEIGHT, fit_domain_model, score_domain


@pytest.mark.parametrize("most_sent", [1000, 3, 0])
def test_losses_equal_a_count_by_hand(spark, most_sent):
    rows = [(1, "a b a b", True), (2, "a c", False), (3, "", False), (4, None, True), (4, None, True)]
    # However many entries are sent to all tasks, the others are joined.
    frame = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    found = {r.doc_id: r for r in score_domain(frame, fit_domain_model(frame.select("text", "target"), least_count=1, most_sent=most_sent)).collect()}

    def loss(pairs, counts, starts, text):
        single = {w: (counts.get(w, 0) + 1) / (sum(counts.values()) + 4) for w in "abc"}
        words, total = text.split(), 0
        for before, word in zip([None, *words], words):
            follows = starts if before is None else counts[before]
            total -= np.log(PAIR_WEIGHT * pairs.get((before, word), 0) / max(follows, 1) + (1 - PAIR_WEIGHT) * single[word])
        return total / len(words)

    everything = loss({(None, "a"): 2, ("a", "b"): 2, ("b", "a"): 1, ("a", "c"): 1}, {"a": 3, "b": 2, "c": 1}, 6, "a b a b")
    target = loss({(None, "a"): 1, ("a", "b"): 2, ("b", "a"): 1}, {"a": 2, "b": 2}, 4, "a b a b")
    assert np.isclose(found[1].background_loss, everything, atol=1e-5) and np.isclose(found[1].target_loss, target, atol=1e-5)
    assert found[3].score is None and found[4].n_words == 0
    assert score_domain(frame.limit(0), fit_domain_model(frame.limit(0).select("text", "target"))).count() == 0


def test_documents_like_the_target_score_lower(spark):
    # Made-up texts of two domains that share their words but not their order.
    draw = np.random.default_rng(1)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{x} the{i % 2} of" for x in draw.integers(0, 30, 60)), i % 2 == 0) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    model = fit_domain_model(frame.selectExpr("text", "target and doc_id < 100 as target"))
    found = score_domain(frame.where("doc_id >= 100"), model).collect()
    assert max(r.score for r in found if r.target) < min(r.score for r in found if not r.target)


def test_a_rare_word_typical_of_the_target_counts(spark):
    # Made-up texts: the word "quasar" is far below a millionth of all words of a large corpus, and so is "gravel".
    common = " ".join(f"w{i % 50}" for i in range(20_000))
    rows = [(i, f"{common} gravel", False) for i in range(60)] + [(100 + i, "w1 quasar w2", True) for i in range(3)]
    rows += [(200, "w7 quasar w9", False), (201, "w7 gravel w9", False), (202, "w7 quasar w9", False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, target boolean").repartition(4)
    for most_sent in (1 << 20, 60):
        model = fit_domain_model(frame.select("text", "target"), most_sent=most_sent)
        found = {r.doc_id: r.score for r in score_domain(frame.where("doc_id >= 200"), model).collect()}
        assert found[200] < found[201] - 1 and np.isclose(found[200], found[202])
