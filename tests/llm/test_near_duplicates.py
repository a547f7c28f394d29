"""Classes against a comparison of every pair, and sampling against exact similarities."""

import random
from collections import defaultdict

import numpy as np
from faresight.llm.near_duplicates import near_duplicate_classes
from faresight.llm.shingles import WeightedSampler, weighted_jaccard
from faresight.sources.tables import read_source


def shingle_set(text):
    words = (text or "").encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def similar_pairs(texts, least):
    """Pairs with at least this plain Jaccard similarity, through the shingles they share."""
    sets, by_shingle, common = {k: shingle_set(t) for k, t in texts.items()}, defaultdict(list), defaultdict(int)
    for k, s in sets.items():
        for shingle in s:
            by_shingle[shingle].append(k)
    for keys in by_shingle.values():
        for i, a in enumerate(keys):
            for b in keys[:i]:
                common[a, b] += 1
    return {(a, b) for (a, b), n in common.items() if n >= least * (len(sets[a]) + len(sets[b]) - n)}


def test_equal_samples_are_as_likely_as_the_similarity():
    draw = np.random.default_rng(3)
    hashes = np.sort(draw.integers(0, 1 << 63, 300, dtype=np.uint64))
    a, b = (hashes[:250], draw.uniform(1, 3, 250)), (hashes[50:], draw.uniform(1, 3, 250))
    sampler = WeightedSampler(4000, 1)
    equal = (sampler.signature(*a) == sampler.signature(*b)).mean()
    assert abs(equal - weighted_jaccard(a, b)) < 0.03


def test_classes_join_similar_documents_and_no_others(spark, sf_small):
    documents = read_source(spark, sf_small, "documents").select("doc_id", "text")
    rows = near_duplicate_classes(documents).collect()
    texts = {r.doc_id: r.text for r in rows}
    assert len(rows) == documents.count()
    classes = {r.doc_id: r.class_id for r in rows}
    lost = [p for p in similar_pairs(texts, 0.82) if classes[p[0]] != classes[p[1]]]
    assert not lost
    near, sizes = similar_pairs(texts, 0.75), defaultdict(list)
    for k, c in classes.items():
        sizes[c].append(k)
    partners = {k for p in near for k in p}
    assert all(len(keys) == 1 or set(keys) <= partners for keys in sizes.values() if texts[keys[0]])
    assert all(r.class_size == len(sizes[r.class_id]) and r.kept == (r.doc_id == r.class_id) for r in rows)


def test_many_near_copies_of_one_text_are_one_class(spark):
    # Made-up words; each copy has a few words exchanged.
    draw = random.Random(9)
    base = [f"w{draw.randrange(5000)}" for _ in range(300)]
    rows = []
    for i in range(600):
        words = list(base)
        for _ in range(draw.randrange(6)):
            words[draw.randrange(300)] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join(f"y{draw.randrange(10**6)}" for _ in range(80))) for i in range(100)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found if r.doc_id < 1000} == {0}
    assert all(r.class_id == r.doc_id for r in found if r.doc_id >= 1000)


def test_two_groups_are_joined_by_their_only_bridge(spark):
    # Made-up words. In each family, texts lie on a line from one version to another, many near both ends and one pair between.
    draw, rows = random.Random(5), []
    for family in range(60):
        old, new = ([f"{side}{family}_{i}" for i in range(200)] for side in "on")
        for changed in (*[0] * 15, 4, 18, *[22] * 15):
            words = new[:changed] + old[changed:]
            if changed in (0, 22):
                words[draw.randrange(60, 200)] = f"x{len(rows)}"
            rows.append((len(rows), " ".join(words)))
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes, texts = {r.doc_id: r.class_id for r in found}, dict(rows)
    assert not [p for p in similar_pairs(texts, 0.82) if classes[p[0]] != classes[p[1]]]
    assert len(set(classes.values())) == 60


def test_odd_rows(spark):
    rows = [(None, "a b", 1), (1, None, 1), (2, "", 1), (3, "a b", 1), (4, "a  b", 1), (5, "b a", 1), (5, "b a", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, Class_Size int")
    found = {(r.doc_id, r.class_id, r.class_size) for r in near_duplicate_classes(documents).collect()}
    assert found == {(None, 3, 3), (3, 3, 3), (4, 3, 3), (1, 1, 2), (2, 1, 2), (5, 5, 2)}
    assert near_duplicate_classes(documents.limit(0)).count() == 0
