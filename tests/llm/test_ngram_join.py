"""Links by n-grams against a comparison of every pair of documents."""

import random
import re
import string

from faresight.llm.ngram_join import link_by_ngrams
from faresight.sources.tables import read_source

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ngram_set(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))) if words else frozenset()


def compared(rows, percent=90):
    """(id, n_shingles, component_id) by comparing all pairs of sets; ids are distinct."""
    sets, parent = {k: ngram_set(t) for k, t in rows}, {k: k for k, _ in rows}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    keys = sorted((k for k in sets if sets[k]), key=lambda k: len(sets[k]))
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if percent * len(sets[b]) > 100 * len(sets[a]):
                break
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {(k, len(sets[k]), root(k)) for k in sets}


def found(frame):
    return {tuple(r) for r in link_by_ngrams(frame).collect()}


def test_links_equal_a_comparison_of_every_pair(spark, sf_small):
    documents = read_source(spark, sf_small, "documents").select("doc_id", "text")
    assert found(documents) == compared([tuple(r) for r in documents.collect()])


def test_families_of_near_copies_and_chains_between_them(spark):
    # Made-up words: many copies with few words changed, and versions that turn step by step from one text into another.
    draw, texts = random.Random(8), []
    for family in range(6):
        old, new = ([f"{side}{family}_{i}" for i in range(120)] for side in "on")
        for _ in range(60):
            words = list(old)
            for _ in range(draw.randrange(5)):
                words[draw.randrange(120)] = f"x{draw.randrange(40)}"
            texts.append(" ".join(words))
        texts += [" ".join(new[:i] + old[i:]).title() for i in range(0, 121, draw.choice([3, 5, 6, 7]))]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)) == compared(rows)


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, " \n", 0), (3, "A b", 0), (4, "a\tB", 0), (5, "b a", 0), (6, "x" * 100_000, 0), (None, "a b", 0), (None, None, 0)]
    rows += [(7, "one two three four", 0), (7, "one two three four", 0), (7, "another text", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, node int")
    result = [tuple(r) for r in link_by_ngrams(documents).collect()]
    assert len(result) == len(rows)
    assert set(result) == {(1, 0, 1), (2, 0, 2), (3, 1, 3), (4, 1, 3), (5, 1, 5), (6, 1, 6), (None, 1, 3), (None, 0, None), (7, 2, 7), (7, 1, 7)}
    assert link_by_ngrams(documents.limit(0)).count() == 0
