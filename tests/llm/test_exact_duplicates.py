"""Groups against a plain grouping of the normalised texts."""

import hashlib
from collections import defaultdict

from faresight.llm.exact_duplicates import mark_exact_duplicates
from faresight.sources.tables import read_source


def normal(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[normal(text)].append(key)
    return {
        (key, max((k for k in keys if k is not None), default=None), len(keys), hashlib.sha256(text.encode()).hexdigest())
        for text, keys in groups.items()
        for key in keys
    }


def check(found, rows):
    assert len(found) == len(rows)
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found} == expected(rows)
    stays = defaultdict(list)
    for r in found:
        if r.kept:
            stays[r.text_sha256].append(r.doc_id == r.keep_id)
    assert all(v == [True] for v in stays.values()) and len(stays) == len({r.text_sha256 for r in found})


def test_all_documents_against_a_plain_grouping(spark, data_root):
    for folder in ("sf0.01", "odd"):
        documents = read_source(spark, f"{data_root}/{folder}", "documents").select("doc_id", "text")
        check(mark_exact_duplicates(documents).collect(), [tuple(r) for r in documents.collect()])


def test_odd_rows_and_clashing_columns(spark):
    # Made-up rows: letters outside A-Z keep their case, one row is repeated, one has no key.
    rows = [(1, "Ab É"), (2, "aB É"), (3, "ab é"), (4, None), (5, ""), (6, "x"), (6, "x"), (None, "x"), (None, "lone")]
    documents = spark.createDataFrame([(*r, True, i) for i, r in enumerate(rows)], "doc_id long, text string, Kept boolean, word int")
    found = mark_exact_duplicates(documents).collect()
    assert sorted(r.word for r in found) == list(range(len(rows)))
    check([r for r in found if r.text != "lone"], [r for r in rows if r[1] != "lone"])
    assert [r.kept for r in found if r.text == "lone"] == [True]
    assert mark_exact_duplicates(documents.limit(0)).count() == 0
