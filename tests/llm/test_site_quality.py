"""Held-out accuracy, and how far rates of sites are drawn to the whole."""

from faresight.llm.site_quality import _rates, judge_by_site, train_on_labels
from faresight.sources.tables import read_source
from pyspark.sql import functions as F


def test_held_out_documents_are_judged_as_labelled(spark, data_root):
    documents, labels = (read_source(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels"))
    seen, held = labels.where("doc_id % 4 != 0"), labels.where("doc_id % 4 = 0")
    models = [train_on_labels(documents, seen, label) for label in ("quality", "toxic")]
    found = judge_by_site(documents, *models).join(held, "doc_id").toPandas()
    # Of the documents labelled toxic, about two in five have no word that sets them apart: 4.7 % of all.
    assert ((found.toxic_probability > 0.5) == (found.toxic == 1)).mean() > 0.955
    assert ((found.quality_probability > 0.5) == (found.quality == 1)).mean() > 0.93
    assert found[(found.quality == 1) & (found.toxic == 0)].kept.mean() > 0.97


def test_sparse_sites_are_drawn_to_the_whole(spark):
    rows = spark.range(20_000).select(F.expr("case when id < 3 then 'small' else concat('s', id % 4) end").alias("site"), F.expr("double(id < 3 or id % 4 = 1)").alias("chance"))
    found = {r.site: r.rate for r in _rates(rows, ("site",), "chance").collect()}
    assert found["s1"] > 0.99 and found["s2"] < 0.01 and 0.3 < found["small"] < 1


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, "", "s", "en"), (1, "", "s", "en"), (2, "a " * 50, None, "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    model = train_on_labels(documents, spark.createDataFrame([], "doc_id long, quality int"), "quality")
    assert judge_by_site(documents, model, model).count() == 4
    assert judge_by_site(documents.limit(0), model, model).count() == 0
