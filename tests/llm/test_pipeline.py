"""The stages in order on a small table: what each keeps, and that packing places every token once."""

import corpus_pipeline
from faresight.sources.tables import read_source


def test_stages_pass_documents_on(spark, sf_tiny, scratch_dir):
    docs = read_source(spark, sf_tiny, "documents")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf_tiny).write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        counts.append(docs.count())
        assert i == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert counts[0] > counts[1] >= counts[2] >= counts[3] > 0.5 * counts[0]
    placed = docs.where("batch is not null")
    assert placed.select("bucket_length", "batch", "place").distinct().count() == placed.count() > 0
