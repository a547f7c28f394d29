"""The corpus pipeline: from raw documents to packed training batches.

Each stage takes (spark, docs, source_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from faresight.llm.exact_duplicates import mark_exact_duplicates
from faresight.llm.near_duplicates import near_duplicate_classes
from faresight.llm.quality_rules import fit_quality_trees, judge_quality
from faresight.llm.queries import pack_documents
from faresight.llm.source_mix import mix_sources, mixed_texts
from faresight.sources.locations import warehouse_path
from faresight.sources.tables import read_source


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    trees = fit_quality_trees(docs, read_source(spark, source_dir, "labels"))
    return judge_quality(docs, trees).where("kept").select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return mark_exact_duplicates(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicate_classes(docs).where("kept").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The texts of the mix: parts of documents, each as often as its source's weight asks."""
    return mixed_texts(mix_sources(docs), docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every token in padded training batches."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack_batches),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to the documents, each on what the one before it wrote."""
    docs = read_source(spark, source_dir, "documents")
    folder = warehouse_path(spark, "corpus", uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
