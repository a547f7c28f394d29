"""The text-preparation jobs: each takes (spark, source_dir) and returns its whole result."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.centroid_clusters import cluster_vectors, complete, whole_components, with_inertia
from faresight.llm.domain_scores import fit_domain_model, score_domain
from faresight.llm.exact_duplicates import mark_exact_duplicates
from faresight.llm.histogram_shards import shard_documents
from faresight.llm.length_buckets import pack
from faresight.llm.near_duplicates import near_duplicate_classes
from faresight.llm.ngram_join import link_by_ngrams
from faresight.llm.quality_rules import fit_quality_trees, judge_quality
from faresight.llm.site_quality import judge_by_site, train_on_labels
from faresight.llm.source_mix import mix_sources
from faresight.llm.token_counts import count_tokens, token_count
from faresight.sources.tables import read_source

TOKENIZER = "byte_bpe_50k.json"


def _tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the bytes and tokens of every document and mark those over 1,024 tokens."""
    documents = read_source(spark, source_dir, "documents")
    return count_tokens(documents.select("doc_id", "text"), _tokenizer_path()).drop("text")


def packed_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place the tokens of every document in padded training batches."""
    return pack_documents(read_source(spark, source_dir, "documents").select("doc_id", "text"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Batches for texts counted in tokens; the texts themselves stay behind."""
    counted = documents.withColumn("text", token_count(documents.sparkSession, documents["text"], _tokenizer_path()))
    return pack(counted.withColumnRenamed("text", "n_tokens"), F.col("n_tokens"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document by counted facts, fixed limits and trees trained on the labelled ones."""
    documents = read_source(spark, source_dir, "documents")
    trees = fit_quality_trees(documents, read_source(spark, source_dir, "labels"))
    return judge_quality(documents.select("doc_id", "text"), trees).drop("text")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents with equal texts and mark the one of each group that stays."""
    documents = read_source(spark, source_dir, "documents")
    return mark_exact_duplicates(documents.select("doc_id", "text")).drop("text")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of nearly equal bytes."""
    sharded = shard_documents(read_source(spark, source_dir, "documents").select("doc_id", "text"), n_shards=16)
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix the words of all documents so that their sources weigh 5, 2 and 1 in turn."""
    mixed = mix_sources(read_source(spark, source_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "spans")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose texts are at least 80 % similar and mark the one of each group that stays."""
    documents = read_source(spark, source_dir, "documents")
    return near_duplicate_classes(documents.select("doc_id", "text")).drop("text")


def site_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document's quality and toxicity by its text, its source and its language there."""
    documents, labels = (read_source(spark, source_dir, name) for name in ("documents", "labels"))
    return judge_by_site(documents, *(train_on_labels(documents, labels, label) for label in ("quality", "toxic")))


def domain_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score how much more every document resembles those labelled good than the corpus as a whole."""
    documents = read_source(spark, source_dir, "documents").select("doc_id", "text")
    good = read_source(spark, source_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    # The labels grow with the corpus, so they are not broadcast; hashing them spares sorting the texts.
    flagged = documents.join(good.withColumn("target", F.lit(True)).hint("shuffle_hash"), "doc_id", "left")
    model = fit_domain_model(flagged.select("text", F.coalesce("target", F.lit(False)).alias("target")))
    return score_domain(documents, model).drop("text")


def vector_clusters(spark: SparkSession, source_dir: str, k: int = 8, rounds: int = 10, scale: int = 1024) -> DataFrame:
    """Cluster all complete embeddings of 64 components around centroids that start at pseudorandom ones."""
    embeddings = read_source(spark, source_dir, "embeddings").where(complete(F.col("embedding"), 64))
    vectors = embeddings.select("vec_id", whole_components(F.col("embedding"), scale).alias("vector"))
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn, "vector").limit(k).select("vector").collect()
    clustered, centroids = cluster_vectors(vectors, np.array([r.vector for r in first], dtype=np.int64).reshape(len(first), 64), rounds)
    return with_inertia(clustered, centroids)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link documents that have at least 90 % of their three-word shingles in common."""
    return link_by_ngrams(read_source(spark, source_dir, "documents"))
