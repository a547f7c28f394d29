"""Readers of the operational tables that sit beside the raw trips.

``landed_files`` (fetch attempts), ``landing_lines`` (raw text of landed
files), ``table_files`` (commit log of the trips table), ``storage_objects``
(listing of the table's storage) and ``whatif_requests`` (what-if form
submissions) are stored as Parquet under one source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "landed_files")


def landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "landing_lines")


def table_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "table_files")


def storage_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "storage_objects")


def whatif_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "whatif_requests")
