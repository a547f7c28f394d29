"""Jobs over the trips table's commit log and its storage listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.plans import table_log
from faresight.sources.tables import storage_objects, table_files


def live_table_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_log.live_files(table_files(spark, source_dir))


def table_snapshot_at(spark: SparkSession, source_dir: str, as_of: str = "2018-03-15 00:00:00") -> DataFrame:
    return table_log.snapshot_at(table_files(spark, source_dir), as_of)


def storage_usage_by_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_log.storage_usage_by_partition(table_files(spark, source_dir))


def compaction_plan(spark: SparkSession, source_dir: str,
                    target_bytes: int = table_log.DEFAULT_TARGET_BYTES) -> DataFrame:
    return table_log.compaction_plan(table_files(spark, source_dir), target_bytes)


def missing_live_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_log.missing_live_files(table_files(spark, source_dir), storage_objects(spark, source_dir))


def vacuum_candidates(spark: SparkSession, source_dir: str, now: str = "2018-05-25 00:00:00",
                      retention_hours: int = table_log.DEFAULT_RETENTION_HOURS) -> DataFrame:
    return table_log.vacuum_candidates(table_files(spark, source_dir), storage_objects(spark, source_dir),
                                       now, retention_hours)


def recover_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_log.partitions_in_storage(storage_objects(spark, source_dir))
