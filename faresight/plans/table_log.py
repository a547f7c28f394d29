"""Snapshots, storage checks and maintenance plans from a table's commit log.

``table_files`` is the commit log of the partitioned trips table: one row
per file added or removed, with the commit version and time. A file is
live when it has an 'add' row and no 'remove' row. Every question here is
answered with one aggregation keyed by file path (partial aggregation
first, so a file with many log rows costs one row per task), followed by
small per-partition aggregates.

``storage_objects`` lists what actually sits under the table root. Log
paths are relative to that root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_ROOT = "file:/data/warehouse/trips/"
DEFAULT_RETENTION_HOURS = 168
DEFAULT_TARGET_BYTES = 1 << 30


def _file_state(log: DataFrame) -> DataFrame:
    """Per file_path: its add row (NULL if never added) and its first remove time."""
    add = F.when(F.col("action") == "add", F.struct(
        "version", "year", "month", "size_bytes", "record_count", "committed_at"))
    return log.groupBy("file_path").agg(
        F.max(add).alias("added"),
        F.min(F.when(F.col("action") == "remove", F.col("committed_at"))).alias("removed_at"),
    )


def live_files(log: DataFrame) -> DataFrame:
    """Live data files with partition, size, record count and the version that added them."""
    state = _file_state(log)
    return state.where(F.col("added").isNotNull() & F.col("removed_at").isNull()).select(
        "file_path", F.col("added.year").alias("year"), F.col("added.month").alias("month"),
        F.col("added.size_bytes").alias("size_bytes"), F.col("added.record_count").alias("record_count"),
        F.col("added.version").alias("added_version"),
    )


def snapshot_at(log: DataFrame, as_of: str = "2018-03-15 00:00:00") -> DataFrame:
    """Files of the table as of a moment: only commits at or before it apply."""
    applied = log.where(F.col("committed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return live_files(applied).select("file_path", "year", "month", "size_bytes")


def _sum_or_null(c: str) -> Column:
    """Sum that is NULL when any input is NULL."""
    return F.when(F.count(F.when(F.col(c).isNull(), 1)) == 0, F.sum(c))


def storage_usage_by_partition(log: DataFrame) -> DataFrame:
    return live_files(log).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"), _sum_or_null("record_count").alias("records"))


def compaction_plan(log: DataFrame, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Partitions with at least two small live files, and what rewriting them touches."""
    small = live_files(log).where(F.col("size_bytes") < target_bytes)
    return (
        small.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"), _sum_or_null("record_count").alias("records"))
        .where(F.col("files") >= 2)
    )


def _object_path(rel: Column, root: str) -> Column:
    return F.concat(F.lit(root), rel)


def missing_live_files(log: DataFrame, objects: DataFrame, root: str = TABLE_ROOT) -> DataFrame:
    """Live files absent from the storage listing; a clean-up must not run while any exist."""
    live = live_files(log).select("file_path", _object_path(F.col("file_path"), root).alias("object_path"))
    return live.join(objects.select("object_path"), "object_path", "left_anti").select("file_path", "object_path")


def _relative(object_path: Column, root: str) -> Column:
    return F.when(object_path.startswith(root), F.substring(object_path, len(root) + 1, 1 << 30))


def _hidden(rel: Column) -> Column:
    """Any path segment starting with '_' or '.' (commit log, temporary output, markers)."""
    return F.exists(F.split(rel, "/"), lambda s: s.startswith("_") | s.startswith("."))


def vacuum_candidates(log: DataFrame, objects: DataFrame, now: str = "2018-05-25 00:00:00",
                      retention_hours: int = DEFAULT_RETENTION_HOURS, root: str = TABLE_ROOT) -> DataFrame:
    """Objects under the root that a clean-up with this retention would delete, with the reason.

    'removed': the log removed the file at or before the cutoff.
    'untracked': the log never mentions it and it was modified at or before the cutoff.
    Live files and hidden paths are never candidates.
    """
    cutoff = F.lit(now).cast("timestamp_ntz") - F.make_interval(hours=F.lit(retention_hours))
    state = _file_state(log).select(
        "file_path", F.col("added").isNotNull().alias("_added"), "removed_at")
    objs = objects.select("object_path", "size_bytes", "modified_at",
                          _relative(F.col("object_path"), root).alias("file_path"))
    objs = objs.where(F.col("file_path").isNotNull() & ~_hidden(F.col("file_path")))
    joined = objs.join(state, "file_path", "left")
    tracked = F.col("_added").isNotNull()
    live = F.coalesce(F.col("_added"), F.lit(False)) & F.col("removed_at").isNull()
    reason = (
        F.when(live, None)
        .when(tracked & F.col("removed_at").isNotNull() & (F.col("removed_at") <= cutoff), "removed")
        .when(~tracked & (F.col("modified_at") <= cutoff), "untracked")
    )
    return joined.select("object_path", "size_bytes", reason.alias("reason")).where(F.col("reason").isNotNull())


_DATA_FILE = r"^year=([+-]?[0-9]+)/month=([+-]?[0-9]+)/[^/_.][^/]*\.parquet$"


def partitions_in_storage(objects: DataFrame, root: str = TABLE_ROOT) -> DataFrame:
    """Partition folders holding data files, as a partition repair would register them."""
    rel = _relative(F.col("object_path"), root)
    files = objects.select(rel.alias("rel"), "size_bytes").where(F.col("rel").rlike(_DATA_FILE))
    return (
        files.select(F.regexp_extract("rel", _DATA_FILE, 1).try_cast("int").alias("year"),
                     F.regexp_extract("rel", _DATA_FILE, 2).try_cast("int").alias("month"), "size_bytes")
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
    )
