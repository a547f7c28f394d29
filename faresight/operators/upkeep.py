"""The whole upkeep of a trips table in one run, with a clean-up that deletes the files it replaced.

The run makes the table's folder itself, under a name of its own. It deletes
nothing outside that folder, and in it only files that no partition refers to.
A run that stops between two steps loses no row: files go only after the
catalog has led elsewhere, and finished months are on record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators import maintenance
from faresight.sources import trip_table
from faresight.sources.locations import warehouse_path

TARGET_BYTES = 1 << 30


def _delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs

    for batch in batches:
        for uri in batch.column(0).to_pylist():
            files, path = fs.FileSystem.from_uri(uri)
            # A repeated task finds some files gone.
            if files.get_file_info(path).type == fs.FileType.File:
                files.delete_file(path)
        yield batch


class OwnTable:
    """A trips table, registered as ``name``, in a new folder that this object makes and keeps in order."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.path = warehouse_path(spark, "kept", uuid4().hex, "trips")

    def ingest(self, trips: DataFrame) -> None:
        """Writes the months that are not on record as finished."""
        trip_table.resume_ingest(trips, self.name, self.path, f"{self.path}-progress", batch_months=120)

    def refresh(self, trips: DataFrame) -> None:
        """Replaces the months of the given trips."""
        trip_table.refresh_months(self.spark, self.name, self.path, trips)

    def compact(self) -> None:
        maintenance.compact(self.spark, self.name, self.path, TARGET_BYTES)

    def clean_up(self, now: dt.datetime) -> int:
        """Deletes the unused files whose retention has passed at ``now``; returns how many."""
        unused = maintenance.cleanup_candidates(self.spark, self.name, self.path, now).select("object_path")
        return unused.mapInArrow(_delete, "object_path string").count()

    def files(self) -> DataFrame:
        """(year, month, files) of the data files in use."""
        return maintenance.referenced_files(self.spark, self.name).groupBy("year", "month").agg(F.count("*").alias("files"))


def keep_table(table: OwnTable, trips: DataFrame, landed: DataFrame) -> DataFrame:
    """Takes a table through its upkeep and reports each month's trips, total amount and files around the last compaction."""
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=maintenance.DEFAULT_RETENTION_HOURS + 1)
    table.ingest(trips)
    table.compact()
    table.clean_up(later)
    table.refresh(landed)
    table.ingest(trips)
    # One row for each month, kept as the files are about to change.
    before = table.spark.createDataFrame(table.files().collect(), "year int, month int, files_before long")
    table.compact()
    table.clean_up(later)
    after = table.files().withColumnRenamed("files", "files_after")
    months = table.spark.table(table.name).groupBy("year", "month").agg(F.count("*").alias("trips"), F.sum("TotalAmount").alias("total_amount"))
    return months.join(before, ["year", "month"]).join(after, ["year", "month"])
