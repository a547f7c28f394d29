"""Jobs that write: ingest, month refresh, resumable ingest, dataset upkeep, quarantine.

Each job writes real files and returns what it wrote, read back. When the
caller names no location, a job writes into a folder of its own under the
session's warehouse, new for every run, so runs never disturb each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.operators import maintenance
from faresight.operators.harmonize import unified_trips
from faresight.operators.upkeep import OwnTable, keep_table
from faresight.plans import raw_checks, table_log
from faresight.sources import landing, trip_table
from faresight.sources.locations import run_folder
from faresight.sources.raw import LEGACY, TPEP, ZONED, read_raw_table
from faresight.sources.tables import landing_lines, storage_objects, table_files
from faresight.sources.trips import canonical_trips, read_zones


def ingest(spark: SparkSession, source_dir: str, table_path: str, name: str = "trips",
           lookup_root: str | None = None) -> DataFrame:
    """Reads every era with its declared text schema, writes the lookups and the partitioned trips table."""
    raw = [read_raw_table(spark, source_dir, layout) for layout in (LEGACY, TPEP, ZONED)]
    trips = unified_trips(*raw, read_zones(spark, source_dir))
    trip_table.write_lookups(spark, lookup_root or f"{table_path.rstrip('/')}-lookups")
    return trip_table.write_table(trips, name, table_path)


def ingest_csv(spark: SparkSession, landing_root: str, zones_csv: str, table_path: str,
               name: str = "trips") -> DataFrame:
    """Whole ingest from fetched CSV files: every era under ``landing_root``, zones from ``zones_csv``."""
    from faresight.sources.lookups import read_zones_csv
    from faresight.sources.raw import read_era_csv

    zoned = read_era_csv(spark, landing_root, "C").unionByName(read_era_csv(spark, landing_root, "D"))
    trips = unified_trips(read_era_csv(spark, landing_root, "A"), read_era_csv(spark, landing_root, "B"),
                          zoned, read_zones_csv(spark, zones_csv))
    trip_table.write_lookups(spark, f"{table_path.rstrip('/')}-lookups")
    return trip_table.write_table(trips, name, table_path)


def ingest_trip_history(spark: SparkSession, source_dir: str, table_path: str | None = None,
                        name: str = "trips") -> DataFrame:
    """Whole ingest into ``table_path`` (replaced on a rerun); returns the table read back."""
    return ingest(spark, source_dir, table_path or run_folder(spark, "ingest") + "/trips", name)


def refresh_trip_months(spark: SparkSession, source_dir: str, table_path: str | None = None,
                        name: str = "trips_refreshed") -> DataFrame:
    """Builds the trips table, then merges the newly landed files into it month by month."""
    path = table_path or run_folder(spark, "refresh") + "/trips"
    ingest(spark, source_dir, path, name)
    incoming = landing.parse_landing_lines(landing_lines(spark, source_dir), read_zones(spark, source_dir))
    return trip_table.refresh_months(spark, name, path, incoming.drop("file_path", "line_no"))


def resume_trip_ingest(spark: SparkSession, source_dir: str, table_path: str | None = None,
                       name: str = "trips_resumed", batch_months: int = 12,
                       first_run_batches: int | None = 2) -> DataFrame:
    """Ingest that records finished months and resumes where it stopped.

    The first run is bounded to ``first_run_batches`` batches, as when a job
    is stopped part way; the second run finishes the remaining months. A
    further run finds every month recorded and writes nothing.
    """
    path = table_path or run_folder(spark, "resume") + "/trips"
    progress = f"{path.rstrip('/')}-progress"
    trips = canonical_trips(spark, source_dir)
    trip_table.resume_ingest(trips, name, path, progress, batch_months, first_run_batches)
    return trip_table.resume_ingest(trips, name, path, progress, batch_months)


def materialize_trip_dataset(spark: SparkSession, source_dir: str, dataset_path: str | None = None,
                             name: str = "trip_dataset", target_bytes: int = maintenance.DEFAULT_TARGET_BYTES,
                             cache: bool = True) -> DataFrame:
    """Writes the trips to one path, registers it, compacts it, checks its files and caches it."""
    path = dataset_path or run_folder(spark, "dataset") + "/trips"
    trip_table.write_dataset(canonical_trips(spark, source_dir), path)
    trip_table.register_table(spark, name, path)
    maintenance.compact(spark, name, path, target_bytes)
    maintenance.cleanup_candidates(spark, name, path)
    if cache:
        spark.sql(f"CACHE TABLE {name}")
    return spark.table(name)


def trip_table_upkeep(spark: SparkSession, source_dir: str, name: str = "trips_kept") -> DataFrame:
    """Ingests, compacts, cleans up, refreshes, restarts and compacts a trips table; one row for each month."""
    landed = landing.parse_landing_lines(landing_lines(spark, source_dir), read_zones(spark, source_dir))
    return keep_table(OwnTable(spark, name), canonical_trips(spark, source_dir), landed.drop("file_path", "line_no"))


def vacuum_table(spark: SparkSession, source_dir: str, now: str = "2018-05-25 00:00:00",
                 retention_hours: int = table_log.DEFAULT_RETENTION_HOURS) -> DataFrame:
    """Objects that can be deleted from the table's storage; fails when a live file is missing there."""
    log, objects = table_files(spark, source_dir), storage_objects(spark, source_dir)
    missing = table_log.missing_live_files(log, objects).limit(1).collect()
    if missing:
        raise RuntimeError(f"clean-up aborted: live file missing from storage: {missing[0]['object_path']}")
    return table_log.vacuum_candidates(log, objects, now, retention_hours)


def quarantine_bad_trips(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes the quarantined raw rows and the per-era count of good rows; returns the quarantine."""
    legacy, tpep, zoned = (read_raw_table(spark, source_dir, layout) for layout in (LEGACY, TPEP, ZONED))
    raw_by_era = {"A": legacy, "B": tpep, "C": zoned}
    root = out_path or run_folder(spark, "quarantine")
    raw_checks.quarantined_rows(raw_by_era).write.mode("errorifexists").parquet(f"{root}/quarantined")
    raw_checks.loadable_counts(raw_by_era).coalesce(1).write.mode("errorifexists").parquet(f"{root}/good_counts")
    return spark.read.parquet(f"{root}/quarantined")
