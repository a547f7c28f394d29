"""Jobs over landed trip files: fetch log checks and raw landed text.

Each job takes a session and the folder of source tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.operators.zone_shapes import read_shapes, with_coordinate_zones
from faresight.plans import file_checks
from faresight.sources import fetch, landing
from faresight.sources.locations import run_folder
from faresight.sources.tables import landed_files, landing_lines, read_source
from faresight.sources.trips import canonical_trips, read_zones

SERVER = "https://trips.example.org"
TRIP_FILES = f"{SERVER}/trip+data/yellow_tripdata_%d-%02d.csv"
ZONE_FILES = {"taxi_zone_lookup.csv": f"{SERVER}/misc/taxi+_zone_lookup.csv", "taxizones.zip": f"{SERVER}/misc/taxi_zones.zip"}


def fetch_trip_files(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Saves the trip file of every month under ``root/landing`` and returns a status row for each."""
    root = root or run_folder(spark, "fetch-trips")
    manifest = fetch.month_manifest(spark, TRIP_FILES, f"{root}/landing")
    return fetch.fetch_blocks(read_source(spark, source_dir, "remote_blocks"), manifest, f"{root}/status")


def fetch_zone_files(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Saves the zone lookup and the archive of zone shapes under ``root/refdata`` and returns a status row for each."""
    root = root or run_folder(spark, "fetch-zones")
    manifest = fetch.side_manifest(spark, ZONE_FILES, f"{root}/refdata")
    return fetch.fetch_blocks(read_source(spark, source_dir, "remote_blocks"), manifest, f"{root}/status")


def landed_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_checks.landed_file_inventory(landed_files(spark, source_dir))


def fetch_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_checks.fetch_failures(landed_files(spark, source_dir))


def era_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_checks.era_assignment(landed_files(spark, source_dir))


def header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_checks.header_check(landed_files(spark, source_dir))


def peek_file_lines(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    return landing.peek_lines(landing_lines(spark, source_dir), n)


def malformed_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.malformed_line_report(landing_lines(spark, source_dir))


def parse_landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.parse_landing_lines(landing_lines(spark, source_dir), read_zones(spark, source_dir))


def infer_file_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.infer_file_schema(landing_lines(spark, source_dir))


def zone_coordinate_trips(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """All trips with zone names, found from the fetched zone shapes where a trip has only coordinates."""
    root = root or run_folder(spark, "zone-shapes")
    fetch_zone_files(spark, source_dir, root)
    shapes = read_shapes(spark, f"{root}/refdata/taxizones.zip")
    return with_coordinate_zones(canonical_trips(spark, source_dir), shapes, read_zones(spark, source_dir))
