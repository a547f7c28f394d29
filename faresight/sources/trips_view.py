"""A catalog view of the canonical trips, for SQL users who need no written table.

The view is SQL text over the raw files. It names every cast itself, so what it
returns does not depend on the reader's time zone or cast settings, and it
lists the files anew on each read, so later arrivals show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.functions.casts import quote, to_int_sql
from faresight.operators.harmonize import conform, legacy_columns, tpep_columns, zoned_columns


def trips_sql(source_dir: str) -> str:
    """One SELECT that gives the canonical trips of all raw tables under ``source_dir``."""
    legacy, tpep, zoned, zones = (f"parquet.{quote(f'{source_dir.rstrip("/")}/{t}.parquet')}" for t in ("trips_legacy", "trips_tpep", "trips_zoned", "taxi_zones"))
    named = f"""SELECT raw.*, pu.Borough AS PickupBorough, pu.Zone AS PickupZone, do.Borough AS DropOffBorough, do.Zone AS DropOffZone
FROM {zoned} AS raw
LEFT JOIN {zones} AS pu ON {to_int_sql("raw.PULocationID")} = pu.LocationID
LEFT JOIN {zones} AS do ON {to_int_sql("raw.DOLocationID")} = do.LocationID"""
    parts = (legacy_columns(), legacy), (tpep_columns(), tpep), (zoned_columns(), f"({named})")
    return "\nUNION ALL\n".join(f"SELECT {', '.join(conform(columns))} FROM {rows}" for columns, rows in parts)


def publish_trips_view(spark: SparkSession, source_dir: str, name: str = "trips_of_all_years") -> DataFrame:
    """Creates or replaces the view ``name`` over the raw tables, and reads it back by name. No trip is written."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {trips_sql(source_dir)}")
    return spark.table(name)
