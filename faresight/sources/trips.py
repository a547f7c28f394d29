"""Loading the raw trip tables and the canonical trips built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.operators.harmonize import unified_trips
from faresight.sources.raw import LEGACY, TPEP, ZONED, read_raw_table


def read_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone dimension table (LocationID, Borough, Zone, service_zone)."""
    return spark.read.parquet(f"{source_dir}/taxi_zones.parquet")


def raw_tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw era tables: legacy (A), tpep (B) and zoned (C and D)."""
    return tuple(read_raw_table(spark, source_dir, layout) for layout in (LEGACY, TPEP, ZONED))


def canonical_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The canonical 25-column trips of every era, built lazily from the raw tables."""
    legacy, tpep, zoned = raw_tables(spark, source_dir)
    return unified_trips(legacy, tpep, zoned, read_zones(spark, source_dir))
