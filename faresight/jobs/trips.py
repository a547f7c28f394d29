"""Trip analytics jobs: each takes a session and the folder of source tables.

A job reads the raw era tables and the zone dimension from ``source_dir``,
builds the canonical trips lazily and returns the lazy answer. Nothing is
collected; the caller decides how to act on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.plans import codes, raw_checks, trip_flows, trip_stats
from faresight.sources.trips import canonical_trips, raw_tables, read_zones
from faresight.operators.harmonize import harmonize_legacy, harmonize_tpep, harmonize_zoned


def unified_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return canonical_trips(spark, source_dir)


def harmonize_legacy_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return harmonize_legacy(raw_tables(spark, source_dir)[0])


def harmonize_tpep_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return harmonize_tpep(raw_tables(spark, source_dir)[1])


def harmonize_zoned_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return harmonize_zoned(raw_tables(spark, source_dir)[2], read_zones(spark, source_dir))


def trips_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.trips_by_payment(canonical_trips(spark, source_dir))


def trips_by_month(spark: SparkSession, source_dir: str, before_year: int = 2016) -> DataFrame:
    return trip_stats.trips_by_month(canonical_trips(spark, source_dir), before_year)


def trips_by_month_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.trips_by_month_all(canonical_trips(spark, source_dir))


def trips_by_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.trips_by_passengers(canonical_trips(spark, source_dir))


def pickup_heatmap(spark: SparkSession, source_dir: str, year: int = 2014, month: int = 2, **grid) -> DataFrame:
    """``grid`` takes digits, lon_box, lat_box and more_than, as in :func:`trip_stats.heatmap_cells`."""
    return trip_stats.pickup_heatmap(canonical_trips(spark, source_dir), year, month, **grid)


def heatmap_all_months(spark: SparkSession, source_dir: str, **grid) -> DataFrame:
    """``grid`` takes digits, lon_box, lat_box and more_than, as in :func:`trip_stats.heatmap_cells`."""
    return trip_stats.heatmap_all_months(canonical_trips(spark, source_dir), **grid)


def avg_fare_per_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.avg_fare_per_distance(canonical_trips(spark, source_dir))


def avg_fare_per_distance_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.avg_fare_per_distance_by_month(canonical_trips(spark, source_dir))


def category_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.category_domains(canonical_trips(spark, source_dir))


def trips_in_month(spark: SparkSession, source_dir: str, year: int = 2009, month: int = 7) -> DataFrame:
    return trip_stats.in_month(canonical_trips(spark, source_dir), year, month)


def preview_trips(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return trip_stats.preview(canonical_trips(spark, source_dir), n)


def list_trip_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.list_partitions(canonical_trips(spark, source_dir))


def trips_by_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.trips_by_pickup_zone(canonical_trips(spark, source_dir))


def trips_by_borough_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.trips_by_borough_pair(canonical_trips(spark, source_dir))


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.payment_mix_by_month(canonical_trips(spark, source_dir))


def tip_rate_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.tip_rate_by_payment(canonical_trips(spark, source_dir))


def trips_by_hour_and_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.trips_by_hour_and_weekday(canonical_trips(spark, source_dir))


def approx_fare_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.approx_fare_quantiles(canonical_trips(spark, source_dir))


def approx_distinct_pickup_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.approx_distinct_pickup_cells(canonical_trips(spark, source_dir))


def late_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.late_trip_report(canonical_trips(spark, source_dir))


def fare_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.fare_total_check(canonical_trips(spark, source_dir))


def describe_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return codes.describe(canonical_trips(spark, source_dir))


def decode_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return codes.decode_payment_type(*raw_tables(spark, source_dir))


def decode_rate_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return codes.decode_rate_code(*raw_tables(spark, source_dir))


def decode_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    return codes.decode_vendor(*raw_tables(spark, source_dir))


def attach_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return codes.attach_zones(raw_tables(spark, source_dir)[2], read_zones(spark, source_dir))


def zone_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return codes.zone_key_conflicts(read_zones(spark, source_dir))


def _raw_by_era(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    legacy, tpep, zoned = raw_tables(spark, source_dir)
    return {"A": legacy, "B": tpep, "C": zoned}


def duplicate_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_checks.duplicate_trip_report(_raw_by_era(spark, source_dir))


def cast_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_checks.cast_failure_report(_raw_by_era(spark, source_dir))


def trip_duration_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_stats.trip_duration_check(canonical_trips(spark, source_dir))


def peak_trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_flows.peak_trips_under_way(canonical_trips(spark, source_dir))


def zone_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_flows.zone_travel_times(canonical_trips(spark, source_dir))


def daily_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_flows.daily_revenue_trend(canonical_trips(spark, source_dir))
