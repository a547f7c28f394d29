"""Streaming jobs: results equal their batch versions, and restarts neither lose nor repeat rows."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from faresight.operators.harmonize import harmonize_zoned
from faresight.plans import trip_stats
from faresight.sources.raw import ZONED, read_raw_table
from faresight.sources.trips import canonical_trips, read_zones
from faresight.streaming import jobs as streams


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture()
def landing(tmp_path, spark, sf_tiny):
    """A landing folder fed in two drops, as files arrive over time."""
    raw = read_raw_table(spark, sf_tiny, ZONED)
    folder = tmp_path / "landing"
    first = raw.where(F.col("year") == 2016)
    second = raw.where(F.col("year") == 2017)
    return folder, first, second


def _drop(df, folder, name):
    df.coalesce(2).write.parquet(str(folder / name))
    for part in (folder / name).glob("*.parquet"):
        shutil.move(str(part), str(folder / f"{name}-{part.name}"))


def test_zoned_ingest_survives_restart(spark, sf_tiny, tmp_path, landing):
    folder, first, second = landing
    folder.mkdir()
    zones = read_zones(spark, sf_tiny)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    _drop(first, folder, "drop1")
    trips = harmonize_zoned(streams.read_stream(spark, str(folder), ZONED.schema), zones)

    def run():
        streams.run_available(trips.writeStream.format("parquet").partitionBy("year", "month")
                              .option("checkpointLocation", checkpoint).option("path", table))

    run()
    assert spark.read.parquet(table).count() == harmonize_zoned(first, zones).count()
    run()  # a restart with nothing new adds nothing
    assert spark.read.parquet(table).count() == harmonize_zoned(first, zones).count()
    _drop(second, folder, "drop2")
    run()
    expected = harmonize_zoned(first.unionByName(second), zones)
    got = spark.read.parquet(table).select(*expected.columns)
    assert _rows(got) == _rows(expected)


def test_zoned_ingest_query_equals_batch(spark, sf_tiny):
    out = streams.stream_ingest_zoned_trips(spark, sf_tiny)
    expected = harmonize_zoned(read_raw_table(spark, sf_tiny, ZONED), read_zones(spark, sf_tiny))
    assert _rows(out.select(*expected.columns)) == _rows(expected)


def test_monthly_counts_equal_batch_and_do_not_double_count(spark, sf_tiny, tmp_path):
    output, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    first = streams.trips_by_month_stream(spark, sf_tiny, output, checkpoint)
    expected = trip_stats.trips_by_month_all(canonical_trips(spark, sf_tiny))
    assert _rows(first) == _rows(expected)
    again = streams.trips_by_month_stream(spark, sf_tiny, output, checkpoint)
    assert _rows(again) == _rows(expected)


def test_zone_hourly_counts_equal_batch(spark, sf_tiny):
    got = streams.stream_zone_hourly_counts(spark, sf_tiny)
    trips = harmonize_zoned(read_raw_table(spark, sf_tiny, ZONED), read_zones(spark, sf_tiny))
    expected = (
        trips.where(F.col("PickupDateTime").isNotNull())
        .groupBy(F.date_trunc("hour", "PickupDateTime").cast("timestamp_ntz").alias("window_start"),
                 "PickupBorough", "PickupZone").count()
    )
    assert _rows(got) == _rows(expected)


def test_monthly_counts_restore_state_across_drops(spark, sf_tiny, tmp_path):
    from faresight.sources.raw import LAYOUTS

    source = tmp_path / "source"
    tables = {layout.table: read_raw_table(spark, sf_tiny, layout) for layout in LAYOUTS}
    for table, raw in tables.items():
        raw.where(F.col("month") <= 6).write.parquet(str(source / f"{table}.parquet"))
    spark.read.parquet(f"{sf_tiny}/taxi_zones.parquet").write.parquet(str(source / "taxi_zones.parquet"))
    output, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    first = streams.trips_by_month_stream(spark, str(source), output, checkpoint)
    before = {(r["year"], r["month"]): r["trips"] for r in first.collect()}
    assert {month for _, month in before} <= set(range(1, 7))
    for table, raw in tables.items():
        raw.where(F.col("month") > 6).write.mode("append").parquet(str(source / f"{table}.parquet"))
    second = streams.trips_by_month_stream(spark, str(source), output, checkpoint)
    expected = trip_stats.trips_by_month_all(canonical_trips(spark, sf_tiny))
    assert _rows(second) == _rows(expected)
    after = {(r["year"], r["month"]): r["trips"] for r in second.collect()}
    assert all(after[k] >= v for k, v in before.items())
