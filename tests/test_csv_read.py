"""Reading raw CSV files: an exact round trip, and malformed lines dropped for any projection."""

from pyspark.sql import functions as F

from faresight.sources.raw import LAYOUTS, LEGACY, read_raw_csv, read_raw_table

HEADER = ",".join(LEGACY.columns)
GOOD = "VTS,2009-01-01 00:00:00,2009-01-01 00:10:00,1,1.5,-73.9,40.7,,,-73.9,40.7,CASH,5,0,0.5,0,0,5.5"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_equals_the_raw_tables(spark, sf_tiny, tmp_path):
    for layout in LAYOUTS:
        raw = read_raw_table(spark, sf_tiny, layout)
        root = str(tmp_path / layout.table)
        (raw.repartition("year", "month").write.partitionBy("year", "month")
         .option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(root))
        back = read_raw_csv(spark, root, layout)
        assert back.columns == raw.columns
        assert _rows(back) == _rows(raw)


def test_malformed_lines_drop_whatever_is_selected(spark, tmp_path):
    folder = tmp_path / "year=2009" / "month=1"
    folder.mkdir(parents=True)
    # Made-up lines for the test: one short, one with two extra empty fields, one blank.
    lines = [HEADER, GOOD, GOOD.rsplit(",", 13)[0], GOOD + ",,", "", GOOD.replace("VTS", "CMT")]
    (folder / "yellow.csv").write_text("\n".join(lines) + "\n")
    upper = tmp_path / "year=2009" / "month=2"
    upper.mkdir(parents=True)
    swapped = LEGACY.columns[1], LEGACY.columns[0]
    reordered = ",".join([c.upper() for c in swapped] + list(LEGACY.columns[2:]))
    (upper / "yellow.csv").write_text("﻿" + reordered + "\n" + GOOD.replace("VTS,2009-01-01 00:00:00", "2009-02-01 00:00:00,DDS") + "\n")
    df = read_raw_csv(spark, str(tmp_path), LEGACY)
    assert df.count() == 3
    assert len(df.collect()) == 3
    assert df.select("vendor_name").count() == 3
    assert sorted(r[0] for r in df.select("vendor_name").collect()) == ["CMT", "DDS", "VTS"]
    assert df.where(F.col("month") == 2).first()["Trip_Pickup_DateTime"] == "2009-02-01 00:00:00"


def test_csv_ingest_equals_the_canonical_trips(spark, sf_tiny, tmp_path):
    from faresight.jobs import writes
    from faresight.sources.trips import canonical_trips

    landing = str(tmp_path / "landing")
    for layout in LAYOUTS:
        (read_raw_table(spark, sf_tiny, layout).repartition("year", "month").write.mode("append")
         .partitionBy("year", "month").option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(landing))
    zones = str(tmp_path / "zones")
    spark.read.parquet(f"{sf_tiny}/taxi_zones.parquet").coalesce(1).write.option("header", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(zones)
    table = writes.ingest_csv(spark, landing, zones, str(tmp_path / "trips"), "trips_csv_test")
    assert _rows(table) == _rows(canonical_trips(spark, sf_tiny))
