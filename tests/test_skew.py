"""Hot keys: one repeated row holding a third of a table, one pickup zone holding most trips."""

import collections

from pyspark.sql import functions as F

from faresight.operators.harmonize import harmonize_zoned
from faresight.plans import raw_checks, trip_stats
from faresight.sources.raw import ZONED


def _row(i, pickup_zone, copy=False):
    # Made-up raw trips for the test; the repeated row is identical in every field.
    values = {c: None for c in ZONED.columns}
    values.update(VendorID="1", tpep_pickup_datetime=f"2017-05-{1 + i % 28:02d} 10:00:00",
                  PULocationID=str(pickup_zone), DOLocationID=str(1 + i % 5), payment_type="1",
                  fare_amount=str(5 + i % 7), tip_amount="1")
    if copy:
        values.update(tpep_pickup_datetime="2017-05-01 10:00:00", DOLocationID="2", fare_amount="9")
    return tuple(values[c] for c in ZONED.columns) + (2017, 5)


def test_hot_keys_give_exact_counts(spark):
    rows = [_row(i, 137, copy=True) for i in range(1000)]
    rows += [_row(i, 137) for i in range(1000)]
    rows += [_row(i, 1 + i % 20) for i in range(1000)]
    raw = spark.createDataFrame(rows, ZONED.schema).repartition(8)
    report = raw_checks.duplicate_groups(raw, "C").collect()
    copies = collections.Counter(rows)
    repeated = [n for n in copies.values() if n > 1]
    assert len(report) == 1
    assert report[0]["groups"] == len(repeated) and report[0]["extra_rows"] == sum(n - 1 for n in repeated)
    zones = spark.createDataFrame([(i, f"Borough {i % 3}", f"Zone {i}", "Yellow") for i in range(1, 264)],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    trips = harmonize_zoned(raw, zones)
    got = {r["PickupZone"]: r["trips"] for r in trip_stats.trips_by_pickup_zone(trips).collect()}
    want = collections.Counter(f"Zone {r[ZONED.columns.index('PULocationID')]}" for r in rows)
    assert got == dict(want)
    assert trips.where(F.col("PickupZone") == "Zone 137").count() == 2000
