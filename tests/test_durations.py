"""Trip durations are wall-clock differences, whatever the session time zone."""

import datetime as dt

from faresight.operators.harmonize import CANONICAL_SCHEMA
from faresight.plans import trip_stats


def _trip(pickup, dropoff, year, month):
    row = {f.name: None for f in CANONICAL_SCHEMA.fields}
    row.update(PickupDateTime=pickup, DropOffDateTime=dropoff, year=year, month=month)
    return tuple(row[f.name] for f in CANONICAL_SCHEMA.fields)


def test_durations_ignore_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = [
        # Across the spring-forward hour of 9 March 2014 in New York: 80 wall-clock minutes.
        _trip(dt.datetime(2014, 3, 9, 1, 50), dt.datetime(2014, 3, 9, 3, 10), 2014, 3),
        _trip(dt.datetime(2014, 3, 10, 8, 0), dt.datetime(2014, 3, 10, 7, 59), 2014, 3),
        _trip(None, dt.datetime(2014, 3, 10, 7, 59), 2014, 3),
    ]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = trip_stats.trip_duration_check(spark.createDataFrame(rows, CANONICAL_SCHEMA)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (got["timed"], got["negative"], got["avg_minutes"]) == (2, 1, 80.0)
