"""Reports whose row order is part of the answer."""

from faresight.plans import trip_stats
from faresight.sources.trips import canonical_trips


def test_monthly_volume_is_in_calendar_order(spark, sf_small):
    trips = canonical_trips(spark, sf_small)
    for report in (trip_stats.trips_by_month(trips), trip_stats.trips_by_month_all(trips)):
        keys = [(r["year"], r["month"]) for r in report.collect()]
        assert keys == sorted(keys) and len(keys) == len(set(keys))
    assert all(year < 2016 for year, _ in [(r["year"], r["month"]) for r in trip_stats.trips_by_month(trips).collect()])


def test_passenger_histogram_is_largest_first_with_null_last(spark, data_root):
    import os
    trips = canonical_trips(spark, os.path.join(data_root, "odd"))
    counts = [r["PassengerCount"] for r in trip_stats.trips_by_passengers(trips).collect()]
    assert None in counts and counts[-1] is None
    present = counts[:-1]
    assert present == sorted(present, reverse=True)
