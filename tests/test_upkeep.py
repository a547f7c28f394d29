"""A table keeps its rows through its whole upkeep, and a second clean-up finds nothing."""

import datetime as dt

from faresight.jobs import writes
from faresight.operators.upkeep import OwnTable
from faresight.sources.trips import canonical_trips


def test_upkeep_loses_no_trip(spark, sf_tiny):
    found = {(r.year, r.month): r for r in writes.trip_table_upkeep(spark, sf_tiny).collect()}
    refreshed = writes.refresh_trip_months(spark, sf_tiny).groupBy("year", "month").agg({"*": "count", "TotalAmount": "sum"})
    expected = {(r.year, r.month): (r["count(1)"], r["sum(TotalAmount)"]) for r in refreshed.collect()}
    assert set(found) == set(expected)
    for month, (trips, total) in expected.items():
        row = found[month]
        assert row.trips == trips and (total is None) == (row.total_amount is None) and abs((total or 0) - (row.total_amount or 0)) < 1e-6
        assert row.files_after == 1 <= row.files_before


def test_clean_up_deletes_replaced_files_once_their_time_has_passed(spark, sf_tiny):
    table = OwnTable(spark, "trips_cleaned")
    trips = canonical_trips(spark, sf_tiny).where("year = 2010")
    table.ingest(trips)
    june = trips.where("month = 6")
    june.repartition(4).write.mode("append").partitionBy("year", "month").parquet(table.path)
    n = spark.table(table.name).count()
    table.compact()
    now = dt.datetime.now(dt.timezone.utc)
    assert table.clean_up(now) == 0
    assert table.clean_up(now + dt.timedelta(hours=169)) >= 4
    assert table.clean_up(now + dt.timedelta(hours=169)) == 0
    assert spark.table(table.name).count() == n == trips.count() + june.count()
