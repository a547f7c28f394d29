"""Approximate quantiles and distinct counts checked against exact computations."""

import bisect

from pyspark.sql import functions as F

from faresight.functions.casts import grid_cell
from faresight.plans import trip_stats
from faresight.sources.trips import canonical_trips


def test_fare_quantiles_stay_within_one_percent_of_rank(spark, sf_small):
    trips = canonical_trips(spark, sf_small)
    got = {r["year"]: r for r in trip_stats.approx_fare_quantiles(trips).collect()}
    fares = trips.where(F.col("FareAmount").isNotNull()).select("year", "FareAmount").toPandas()
    assert set(got) == set(fares["year"].unique())
    for year, group in fares.groupby("year"):
        values = sorted(group["FareAmount"])
        n = len(values)
        row = got[year]
        assert row["fares"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_distinct_cells_within_five_percent(spark, sf_small):
    trips = canonical_trips(spark, sf_small)
    got = {(r["year"], r["month"]): r for r in trip_stats.approx_distinct_pickup_cells(trips).collect()}
    located = trips.where(F.col("PickupLongitude").isNotNull() & F.col("PickupLatitude").isNotNull())
    exact = located.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct(grid_cell("PickupLongitude"), grid_cell("PickupLatitude")).alias("cells")).collect()
    assert len(exact) == len(got)
    for r in exact:
        row = got[(r["year"], r["month"])]
        assert row["trips"] == r["trips"]
        assert abs(row["cells"] - r["cells"]) <= 0.05 * r["cells"]
