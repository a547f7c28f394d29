"""Analytic questions over canonical trips: volume, payments, fares, density.

Every function takes the canonical trips DataFrame and returns a lazy
aggregate. Filters on ``year`` and ``month`` are written against the
partition columns, so on the partitioned trips table they prune whole
folders at planning time; on raw Parquet they become pushed row-group
filters. Aggregations are single-pass hash aggregates with map-side
partial combining, so a hot key (one pickup cell or zone holding a tenth
of all rows) is collapsed within each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.functions.casts import grid_cell, ratio
from faresight.sources.raw import era_of

# City bounding box used by the pickup density grid (degrees, inclusive).
NYC_LONGITUDE = (-74.259090, -73.9)
NYC_LATITUDE = (40.477399, 40.917577)


def trips_by_payment(trips: DataFrame) -> DataFrame:
    """Trip count per canonical payment type."""
    return trips.groupBy("PaymentType").agg(F.count(F.lit(1)).alias("trips"))


def trips_by_month(trips: DataFrame, before_year: int = 2016) -> DataFrame:
    """Monthly volume for folder years before ``before_year``, in calendar order."""
    return (
        trips.where(F.col("year") < before_year)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("year", "month")
    )


def trips_by_month_all(trips: DataFrame) -> DataFrame:
    """Monthly volume over the whole history, labelled with the schema era."""
    return (
        trips.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(era_of("year", "month").alias("era"), "year", "month", "trips")
        .orderBy("year", "month")
    )


def list_partitions(trips: DataFrame) -> DataFrame:
    """Folder (year, month) pairs present, with their row counts."""
    return trips.groupBy("year", "month").agg(F.count(F.lit(1)).alias("trips"))


def trips_by_passengers(trips: DataFrame) -> DataFrame:
    """Histogram by passenger count, largest first, NULL last."""
    return (
        trips.groupBy("PassengerCount")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("PassengerCount").desc_nulls_last())
    )


def _in_box(lon, lat, lon_box, lat_box) -> F.Column:
    return lon.between(*lon_box) & lat.between(*lat_box)


def _prefilter(trips: DataFrame, lon_box, lat_box, digits: int) -> DataFrame:
    """A superset filter on raw coordinates that Parquet can push down.

    Rounding is monotone, so a rounded value inside the box implies the raw
    value lies within half a grid step of it; the exact test follows.
    """
    half = 0.5 * 10 ** (-digits) * 1.0001
    lon, lat = F.col("PickupLongitude"), F.col("PickupLatitude")
    return trips.where(
        lon.between(lon_box[0] - half, lon_box[1] + half) & lat.between(lat_box[0] - half, lat_box[1] + half)
    )


def heatmap_cells(trips: DataFrame, digits: int = 4, lon_box=NYC_LONGITUDE, lat_box=NYC_LATITUDE,
                  more_than: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    """Rounded pickup cells inside the box holding more than ``more_than`` trips."""
    cells = (
        _prefilter(trips.where(F.col("PickupLongitude").isNotNull() & F.col("PickupLatitude").isNotNull()),
                   lon_box, lat_box, digits)
        .select(*by, grid_cell("PickupLongitude", digits).alias("lon"), grid_cell("PickupLatitude", digits).alias("lat"))
        .where(_in_box(F.col("lon"), F.col("lat"), lon_box, lat_box))
    )
    return (
        cells.groupBy(*by, "lon", "lat")
        .agg(F.count(F.lit(1)).alias("trips"))
        .where(F.col("trips") > more_than)
    )


def pickup_heatmap(trips: DataFrame, year: int = 2014, month: int = 2, digits: int = 4,
                   lon_box=NYC_LONGITUDE, lat_box=NYC_LATITUDE, more_than: int = 5) -> DataFrame:
    """Pickup density grid of one folder month."""
    month_trips = trips.where((F.col("year") == year) & (F.col("month") == month))
    return heatmap_cells(month_trips, digits, lon_box, lat_box, more_than)


def heatmap_all_months(trips: DataFrame, digits: int = 4, lon_box=NYC_LONGITUDE, lat_box=NYC_LATITUDE,
                       more_than: int = 5) -> DataFrame:
    """The pickup density grid of every folder month at once."""
    return heatmap_cells(trips, digits, lon_box, lat_box, more_than, by=("year", "month")).select(
        "year", "month", "lon", "lat", "trips")


def avg_fare_per_distance(trips: DataFrame) -> DataFrame:
    """Mean of per-trip fare / distance; zero distances and NULLs drop out."""
    return trips.agg(F.avg(ratio("FareAmount", "TripDistance")).alias("avg_fare_per_distance"))


def avg_fare_per_distance_by_month(trips: DataFrame) -> DataFrame:
    """Mean per-trip fare per mile for each folder month, with the number of ratios."""
    r = ratio("FareAmount", "TripDistance")
    return trips.groupBy("year", "month").agg(
        F.count(r).alias("ratios"), F.avg(r).alias("avg_fare_per_distance"))


def category_domains(trips: DataFrame) -> DataFrame:
    """Distinct RateCode and PaymentType values with their trip counts.

    One pass over the trips: each row is expanded into its two
    (category, value) pairs and counted in a single aggregate.
    """
    pairs = trips.select(F.explode(F.array(
        F.struct(F.lit("RateCode").alias("category"), F.col("RateCode").alias("value")),
        F.struct(F.lit("PaymentType").alias("category"), F.col("PaymentType").alias("value")),
    )).alias("p")).select("p.category", "p.value")
    return pairs.groupBy("category", "value").agg(F.count(F.lit(1)).alias("trips"))


def in_month(trips: DataFrame, year: int = 2009, month: int = 7) -> DataFrame:
    """Every trip stored under one folder month."""
    return trips.where((F.col("year") == year) & (F.col("month") == month))


def preview(trips: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` trips, for inspection."""
    return trips.limit(n)


def zoned_era(trips: DataFrame) -> DataFrame:
    """Trips of folder months 2016-07 and later (the zone-id layout)."""
    return trips.where((F.col("year") > 2016) | ((F.col("year") == 2016) & (F.col("month") >= 7)))


def trips_by_pickup_zone(trips: DataFrame) -> DataFrame:
    """Zoned-era trips per pickup borough and zone."""
    return zoned_era(trips).groupBy("PickupBorough", "PickupZone").agg(F.count(F.lit(1)).alias("trips"))


def trips_by_borough_pair(trips: DataFrame) -> DataFrame:
    """Origin-destination matrix of zoned-era trips with mean fare and tip."""
    return zoned_era(trips).groupBy("PickupBorough", "DropOffBorough").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("FareAmount").alias("avg_fare"), F.avg("TipAmount").alias("avg_tip"))


def payment_mix_by_month(trips: DataFrame) -> DataFrame:
    """Share of each payment type within its folder month.

    Counted per (year, month, PaymentType) first; the month totals are then
    summed over that small result, never over trips, and broadcast back: there
    is at most one total per folder month.
    """
    counts = trips.groupBy("year", "month", "PaymentType").agg(F.count(F.lit(1)).alias("trips"))
    totals = counts.groupBy("year", "month").agg(F.sum("trips").alias("_month_trips"))
    return (
        counts.join(F.broadcast(totals), ["year", "month"])
        .select("year", "month", "PaymentType", "trips", (F.col("trips") / F.col("_month_trips")).alias("share"))
    )


def tip_rate_by_payment(trips: DataFrame) -> DataFrame:
    """Mean tip and mean tip-to-fare ratio (positive fares only) per payment type."""
    tip_ratio = F.when(F.col("FareAmount") > 0, F.col("TipAmount") / F.col("FareAmount"))
    return trips.groupBy("PaymentType").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("TipAmount").alias("avg_tip"), F.avg(tip_ratio).alias("avg_tip_ratio"))


def trips_by_hour_and_weekday(trips: DataFrame) -> DataFrame:
    """Demand profile per pickup weekday (Sunday 1) and hour of the wall-clock time."""
    return (
        trips.select(F.dayofweek("PickupDateTime").alias("PickupDayOfWeek"), F.hour("PickupDateTime").alias("PickupHour"),
                     "FareAmount", "TipAmount")
        .groupBy("PickupDayOfWeek", "PickupHour")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("FareAmount").alias("avg_fare"), F.avg("TipAmount").alias("avg_tip"))
    )


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Fare median, 90th and 99th percentile per folder year, by a mergeable sketch.

    The sketch has rank error at most 1/accuracy and is combined map-side,
    so a year of any size costs one small shuffle.
    """
    q = F.percentile_approx("FareAmount", [0.5, 0.9, 0.99], accuracy)
    return (
        trips.where(F.col("FareAmount").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("fares"), q.alias("_q"))
        .select("year", "fares", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_distinct_pickup_cells(trips: DataFrame, digits: int = 4, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct rounded pickup cells per folder month (HyperLogLog++)."""
    cell = F.struct(grid_cell("PickupLongitude", digits), grid_cell("PickupLatitude", digits))
    return (
        trips.where(F.col("PickupLongitude").isNotNull() & F.col("PickupLatitude").isNotNull())
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(cell, rsd).cast("double").alias("cells"))
    )


def late_trip_report(trips: DataFrame) -> DataFrame:
    """Per folder month, trips whose pickup falls before or after that month."""
    start = F.make_timestamp_ntz(F.col("year"), F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    nxt = F.make_timestamp_ntz(
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    t = F.col("PickupDateTime")
    return trips.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(t < start, 1)).alias("early"),
        F.count(F.when(t >= nxt, 1)).alias("late"),
        F.count(F.when(t.isNull(), 1)).alias("no_time"),
    )


MONEY_PARTS = ("FareAmount", "ExtraAmount", "MTATax", "TipAmount", "TollAmount", "ImprovementSurcharge")


def fare_total_check(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per folder month, trips whose total differs from the sum of its parts."""
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in MONEY_PARTS[1:]), F.coalesce(F.col(MONEY_PARTS[0]), F.lit(0.0)))
    diff = F.col("TotalAmount") - parts
    off = F.col("TotalAmount").isNotNull() & (F.abs(diff) > tolerance)
    return trips.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(off, 1)).alias("off"),
        F.coalesce(F.sum(F.when(off, diff)), F.lit(0.0)).alias("off_amount"),
    )


def wall_seconds(ts: F.Column) -> F.Column:
    """Seconds of a zone-less time since 1970-01-01 00:00:00 on the same wall clock."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def trip_duration_check(trips: DataFrame) -> DataFrame:
    """Per folder month: trips with both times, those whose drop-off precedes the pickup, and the
    mean duration in minutes of the others.

    Durations are whole seconds between the zone-less wall-clock times,
    counted from calendar days and time of day, so a daylight-saving change
    in the session time zone never shifts them.
    """
    seconds = wall_seconds(F.col("DropOffDateTime")) - wall_seconds(F.col("PickupDateTime"))
    return trips.groupBy("year", "month").agg(
        F.count(seconds).alias("timed"),
        F.count(F.when(seconds < 0, 1)).alias("negative"),
        F.avg(F.when(seconds >= 0, seconds / 60.0)).alias("avg_minutes"),
    )
