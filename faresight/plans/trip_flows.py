"""Demand over time and between zones: trips under way, travel times and daily revenue.

Trips are first summed up by day, instant or value. Only these sums are
ordered, so a busy day or pair of zones is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ZONE_PAIR = ("PickupBorough", "PickupZone", "DropOffBorough", "DropOffZone")
MICROS_A_MINUTE = 60_000_000
#: Ranges of values for each doubling, when a median is searched.
RANGES_A_DOUBLING = 16


def wall_micros(time: Column) -> Column:
    """Microseconds of a zone-less time since 1970-01-01 00:00:00 on the same wall clock."""
    minutes = F.unix_date(F.to_date(time)).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)
    return minutes * MICROS_A_MINUTE + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def _ended(trips: DataFrame) -> DataFrame:
    """The trips that have both times and end after they begin."""
    return trips.where(F.col("DropOffDateTime") > F.col("PickupDateTime"))


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """(day, peak, peak_at) for each date on which a trip starts: the most trips under way at once, and since when.

    A trip is under way from its pickup up to, but not including, its drop-off.
    Starts and ends are added up for each instant. The trips still under way at
    midnight come from the sums of all days before, one row a day.
    """
    begin, end = F.col("PickupDateTime"), F.col("DropOffDateTime")
    # The midnight before a start changes nothing, but the peak of the day may lie there.
    midnight = F.to_date(begin).cast("timestamp_ntz")
    events = F.array(*(F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(start).alias("starts")) for at, change, start in ((begin, 1, 1), (end, -1, 0), (midnight, 0, 0))))
    changes = _ended(trips).select(F.inline(events)).groupBy("at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    changes = changes.withColumn("day", F.to_date("at"))

    days = changes.groupBy("day").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"), F.col("starts").alias("day_starts"))

    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.withColumn("level", F.sum("change").over(so_far)).join(days.where("day_starts > 0"), "day")
    highest = F.min(F.struct((-F.col("level") - F.col("before")).alias("below"), "at")).alias("highest")
    return levels.groupBy("day").agg(highest).selectExpr("day", "-highest.below as peak", "highest.at as peak_at")


def exact_medians(values: DataFrame, groups: list[str], value: str) -> DataFrame:
    """(groups, n, median) of a numeric column without nulls, the mean of both middle values if their number is even.

    Equal values are counted first. The counts of ranges of values tell in
    which of them the middle lies, and only the values of those are ordered.
    """
    group, number = F.struct(*groups), F.col(value)
    order = F.floor(F.signum(number) * F.log2(1 + F.abs(number)) * RANGES_A_DOUBLING)
    counts = values.groupBy(group.alias("group"), number.cast("double").alias("value"), order.alias("range")).agg(F.count("*").alias("n"))

    def before(*within: str, by: str) -> Column:
        window = Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(window), F.lit(0))

    ranges = counts.groupBy("group", "range").agg(F.sum("n").alias("n")).withColumn("before", before("group", by="range"))
    ranges = ranges.withColumn("total", F.sum("n").over(Window.partitionBy("group")))
    # The middle ranks, from 1, are (total + 1) div 2 and total div 2 + 1.
    holds_middle = "before < total div 2 + 1 and before + n >= (total + 1) div 2"
    middle = ranges.where(holds_middle).select("group", "range", F.col("before").alias("range_before"), "total")
    near = counts.withColumn("before", before("group", "range", by="value")).join(middle, ["group", "range"])
    near = near.withColumn("before", F.expr("before + range_before")).where(holds_middle)
    return near.groupBy("group").agg(F.max("total").alias("n"), ((F.min("value") + F.max("value")) / 2).alias("median")).select("group.*", "n", "median")


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Trips, median minutes and median fare for each pickup and drop-off zone; a null borough is a value of its own."""
    minutes = (wall_micros(F.col("DropOffDateTime")) - wall_micros(F.col("PickupDateTime"))) / MICROS_A_MINUTE
    measures = F.array(F.struct(F.lit("minutes").alias("measure"), minutes.alias("value")), F.struct(F.lit("fare").alias("measure"), F.col("FareAmount").alias("value")))
    between = _ended(trips).where("PickupZone is not null and DropOffZone is not null")
    values = between.select(*ZONE_PAIR, F.inline(measures)).where("value is not null")
    medians = exact_medians(values, [*ZONE_PAIR, "measure"], "value")

    def of(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    return medians.groupBy(*ZONE_PAIR).agg(
        of("minutes", "n").alias("trips"), of("minutes", "median").alias("median_minutes"), of("fare", "median").alias("median_fare")
    )


def daily_revenue_trend(trips: DataFrame) -> DataFrame:
    """Trips and revenue of each pickup date, with the revenue of its last seven days and of the same day a year before.

    The windows run over calendar ranges of the daily sums, so dates without
    trips count as nothing. A leap day has no day a year before.
    """
    days = trips.where("PickupDateTime is not null").groupBy(F.to_date("PickupDateTime").alias("day"))
    days = days.agg(F.count("*").alias("trips"), F.sum(F.coalesce("TotalAmount", F.lit(0.0))).alias("revenue"))
    week = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    # Written as a number, 2013-07-04 is 20130704, and the same day a year before is 10,000 less.
    year_ago = Window.orderBy(F.expr("year(day) * 10000 + month(day) * 100 + day(day)")).rangeBetween(-10_000, -10_000)
    return days.select("day", "trips", "revenue", F.sum("revenue").over(week).alias("revenue_7_days"), F.max("revenue").over(year_ago).alias("revenue_year_ago"))
