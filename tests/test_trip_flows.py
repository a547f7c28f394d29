"""Demand reports against plain Python counts over small invented trips, one zone pair holding half of them."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import median

from faresight.plans.trip_flows import daily_revenue_trend, peak_trips_under_way, zone_travel_times

SCHEMA = (
    "PickupDateTime timestamp_ntz, DropOffDateTime timestamp_ntz, PickupBorough string, PickupZone string, "
    "DropOffBorough string, DropOffZone string, FareAmount double, TotalAmount double"
)


def invented_trips(n=900):
    draw, rows = random.Random(6), []
    for _ in range(n):
        begin = datetime(2012, 2, 27) + timedelta(minutes=draw.randrange(4 * 1440), days=draw.choice([0, 0, 0, 366, 365]))
        end = begin + timedelta(seconds=draw.choice([draw.randrange(-300, 7000), 1200, 200_000 if draw.random() < 0.02 else 60]))
        pair = ("Queens", "A", None, "B") if draw.random() < 0.5 else (draw.choice([None, "Bronx"]), *draw.choices(["A", "a", "B ", None], k=1), "Queens", draw.choice("AB"))
        fare = draw.choice([None, 2.5, -3.0, round(draw.uniform(3, 60), 2)])
        rows.append((draw.choice([begin, begin, begin, begin, None]), draw.choice([end] * 9 + [None]), *pair, fare, draw.choice([None, fare, 10.0])))
    return rows


def test_peaks_equal_a_count_at_every_instant(spark):
    rows = invented_trips()
    spans = [(r[0], r[1]) for r in rows if r[0] and r[1] and r[1] > r[0]]
    expected = {}
    for day in {b.date() for b, _ in spans}:
        midnight = datetime.combine(day, datetime.min.time())
        instants = sorted({midnight, *(b for b, _ in spans if b.date() == day)})
        levels = [(sum(b <= t < e for b, e in spans), t) for t in instants]
        peak = max(n for n, _ in levels)
        expected[day] = (peak, next(t for n, t in levels if n == peak))
    found = peak_trips_under_way(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.day: (r.peak, r.peak_at) for r in found} == expected


def test_travel_times_are_exact_medians(spark):
    rows, minutes, fares = invented_trips(), defaultdict(list), defaultdict(list)
    for begin, end, *pair, fare, _ in rows:
        if begin and end and end > begin and pair[1] and pair[3]:
            minutes[tuple(pair)].append((end - begin).total_seconds() / 60)
            fares[tuple(pair)] += [fare] if fare is not None else []
    found = zone_travel_times(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == {
        pair: (len(m), median(m), median(fares[pair]) if fares[pair] else None) for pair, m in minutes.items()
    }


def test_revenue_follows_the_calendar(spark):
    rows, days = invented_trips(), defaultdict(list)
    for r in rows:
        if r[0]:
            days[r[0].date()].append(r[7] or 0.0)
    revenue = {d: sum(x) for d, x in days.items()}
    assert date(2012, 2, 29) in days and date(2013, 2, 28) in days
    found = daily_revenue_trend(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.day: r.trips for r in found} == {d: len(x) for d, x in days.items()}
    for r in found:
        week = sum(revenue.get(r.day - timedelta(days=i), 0) for i in range(7))
        year_ago = None if (r.day.month, r.day.day) == (2, 29) else revenue.get(r.day.replace(year=r.day.year - 1))
        assert abs(r.revenue_7_days - week) < 1e-6
        assert (r.revenue_year_ago is None) == (year_ago is None) and abs((r.revenue_year_ago or 0) - (year_ago or 0)) < 1e-6
