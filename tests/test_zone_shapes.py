"""Files saved from server blocks, and zones of coordinates against a test of every point with every shape."""

import io
import os
import re
import zipfile
from collections import Counter

from faresight.jobs import files
from faresight.operators.zone_shapes import with_coordinate_zones
from faresight.sources import fetch
from faresight.sources.trips import canonical_trips, read_zones


def test_blocks_become_files_and_bad_ones_leave_nothing(spark, tmp_path):
    # Made-up files: one in three blocks, one cut short, one empty, one error page; "gone" has no blocks.
    blocks = [(3, "a", 2, b"ef"), (1, "a", 3, b"h\na"), (2, "a", 1, b"c"), (4, "short", 9, b"x"), (5, "empty", 0, b""), (6, "page", 8, b"<xml/>\n\n"), (7, "other", 1, b"z")]
    table = spark.createDataFrame(blocks, "block_id long, url string, announced_bytes long, body binary").repartition(3)
    manifest = fetch.side_manifest(spark, {n: n for n in ("a", "short", "empty", "page", "gone")}, f"file://{tmp_path}/saved")
    found = {r.url: (r.http_status, r.size_bytes, r.error) for r in fetch.fetch_blocks(table, manifest, f"{tmp_path}/status").collect()}
    assert found == {
        "a": (200, 6, None), "short": (200, 1, "cut short: 1 of 9 bytes arrived"), "empty": (200, 0, "empty file"),
        "page": (200, 8, "error page instead of data"), "gone": (404, 0, "http status 404"),
    }
    assert os.listdir(tmp_path / "saved") == ["a"] and (tmp_path / "saved" / "a").read_bytes() == b"h\nacef"


def test_fetched_months_equal_the_server_files(spark, sf_tiny, tmp_path):
    found = files.fetch_trip_files(spark, sf_tiny, f"file://{tmp_path}").collect()
    assert len(found) == 108 and any(r.error for r in found)
    bodies = {}
    for r in spark.read.parquet(f"{sf_tiny}/remote_blocks.parquet").orderBy("block_id").collect():
        bodies[r.url] = bodies.get(r.url, b"") + r.body
    for r in found:
        path = r.dest.removeprefix("file://")
        assert os.path.exists(path) == (r.error is None)
        assert r.error or open(path, "rb").read() == bodies[r.url]


def holds(ring, x, y):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:], strict=False):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


def test_zones_equal_a_test_of_every_shape(spark, sf_tiny):
    found = files.zone_coordinate_trips(spark, sf_tiny)
    trips = canonical_trips(spark, sf_tiny)
    assert found.schema == trips.schema
    body = b"".join(r.body for r in spark.read.parquet(f"{sf_tiny}/remote_blocks.parquet").where("url like '%taxi_zones.zip'").orderBy("block_id").collect())
    text = zipfile.ZipFile(io.BytesIO(body)).read("taxi_zones.txt").decode()
    shapes = {int(line.split(";")[0]): [tuple(map(float, p)) for p in re.findall(r"(-?[\d.]+) (-?[\d.]+)", line)] for line in text.splitlines()[1:]}
    names = {}
    for r in read_zones(spark, sf_tiny).collect():
        names.setdefault(r.LocationID, []).append((r.Borough, r.Zone))

    def zones(x, y):
        inside = [i for i, ring in shapes.items() if x is not None and y is not None and holds(ring, x, y)]
        return names.get(min(inside), [(None, None)]) if inside else [(None, None)]

    expected = Counter()
    for r in trips.collect():
        old = r.year * 12 + r.month <= 2016 * 12 + 6
        for pickup in zones(r.PickupLongitude, r.PickupLatitude) if old else [(r.PickupBorough, r.PickupZone)]:
            for dropoff in zones(r.DropOffLongitude, r.DropOffLatitude) if old else [(r.DropOffBorough, r.DropOffZone)]:
                expected[str((*r[:7], *pickup, *dropoff, *r[11:]))] += 1
    assert Counter(str(tuple(r)) for r in found.collect()) == expected
    assert sum(1 for r in found.where("year < 2015 and PickupZone is not null").take(5)) == 5


def test_holes_in_the_grid_and_odd_points(spark, sf_tiny):
    shapes = spark.createDataFrame([(1, [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.5, 0.5), (0.0, 1.0), (0.0, 0.0)])], "zone int, ring array<struct<x double, y double>>")
    zones = spark.createDataFrame([(1, "B", "one"), (1, "B", "again")], "LocationID int, Borough string, Zone string")
    points = [(0.5, 0.4), (0.5, 0.6), (float("nan"), 0.1), (1e300, 0.1), (None, 0.1), (0.01, 0.99)]
    like = canonical_trips(spark, sf_tiny).schema
    made = spark.createDataFrame([(*p, 2010, 1) for p in points], "PickupLongitude double, PickupLatitude double, year int, month int")
    trips = made.selectExpr(*(f.name if f.name in made.columns else f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in like))
    rows = with_coordinate_zones(trips, shapes, zones, 0.1).select("PickupLongitude", "PickupZone").collect()
    assert Counter(r.PickupZone for r in rows) == {None: 4, "one": 2, "again": 2}
