"""Zones of trips that have only coordinates, found from the zones' shapes.

Each shape is cut into cells of a grid. Trips are joined with cells by key, so
no trip is compared with all shapes. A cell that lies wholly in a shape settles
the zone; only in cells on a border is the exact position tested, against the
few edges that matter there.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators.decode import broadcast_if_small

#: Side of a grid cell in degrees, some hundred metres.
CELL = 0.005
#: Edges in all cells up to which the grid is sent to every task.
MOST_SENT_EDGES = 1_000_000
LAST_COORDINATE_MONTH = 2016 * 12 + 6
CELLS = "cell_x long, cell_y long, zone int, edges array<struct<x1 double, y1 double, x2 double, y2 double>>"


def read_shapes(spark: SparkSession, archive: str, member: str = "taxi_zones.txt") -> DataFrame:
    """(zone, ring) from the archive's file of ``id;POLYGON((longitude latitude, ...))`` lines behind a header."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as files, files.open(member) as text:
                    yield pa.record_batch({"line": io.TextIOWrapper(text, "utf-8").read().splitlines()[1:]})

    found = spark.read.format("binaryFile").load(archive).select("content").mapInArrow(lines, "line string")
    point = r"(-?[0-9.]+)\s+(-?[0-9.]+)"
    sides = [F.transform(F.regexp_extract_all("line", F.lit(point), F.lit(i)), lambda x: x.cast("double")) for i in (1, 2)]
    ring = F.zip_with(*sides, lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    return found.select(F.split_part("line", F.lit(";"), F.lit(1)).try_cast("int").alias("zone"), ring.alias("ring")).where("zone is not null and size(ring) > 2")


def _inside(x: np.ndarray, y: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Whether a line from each point to the right crosses the edges an odd number of times."""
    x1, y1, x2, y2 = edges.T[:, :, None]
    crossed = (y1 > y) != (y2 > y)
    at = x1 + (y - y1) * (x2 - x1) / np.where(crossed, y2 - y1, 1)
    return (crossed & (x < at)).sum(axis=0) % 2 == 1


def _cells_of(zone: int, ring: list[dict], cell: float) -> Iterator[dict]:
    """The cells that a shape covers or touches; one that it covers has no edges."""
    points = np.array([(p["x"], p["y"]) for p in ring])
    edges = np.concatenate((points, np.roll(points, -1, axis=0)), axis=1)
    low, high = np.floor(points.min(axis=0) / cell).astype(int), np.floor(points.max(axis=0) / cell).astype(int)
    tops, bottoms = np.maximum(edges[:, 1], edges[:, 3]), np.minimum(edges[:, 1], edges[:, 3])
    rights, lefts = np.maximum(edges[:, 0], edges[:, 2]), np.minimum(edges[:, 0], edges[:, 2])
    for i in range(low[0], high[0] + 1):
        for j in range(low[1], high[1] + 1):
            level = (tops >= j * cell) & (bottoms <= (j + 1) * cell) & (rights >= i * cell)
            if (level & (lefts <= (i + 1) * cell)).any():
                yield {"cell_x": i, "cell_y": j, "zone": zone, "edges": [dict(zip(("x1", "y1", "x2", "y2"), e, strict=True)) for e in edges[level].tolist()]}
            elif _inside(np.array([(i + 0.5) * cell]), np.array([(j + 0.5) * cell]), edges)[0]:
                yield {"cell_x": i, "cell_y": j, "zone": zone, "edges": None}


def shape_grid(shapes: DataFrame, cell: float = CELL) -> DataFrame:
    """(cell_x, cell_y, zones): for each grid cell the shapes in it, with the edges to test where a border runs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for zone, ring in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield pa.RecordBatch.from_pylist(list(_cells_of(zone, ring, cell)), schema=schema)

    edge = pa.struct([(n, pa.float64()) for n in ("x1", "y1", "x2", "y2")])
    schema = pa.schema([("cell_x", pa.int64()), ("cell_y", pa.int64()), ("zone", pa.int32()), ("edges", pa.list_(edge))])
    cells = shapes.select("zone", "ring").mapInArrow(cut, CELLS)
    return cells.groupBy("cell_x", "cell_y").agg(F.collect_list(F.struct("zone", "edges")).alias("zones"))


def _zone_at(x: Column, y: Column, zones: Column) -> Column:
    """The smallest zone among those of a cell that holds the point."""

    def crosses(edge: Column) -> Column:
        at = edge["x1"] + (y - edge["y1"]) * (edge["x2"] - edge["x1"]) / (edge["y2"] - edge["y1"])
        return F.when((edge["y1"] > y) != (edge["y2"] > y), x < at).otherwise(False)

    holds = F.filter(zones, lambda z: z["edges"].isNull() | (F.size(F.filter(z["edges"], crosses)) % 2 == 1))
    return F.array_min(F.transform(holds, lambda z: z["zone"]))


def with_coordinate_zones(trips: DataFrame, shapes: DataFrame, zones: DataFrame, cell: float = CELL) -> DataFrame:
    """The canonical trips, with zones found from the coordinates of those of months up to June 2016.

    A point that is incomplete or in no shape, or whose shape has no row in
    ``zones``, gives nulls; a zone that is listed several times gives as many
    rows. Later trips keep the zones they have.
    """
    grid = shape_grid(shapes, cell)
    n_edges = grid.agg(F.sum(F.aggregate("zones", F.lit(0), lambda n, z: n + F.greatest(F.size(z["edges"]), F.lit(1))))).first()[0]
    grid = F.broadcast(grid) if (n_edges or 0) <= MOST_SENT_EDGES else grid
    by_point = F.col("year") * 12 + F.col("month") <= LAST_COORDINATE_MONTH
    found = trips
    for end in ("Pickup", "DropOff"):
        x, y = F.col(f"{end}Longitude"), F.col(f"{end}Latitude")
        cells = grid.select(F.col("cell_x").alias("_x"), F.col("cell_y").alias("_y"), F.col("zones").alias("_zones"))
        places = [F.when(by_point & x.isNotNull() & y.isNotNull(), F.floor(v / cell)) for v in (x, y)]
        found = found.join(cells, (places[0] == F.col("_x")) & (places[1] == F.col("_y")), "left")
        found = found.withColumn("_zone", _zone_at(x, y, F.col("_zones"))).drop("_x", "_y", "_zones")
        names = broadcast_if_small(zones.select(F.col("LocationID").alias("_id"), F.col("Borough").alias("_borough"), F.col("Zone").alias("_name")))
        found = found.join(names, F.col("_zone") == F.col("_id"), "left")
        for column, new in ((f"{end}Borough", "_borough"), (f"{end}Zone", "_name")):
            found = found.withColumn(column, F.when(by_point, F.col(new)).otherwise(F.col(column)))
        found = found.drop("_zone", "_id", "_borough", "_name")
    return found.select(*trips.columns)
