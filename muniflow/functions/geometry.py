"""Planar geometry as Spark column expressions.

Geometries are plain structs so that they stay inside Spark's code-generated
expressions:

* point: ``struct<srid:int, x:double, y:double>``
* line: ``struct<srid:int, points:array<struct<x:double, y:double>>>``
* multipolygon: ``struct<srid:int, polygons:array<array<array<struct<x,y>>>>>``
  (polygon, ring, vertex; the outer ring comes first in each polygon)

All coordinates are metres in ETRS89 / UTM zone 33N, SRID 25833; nothing is
reprojected.  Every function works on whole arrays with higher-order functions
(``transform``, ``aggregate``, ``filter``, ``exists``), never with Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muniflow.functions.binding import let

SRID = 25833

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(VERTEX)
POLYGON = T.ArrayType(RING)
POINT_TYPE = T.StructType([
    T.StructField("srid", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])
LINE_TYPE = T.StructType([
    T.StructField("srid", T.IntegerType()),
    T.StructField("points", T.ArrayType(VERTEX)),
])
MULTIPOLYGON_TYPE = T.StructType([
    T.StructField("srid", T.IntegerType()),
    T.StructField("polygons", T.ArrayType(POLYGON)),
])


def make_point(x: Column, y: Column, srid: int = SRID) -> Column:
    """Point from two doubles; null when either coordinate is null."""
    return F.when(x.isNotNull() & y.isNotNull(),
                  F.struct(F.lit(srid).cast("int").alias("srid"), x.alias("x"), y.alias("y")))


def multipolygon(polygons: Column, srid: int = SRID) -> Column:
    return F.struct(F.lit(srid).cast("int").alias("srid"), polygons.alias("polygons"))


def set_srid(geom: Column, srid: int = SRID) -> Column:
    """Stamp an SRID on a geometry struct; coordinates are unchanged."""
    return F.when(geom.isNotNull(), geom.withField("srid", F.lit(srid).cast("int")))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a ring taken as closed; negative for clockwise rings (y north)."""
    n = F.size(ring)
    x0, y0 = F.get(ring, F.lit(0))["x"], F.get(ring, F.lit(0))["y"]  # offsets keep digits that full coordinates lose

    def term(p: Column, i: Column) -> Column:
        after = ring[(i + 1) % n]
        return (p["x"] - x0) * (after["y"] - y0) - (after["x"] - x0) * (p["y"] - y0)

    return _sum(F.transform(ring, term)) / 2.0


def polygon_area(polygon: Column) -> Column:
    """Absolute area of the outer ring minus the absolute areas of the holes."""
    ring_areas = F.transform(polygon, lambda r: F.abs(ring_signed_area(r)))
    holes = F.slice(ring_areas, 2, 1 << 30)
    return F.coalesce(F.get(ring_areas, 0), F.lit(0.0)) - _sum(holes)


def multipolygon_area(polygons: Column) -> Column:
    """Sum of :func:`polygon_area` over the polygons of a multipolygon."""
    return _sum(F.transform(polygons, polygon_area))


def _edges(ring: Column) -> Column:
    n = F.size(ring)
    return F.transform(
        ring,
        lambda a, i: F.struct(
            a["x"].alias("ax"), a["y"].alias("ay"),
            ring[(i + 1) % n]["x"].alias("bx"), ring[(i + 1) % n]["y"].alias("by"),
        ),
    )


def locate_by_edges(px: Column, py: Column, edges: Column, crossed: Column | None = None) -> Column:
    """1 when the point is strictly inside the ring of ``edges``, 0 on its boundary, -1 outside.

    Boundary tests are exact in doubles: a point is on an edge when the cross product
    is zero and it lies within the edge's box.  ``crossed`` is the number of other
    edges that a line from the point to the right crosses.
    """
    on_edge = F.exists(
        edges,
        lambda e: ((e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"]) == 0)
        & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
        & (py >= F.least(e["ay"], e["by"])) & (py <= F.greatest(e["ay"], e["by"])),
    )
    crossings = F.size(F.filter(
        edges,
        lambda e: ((e["ay"] > py) != (e["by"] > py))
        & (px < (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]),
    ))
    if crossed is not None:
        crossings = crossings + crossed
    return F.when(on_edge, F.lit(0)).when(crossings % 2 == 1, F.lit(1)).otherwise(F.lit(-1))


def ring_locate(px: Column, py: Column, ring: Column) -> Column:
    """:func:`locate_by_edges` for a ring of vertices, taken as closed."""
    return locate_by_edges(px, py, _edges(ring))


def polygon_contains(px: Column, py: Column, polygon: Column) -> Column:
    """Inside or on the outer ring and not strictly inside any hole."""
    holes = F.slice(F.concat(polygon, F.array().cast(POLYGON)), 2, 1 << 30)
    return (F.size(polygon) > 0) & (ring_locate(px, py, polygon[0]) >= 0) & F.forall(
        holes, lambda h: ring_locate(px, py, h) != 1)


def multipolygon_contains(px: Column, py: Column, polygons: Column) -> Column:
    return F.exists(polygons, lambda p: polygon_contains(px, py, p))


def _ring_contains(outer: Column, ring: Column) -> Column:
    """Whether no vertex of ``ring`` is outside ``outer`` and some part of it is strictly inside."""
    def place(x: Column, y: Column) -> Column:
        return ring_locate(x, y, outer)

    def middle(v: Column, i: Column) -> Column:
        after = F.get(ring, i + 1)
        return F.coalesce(place((v["x"] + after["x"]) / 2, (v["y"] + after["y"]) / 2), F.lit(0))

    return F.forall(ring, lambda v: place(v["x"], v["y"]) >= 0) & (
        F.exists(ring, lambda v: place(v["x"], v["y"]) > 0) | F.exists(F.transform(ring, middle), lambda m: m > 0))


def rings_to_polygons(rings: Column) -> Column:
    """Group shapefile rings into polygons.

    Each clockwise ring starts a polygon, in stored order.  Each counter-clockwise
    ring becomes a hole of the smallest clockwise ring of the same record that
    contains it; holes follow their outer ring in stored order.  A
    counter-clockwise ring that no clockwise ring contains is kept as a polygon
    of its own, after the others, so that no part of the shape is lost.
    """
    sized = F.transform(rings, lambda r, i: F.struct(r.alias("ring"), ring_signed_area(r).alias("area"), i.alias("i")))

    def assigned(all_rings: Column) -> Column:
        outers = F.filter(all_rings, lambda r: r["area"] < 0)
        holes = F.filter(all_rings, lambda r: r["area"] >= 0)
        return let(outers, lambda outer: F.struct(outer.alias("outers"), F.transform(holes, lambda h: F.struct(
            h["ring"].alias("ring"),
            F.array_min(F.transform(F.filter(outer, lambda o: _ring_contains(o["ring"], h["ring"])), lambda o: F.struct(
                F.abs(o["area"]).alias("area"), o["i"].alias("i"))))["i"].alias("owner"))).alias("holes")))

    def polygons(parts: Column) -> Column:
        return F.concat(
            F.transform(parts["outers"], lambda o: F.concat(F.array(o["ring"]), F.transform(
                F.filter(parts["holes"], lambda h: h["owner"] == o["i"]), lambda h: h["ring"]))),
            F.transform(F.filter(parts["holes"], lambda h: h["owner"].isNull()), lambda h: F.array(h["ring"])))

    return F.when(rings.isNotNull(), let(let(sized, assigned), polygons))


def bbox(polygons: Column) -> Column:
    """struct<minx, miny, maxx, maxy> over the outer rings of a multipolygon."""
    verts = F.flatten(F.transform(polygons, lambda p: p[0]))
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return F.struct(F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
                    F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"))


def grid_cells(box: Column, cell_size: float) -> Column:
    """Cells ``struct<cx, cy>`` of a square grid that a bounding box overlaps."""
    x0 = F.floor(box["minx"] / cell_size)
    x1 = F.floor(box["maxx"] / cell_size)
    y0 = F.floor(box["miny"] / cell_size)
    y1 = F.floor(box["maxy"] / cell_size)
    return F.flatten(F.transform(
        F.sequence(x0, x1),
        lambda cx: F.transform(F.sequence(y0, y1), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy"))),
    ))


def point_cell(x: Column, y: Column, cell_size: float) -> Column:
    return F.struct(F.floor(x / cell_size).alias("cx"), F.floor(y / cell_size).alias("cy"))


def line_length(points: Column) -> Column:
    """Sum of planar distances between consecutive vertices (0 for one vertex)."""
    n = F.size(points)
    steps = F.transform(
        F.slice(points, 2, 1 << 30),
        lambda p, i: F.sqrt((p["x"] - points[i]["x"]) ** 2 + (p["y"] - points[i]["y"]) ** 2),
    )
    return F.when(n <= 1, F.lit(0.0)).otherwise(_sum(steps))


def count_polygons(polygons: Column) -> Column:
    return F.coalesce(F.size(polygons), F.lit(0))


def count_holes(polygons: Column) -> Column:
    return F.coalesce(F.aggregate(polygons, F.lit(0), lambda acc, p: acc + F.size(p) - 1), F.lit(0))


def count_vertices(polygons: Column) -> Column:
    return F.coalesce(F.aggregate(
        polygons, F.lit(0),
        lambda acc, p: acc + F.aggregate(p, F.lit(0), lambda a2, r: a2 + F.size(r))), F.lit(0))
