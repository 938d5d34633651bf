"""Column expressions: text rules, numbers, keys, XML text and planar geometry."""

import math
import random
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muniflow.functions import geometry as G
from muniflow.functions import text as X
from muniflow.functions import wkt as W


def _eval(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_group_keys(spark):
    names = ["Amt für Umwelt, Abfall", "Tiefbau / Straßen", "ÄÖÜ ß", "_a__b_", "Straßenbau  Nord"]
    assert _eval(spark, X.group_key, names) == [
        "amt_fuer_umwelt_abfall", "tiefbau_strassen", "aeoeue_ss", "_a_b_", "strassenbau_nord"]


def test_strip_keeps_no_break_space(spark):
    assert _eval(spark, X.strip_ascii, [" \ta \r\n", None, "\x00b\x0b"]) == ["a ", None, "b"]


def test_clean_text(spark):
    assert _eval(spark, lambda c: X.clean_text(c, "keine"), [None, "", " ", " x "]) == ["keine", "keine", "", "x"]


def test_decimal_comma(spark):
    got = _eval(spark, X.parse_decimal_comma, ["33311000,500", " 5998000,250 ", "12a", "", None, "-1,5"])
    assert got == [33311000.5, 5998000.25, None, None, None, -1.5]


def test_strict_house_numbers(spark):
    got = _eval(spark, X.is_strict_int, ["12", " 12 ", "+3", "12a", "", "99999999999", "3-5"])
    assert got == [True, True, True, False, False, False, False]


def test_leading_int(spark):
    assert _eval(spark, X.leading_int, [" 101", "0042x", "abc", None, "-7"]) == [101, 42, 0, 0, -7]


def test_xml_unescape(spark):
    got = _eval(spark, X.xml_unescape, ["A &amp; B", "&lt;x&gt;", "&#233;&#xE9;", "&amp;lt;"])
    assert got == ["A & B", "<x>", "éé", "&lt;"]


def _ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


RING_SCHEMA = "v array<struct<x:double,y:double>>"


def test_ring_area_sign(spark):
    cw = _ring((0, 0), (0, 2), (2, 2), (2, 0), (0, 0))
    ccw = list(reversed(cw))
    got = _eval(spark, G.ring_signed_area, [cw, ccw, _ring((0, 0), (0, 2), (2, 2), (2, 0))], RING_SCHEMA)
    assert got == [-4.0, 4.0, -4.0]


@pytest.mark.parametrize("px,py,expected", [(1, 1, 1), (0, 1, 0), (2, 2, 0), (3, 1, -1), (1, 2.0000001, -1)])
def test_ring_locate(spark, px, py, expected):
    square = _ring((0, 0), (0, 2), (2, 2), (2, 0), (0, 0))
    df = spark.createDataFrame([(square, float(px), float(py))], f"{RING_SCHEMA}, x double, y double")
    assert df.select(G.ring_locate(F.col("x"), F.col("y"), F.col("v"))).first()[0] == expected


def test_polygon_with_hole(spark):
    outer = _ring((0, 0), (0, 10), (10, 10), (10, 0), (0, 0))
    hole = _ring((4, 4), (6, 4), (6, 6), (4, 6), (4, 4))
    df = spark.createDataFrame([([[outer, hole]],)], "p array<array<array<struct<x:double,y:double>>>>")
    row = df.select(
        G.multipolygon_area(F.col("p")).alias("a"),
        G.multipolygon_contains(F.lit(5.0), F.lit(5.0), F.col("p")).alias("in_hole"),
        G.multipolygon_contains(F.lit(4.0), F.lit(5.0), F.col("p")).alias("on_hole_edge"),
        G.multipolygon_contains(F.lit(1.0), F.lit(1.0), F.col("p")).alias("inside"),
        G.count_holes(F.col("p")).alias("holes"), G.count_vertices(F.col("p")).alias("v")).first()
    assert (row.a, row.in_hole, row.on_hole_edge, row.inside, row.holes, row.v) == (96.0, False, True, True, 1, 10)


def test_rings_to_polygons_assigns_holes_to_smallest_container(spark):
    big = _ring((0, 0), (0, 100), (100, 100), (100, 0), (0, 0))
    hole = list(reversed(_ring((10, 10), (10, 90), (90, 90), (90, 10), (10, 10))))
    island = _ring((40, 40), (40, 60), (60, 60), (60, 40), (40, 40))
    lake = list(reversed(_ring((45, 45), (45, 55), (55, 55), (55, 45), (45, 45))))
    other = _ring((200, 0), (200, 10), (210, 10), (210, 0), (200, 0))
    df = spark.createDataFrame([([big, hole, island, lake, other],)], "r array<array<struct<x:double,y:double>>>")
    polys = df.select(G.rings_to_polygons(F.col("r"))).first()[0]
    assert [[ring[0].x for ring in p] for p in polys] == [[0.0, 10.0], [40.0, 45.0], [200.0]]


def test_line_length(spark):
    df = spark.createDataFrame([(_ring((0, 0), (3, 4), (3, 4), (6, 8)),), (_ring((1, 1)),)], RING_SCHEMA)
    assert [r[0] for r in df.select(G.line_length(F.col("v"))).collect()] == [10.0, 0.0]


def test_ewkt(spark):
    outer = _ring((311000.5, 5998000.25), (0.1, 2), (1e22, -3), (311000.5, 5998000.25))
    df = spark.createDataFrame(
        [({"srid": 25833, "polygons": [[outer]]},), ({"srid": 25833, "polygons": []},), (None,)],
        f"g {G.MULTIPOLYGON_TYPE.simpleString()}")
    got = [r[0] for r in df.select(W.ewkt_multipolygon(F.col("g"))).collect()]
    assert got[0] == ("SRID=25833;MULTIPOLYGON(((311000.5 5998000.25,0.1 2,10000000000000000000000 -3,"
                      "311000.5 5998000.25)))")
    assert got[1:] == ["SRID=25833;MULTIPOLYGON EMPTY", None]
    assert math.isclose(float("10000000000000000000000"), 1e22)


def test_shortest_decimals_equal_python(spark):
    rng = random.Random(4)
    values = [0.0012345678901234567, 311000.5, 5998000.25, 1e-7, 3.3311e7, 2e23, 1e22, 5e-324, 1.7976931348623157e308, -0.5, 0.0, 100.0, 2.0**-44, 0.1 + 0.2]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-12, 12) for _ in range(3000)] + [round(rng.uniform(0, 1e7), rng.randint(0, 9)) for _ in range(500)]
    got = _eval(spark, W.shortest_decimal, values, "v double")
    want = [format(Decimal(repr(v)), "f").removesuffix(".0") for v in values]
    assert got == want


def test_geometry_text_reads_back(spark):
    line = [(25833, [(1.5, 2.0), (0.0012345678901234567, -3e9)]), (25833, []), None]
    shapes = [(25833, [[[(0.0, 0.0), (1.0, 2.5), (0.0, 0.0)], [(0.1, 0.2)]], [[(5.0, 5.0)]]]), (4326, []), (25833, [[[]]]), None]
    for kind, write, values in ((G.LINE_TYPE, W.ewkt_line, line), (G.MULTIPOLYGON_TYPE, W.ewkt_multipolygon, shapes),
                                (G.POINT_TYPE, W.ewkt_point, [(25833, 311000.5, 5998000.25), None])):
        df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("g", kind)]))
        rows = df.select("g", W.parse_ewkt(write(F.col("g")), kind).alias("back")).collect()
        assert [r.back for r in rows] == [r.g for r in rows]


def test_xml_documents_lose_comments_and_cdata(spark):
    got = _eval(spark, lambda c: X.xml_unescape(X.plain_xml(c)), ["a<!-- <b> -->c", "<![CDATA[<x> & &amp;]]>&amp;<![CDATA[<!-- y -->]]>", None, "]]>"])
    assert got == ["ac", "<x> & &amp;&<!-- y -->", None, "]]>"]


def test_geometry_texts_are_made_in_parts():
    lines = pa.array([[{"x": float(i), "y": 0.5}] * i for i in range(6)] + [None], pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
    whole = ["(" + ",".join([f"{i} 0.5"] * i) + ")" for i in range(6)] + [None]
    for vertices in (1, 4, 100):
        assert W._texts_in_parts(lines, vertices).to_pylist() == whole
