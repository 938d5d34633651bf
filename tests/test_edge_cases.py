"""Inputs at the edge of what the jobs accept: large rings, touching holes, far points, replaced files."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from muniflow.functions import geometry as G
from muniflow.functions.text import xml_unescape
from muniflow.plans.categories import category_file_changes
from muniflow.sources.gml import feature_polygons
from muniflow.sources.tables import read_table

RINGS = "r array<array<struct<x:double,y:double>>>"


def polygons_of(spark, *rings):
    row = [[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]
    found = spark.createDataFrame([(row,)], RINGS).select(G.rings_to_polygons(F.col("r"))).first()[0]
    return [[[(v.x, v.y) for v in r] for r in p] for p in found]


def test_island_that_touches_a_hole_does_not_take_it(spark):
    outer = [(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)]
    hole = [(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)]
    island = [(4, 4), (4, 3), (3, 3), (3, 4), (4, 4)]
    assert [len(p) for p in polygons_of(spark, island, outer, hole)] == [1, 2]


def test_hole_with_all_vertices_on_its_ring(spark):
    outer = [(0, 0), (0, 5), (0, 10), (5, 10), (10, 10), (10, 5), (10, 0), (5, 0), (0, 0)]
    hole = [(5, 0), (10, 5), (5, 10), (0, 5), (5, 0)]
    assert [len(p) for p in polygons_of(spark, outer, hole)] == [2]


def test_many_rings(spark):
    outers = [[(i, 0), (i, 9), (i + 9, 9), (i + 9, 0), (i, 0)] for i in range(0, 2500, 10)]
    holes = [[(r[0][0] + 2, 2), (r[0][0] + 3, 2), (r[0][0] + 3, 3), (r[0][0] + 2, 2)] for r in outers]
    assert [len(p) for p in polygons_of(spark, *outers, *holes)] == [2] * 250


def polygon(content):
    return f"<gml:Polygon><gml:exterior><gml:LinearRing>{content}</gml:LinearRing></gml:exterior></gml:Polygon>"


def test_ring_of_many_vertices(spark):
    text = polygon("<gml:posList>" + " ".join(f"{i} {i + 1}" for i in range(50_000)) + "</gml:posList>")
    ring = spark.createDataFrame([(text,)], "t string").select(feature_polygons(F.col("t"))[0][0].alias("r"))
    assert ring.select(F.size("r"), F.col("r")[49_999]["y"]).first()[:] == (50_000, 50_000.0)


def test_other_coordinate_forms_fail(spark):
    text = polygon("<gml:pos>1 2</gml:pos>")
    with pytest.raises(PySparkException, match="posList"):
        spark.createDataFrame([(text,)], "t string").select(feature_polygons(F.col("t"))).collect()


def test_entities_are_decoded_once(spark):
    texts = ["&#38;amp;", "&amp;lt;", "a &lt; b &amp; c", "plain", "&#xE9;", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(xml_unescape(F.col("t")))
    assert [r[0] for r in got.collect()] == ["&amp;", "&lt;", "a < b & c", "plain", "é", None]


def test_changes_of_a_file_without_subcategories(spark, data_dir, tmp_folder):
    rows = read_table(spark, f"{data_dir}/sf0.001", "category_rows")
    source = rows.select("source_file").first()[0]
    one = rows.filter(F.col("source_file") == source)
    empty = one.orderBy("line_no").limit(1).withColumn("source_file", F.lit("t/2"))
    one.withColumn("source_file", F.lit("t/1")).unionByName(empty).unionByName(
        one.withColumn("source_file", F.lit("t/3"))).write.parquet(f"{tmp_folder}/category_rows.parquet")
    got = category_file_changes(spark, tmp_folder).groupBy("old_file", "new_file", "change").count().collect()
    counts = {tuple(r)[:3]: r["count"] for r in got}
    assert set(counts) == {("t/1", "t/2", "removed"), ("t/2", "t/3", "added")} and len(set(counts.values())) == 1
