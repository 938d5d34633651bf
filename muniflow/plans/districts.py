"""District reload: numbered district polygons from shapefile records.

Each record of each shapefile becomes one district.  Ids are positions in
(file, record) order, because streets refer to districts by these ids; the
address reload therefore always runs after this job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.functions import geometry as G
from muniflow.functions.text import decode_latin1
from muniflow.operators.ids import assign_ids
from muniflow.operators.spatial import polygon_adjacency
from muniflow.sources.tables import read_table


def district_table(records: DataFrame) -> DataFrame:
    """``id, name, geom`` for every shapefile record (``source_file, record_no, bezeich, rings``).

    The name is decoded from ISO-8859-1 unchanged; the rings are grouped into
    polygons by orientation (clockwise outer rings, counter-clockwise holes) and
    stamped with SRID 25833.  A record without a shape keeps a null geometry.
    """
    numbered = assign_ids(records.select("source_file", "record_no", "bezeich", "rings"),
                          [F.col("source_file").asc(), F.col("record_no").asc()])
    # Shaped after the numbering, so that jobs which only use the names build no polygons.
    return numbered.select(
        "id", decode_latin1(F.col("bezeich")).alias("name"),
        F.when(F.col("rings").isNotNull(), G.multipolygon(G.rings_to_polygons(F.col("rings")))).alias("geom"),
        "source_file")


def import_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """District table as the district reload writes it to every target."""
    return district_table(read_table(spark, base_dir, "district_records")).select("id", "name", "geom")


def district_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area, polygon, hole and vertex counts of every district."""
    d = import_districts(spark, base_dir)
    polys = F.col("geom.polygons")
    return d.select(
        "id", "name",
        F.when(F.col("geom").isNotNull(), G.multipolygon_area(polys)).alias("area"),
        G.count_polygons(polys).cast("int").alias("polygons"),
        G.count_holes(polys).cast("int").alias("holes"),
        G.count_vertices(polys).cast("int").alias("vertices"),
    )


def district_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """District names held by two or more records, which makes the name join ambiguous."""
    d = district_table(read_table(spark, base_dir, "district_records"))
    return d.groupBy("name").agg(
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.countDistinct("source_file").cast("long").alias("files"),
    ).filter(F.size("ids") >= 2)


def district_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of districts whose closed regions touch or overlap."""

    return polygon_adjacency(import_districts(spark, base_dir))
