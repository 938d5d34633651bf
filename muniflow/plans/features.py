"""Feature-service jobs: service errors, features, polygons, the service boundary
and the office reports that do not touch the stored office table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muniflow.functions import geometry as G
from muniflow.functions.text import leading_int
from muniflow.sources import gml
from muniflow.sources.tables import read_table

FEATURE_COLUMNS = ("source_file", "feature_no", "typename", "gml_id", "schluessel", "zugehoerig",
                   "kennung", "gen", "geom")


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wfs_responses")


def check_service_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses that report a service error instead of features."""
    return gml.check_service_errors(_responses(spark, base_dir))


def scan_gml_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per feature of every valid response, with attributes and polygons."""
    return gml.scan_gml_features(_responses(spark, base_dir)).select(*FEATURE_COLUMNS)


def gml_polygon_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ring vertex of every feature polygon."""
    f = gml.scan_gml_features(_responses(spark, base_dir))
    polys = f.select("source_file", "feature_no", F.posexplode("geom.polygons").alias("p", "poly"))
    rings = polys.select("source_file", "feature_no", "p", F.posexplode("poly").alias("r", "ring"))
    verts = rings.select("source_file", "feature_no", "p", "r", F.posexplode("ring").alias("v", "pt"))
    return verts.select(
        "source_file", "feature_no", (F.col("p") + 1).cast("int").alias("polygon_no"),
        F.col("r").cast("int").alias("ring_no"), (F.col("v") + 1).cast("int").alias("vertex_no"),
        F.col("pt.x").alias("x"), F.col("pt.y").alias("y"))


def offices(responses: DataFrame) -> DataFrame:
    """Office features (``dvg:aemter``) of valid responses with their geometry."""
    return gml.scan_gml_features(responses).filter(F.col("typename") == "dvg:aemter")


def feature_multipolygons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each office feature's own polygons as one multipolygon, features without polygons kept."""
    f = offices(_responses(spark, base_dir))
    polys = F.col("geom.polygons")
    return f.select("source_file", "feature_no", "geom",
                    G.count_polygons(polys).cast("int").alias("polygon_count"),
                    F.aggregate(polys, F.lit(0), lambda a, p: a + F.size(p)).cast("int").alias("ring_count"))


def filter_by_keys(features: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Features whose ``column`` text equals one of ``keys`` exactly; an empty key list is an error."""
    keys = list(keys)
    if not keys:
        raise ValueError("the key list must not be empty")
    return features.filter(F.col(column).isin(keys))


def filter_features_by_keys(spark: SparkSession, base_dir: str, typename: str = "dvg:aemter",
                            column: str = "zugehoerig", keys: Sequence[str] = ("17072",)) -> DataFrame:
    """Features of one level whose key or parent county is in ``keys``."""
    f = gml.scan_gml_features(_responses(spark, base_dir), with_geometry=False).filter(
        F.col("typename") == typename)
    return filter_by_keys(f, column, keys).select(
        "source_file", "feature_no", "schluessel", "zugehoerig", "kennung", "gen")


def first_n(features: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` features by (source_file, feature_no), ranked; all when ``n`` is None.

    The cap is a bounded top-n (``TakeOrderedAndProject``); only the kept ``n``
    rows are ranked by the window.
    """
    order = [F.col("source_file").asc(), F.col("feature_no").asc()]
    kept = features.orderBy(*order).limit(n) if n is not None else features
    return kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_n_features(spark: SparkSession, base_dir: str, n: int = 500) -> DataFrame:
    """Kept office features of county 17072 capped at ``n`` in document order."""
    kept = filter_features_by_keys(spark, base_dir)
    return first_n(kept, n).select("rank", "source_file", "feature_no", "schluessel", "zugehoerig")


def office_key(zugehoerig: Column, schluessel: Column) -> Column:
    """County followed by the office number zero-padded to four digits, as a number.

    The office number is the leading digits of the key after optional blanks
    and sign, 0 when there are none.  Null when the county is missing or empty.
    """
    digits = F.regexp_extract(schluessel, r"^\s*[+-]?(\d+)", 1)
    office = F.coalesce(F.when(digits != "", digits.try_cast("long")), F.lit(0).cast("long"))
    text = F.concat(zugehoerig, F.format_string("%04d", office))
    return F.when(zugehoerig.isNotNull() & (zugehoerig != ""), leading_int(text))


def display_name(kennung: Column, gen: Column) -> Column:
    """Kind and name joined by one space; a missing part reads as empty, the space stays."""
    return F.concat(F.coalesce(kennung, F.lit("")), F.lit(" "), F.coalesce(gen, F.lit("")))


def with_office_keys(features: DataFrame) -> DataFrame:
    return features.withColumn("key", office_key(F.col("zugehoerig"), F.col("schluessel"))) \
        .withColumn("name", display_name(F.col("kennung"), F.col("gen")))


def office_keys_and_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored composite key and display name of every office feature."""
    f = gml.scan_gml_features(_responses(spark, base_dir), with_geometry=False).filter(
        F.col("typename") == "dvg:aemter")
    return with_office_keys(f).select("source_file", "feature_no", "key", "name")


def boundary_features(responses: DataFrame, typename: str = "dvg:kreise", keys: Sequence[str] = ("17072",)) -> DataFrame:
    """The features whose polygons form the service boundary."""
    typed = responses.filter(F.col("typename") == typename)
    feats = gml.scan_gml_features(typed).filter(F.col("typename") == typename)
    return filter_by_keys(feats.withColumn("_key", F.regexp_replace("schluessel", r"^\s+|\s+$", "")), "_key", keys)


def boundary(responses: DataFrame, typename: str = "dvg:kreise", keys: Sequence[str] = ("17072",),
             limit: int | None = None) -> DataFrame:
    """The one-row service boundary: ``id, geom`` and the number of kept ``features``.

    All polygons of the kept features are gathered in (file, feature, polygon)
    order into one multipolygon with id 1; touching or repeated polygons stay
    separate.  The row raises an error when no polygon is kept, so nothing is
    written.  The result is one row by definition, so its size is that of the
    boundary itself.
    """
    kept = boundary_features(responses, typename, keys)
    if limit is not None:
        kept = first_n(kept, limit).drop("rank")
    gathered = kept.agg(
        F.count(F.lit(1)).cast("long").alias("features"),
        F.sort_array(F.collect_list(F.struct("source_file", "feature_no", F.col("geom.polygons").alias("polys"))))
        .alias("parts"))
    polygons = F.flatten(F.transform("parts", lambda s: s["polys"]))
    return gathered.select(
        F.lit(1).cast("int").alias("id"),
        F.when(F.size(polygons) > 0, G.multipolygon(polygons)).otherwise(
            F.raise_error(F.lit("no polygon matches the boundary keys")).cast(G.MULTIPOLYGON_TYPE)).alias("geom"),
        "features")


def import_boundary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service boundary of county 17072 from the saved county responses."""
    return boundary(_responses(spark, base_dir)).select("id", "geom")


def boundary_shape_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parts, holes, vertices and area of the boundary the import would write."""
    polys = F.col("geom.polygons")
    return boundary(_responses(spark, base_dir)).select(
        "features",
        G.count_polygons(polys).cast("int").alias("polygons"),
        G.count_holes(polys).cast("int").alias("holes"),
        G.count_vertices(polys).cast("long").alias("vertices"),
        G.multipolygon_area(polys).alias("area"))


def _office_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    f = offices(_responses(spark, base_dir)).filter(
        F.col("zugehoerig").isNotNull() & (F.col("zugehoerig") != ""))
    return with_office_keys(f)


def office_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recently fetched version of every office key, with its version count."""
    v = _office_versions(spark, base_dir)
    best = F.max(F.struct("fetched_at", "source_file", "feature_no", "name",
                          F.size("geom.polygons").alias("polygons"))).alias("b")
    return v.groupBy("key").agg(best, F.count(F.lit(1)).cast("long").alias("versions")).select(
        "key", "b.source_file", "b.feature_no", "b.fetched_at", "b.name", "versions",
        F.col("b.polygons").cast("int").alias("polygons"))


def office_renames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display-name changes between consecutive fetches of the same office."""
    v = _office_versions(spark, base_dir).select("key", "source_file", "feature_no", "fetched_at", "name")
    w = Window.partitionBy("key").orderBy("fetched_at", "source_file", "feature_no")
    p = v.select("*", F.lag("name").over(w).alias("from_name"), F.lag("fetched_at").over(w).alias("from_fetched_at"),
                 F.lag("feature_no").over(w).alias("_prev"))
    changed = p.filter(F.col("_prev").isNotNull() & ~F.col("name").eqNullSafe(F.col("from_name")))
    def norm(c: Column) -> Column:
        return F.lower(F.trim(c))

    return changed.select(
        "key", F.col("source_file").alias("to_file"), F.col("feature_no").alias("to_feature_no"),
        "from_name", F.col("name").alias("to_name"), "from_fetched_at",
        F.col("fetched_at").alias("to_fetched_at"),
        (norm(F.col("from_name")) == norm(F.col("name"))).alias("case_only"))
