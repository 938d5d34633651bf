"""Saved feature-service responses (WFS 1.1.0 GML) as DataFrames.

The bodies are cut into features and polygons with regular expressions over the
document text and decoded with column expressions, so parsing runs inside
Spark's generated code on every executor.  Prefixes are fixed by the service
(``dvg:`` features, ``gml:`` geometry, ``ows:`` errors); namespace URIs are not
looked at.  Coordinates must be 2-D ``gml:posList``; other coordinate forms
fail the query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.functions import geometry as G
from muniflow.functions.binding import let
from muniflow.functions.text import plain_xml, xml_unescape
from muniflow.operators.ids import assign_ids
from muniflow.sources.delimited import relative_path

FEATURE_TYPES = ("dvg:aemter", "dvg:gemeinden", "dvg:kreise")
ATTRIBUTES = ("schluessel", "zugehoerig", "kennung", "gen")

# Attributes of a start tag; their values may hold ">".
_REST = r"""(?:[^>"'/]++|"[^"]*+"|'[^']*+'|/(?!>))*+"""
_FEATURE_RE = rf"(?s)<(dvg:aemter|dvg:gemeinden|dvg:kreise)(?=[\s>/]){_REST}(?:/>|>.*?</\1>)"
_POLYGON_RE = r"(?s)<gml:Polygon(?=[\s>])[^>]*>.*?</gml:Polygon>"
_EXTERIOR_RE = r"(?s)<gml:exterior(?=[\s>])[^>]*>.*?<gml:posList(?=[\s>])[^>]*>(.*?)</gml:posList>"
_INTERIOR_RE = r"(?s)<gml:interior(?=[\s>])[^>]*>.*?<gml:posList(?=[\s>])[^>]*>(.*?)</gml:posList>"
_EXCEPTION_RE = rf"(?s)<ows:Exception(?=[\s>/]){_REST}(?:/>|>.*?</ows:Exception>)"


def _attribute(element: Column, name: str) -> Column:
    """Attribute ``name`` of the start tag of ``element``, in either kind of quotes; null when missing."""
    quoted = F.regexp_extract(element, rf"""^<[^\s>/]+(?:[^>"']|"[^"]*"|'[^']*')*?\s{name}\s*=\s*("[^"]*"|'[^']*')""", 1)
    return F.when(quoted != "", xml_unescape(F.substr(quoted, F.lit(2), F.length(quoted) - 2)))


def _plain(responses: DataFrame) -> DataFrame:
    return responses.withColumn("body", plain_xml(F.col("body")))


def has_exception(body: Column) -> Column:
    """True when the document holds an ``ows:Exception`` element at any depth."""
    return body.rlike(r"<ows:Exception(?=[\s>/])")


def check_service_errors(responses: DataFrame) -> DataFrame:
    """Responses that report a service error, with its code and first message."""
    exc = F.regexp_extract(F.col("body"), _EXCEPTION_RE, 0)
    msg_re = r"(?s)<ows:ExceptionText(?:\s[^>]*)?>(.*?)</ows:ExceptionText>"
    has_msg = exc.rlike(r"<ows:ExceptionText(?=[\s>/])")
    message = F.when(exc.rlike(msg_re), F.regexp_extract(exc, msg_re, 1)).when(has_msg, F.lit(""))
    return _plain(responses).filter(has_exception(F.col("body"))).select(
        "source_file", "typename", "fetched_at", _attribute(exc, "exceptionCode").alias("exception_code"),
        xml_unescape(message).alias("message"))


def valid_responses(responses: DataFrame) -> DataFrame:
    """Responses that carry features rather than a service error."""
    return _plain(responses).filter(~has_exception(F.col("body")))


def _element_text(feature: Column, name: str) -> Column:
    """Text of child element ``dvg:name``: null when missing, empty when empty, entities decoded."""
    tag = f"dvg:{name}"
    full = rf"(?s)<{tag}(?:\s[^>]*)?>(.*?)</{tag}>"
    empty = rf"<{tag}(?:\s[^>]*)?/>"
    return (F.when(feature.rlike(full), xml_unescape(F.regexp_extract(feature, full, 1)))
            .when(feature.rlike(empty), F.lit("")))


def _pos_list(text: Column) -> Column:
    """``x y x y ...`` text as an array of vertices."""
    return let(F.filter(F.split(text, r"\s+"), lambda s: s != ""), lambda nums: F.transform(
        F.filter(F.sequence(F.lit(0), F.greatest(F.size(nums) - 1, F.lit(0))), lambda i: (i % 2 == 0) & (i + 1 < F.size(nums))),
        lambda i: F.struct(nums[i].cast("double").alias("x"), nums[i + 1].cast("double").alias("y")),
    ))


def feature_polygons(feature: Column) -> Column:
    """Every ``gml:Polygon`` inside the feature in document order: exterior ring, then interior rings.

    Rings must be written as ``gml:posList``; any other form of coordinates fails the query.
    """
    polys = F.regexp_extract_all(feature, F.lit(_POLYGON_RE), 0)
    return F.transform(polys, lambda p: F.when(
        p.rlike(r"<gml:(pos|coordinates)[\s>]"), F.raise_error(F.lit("polygon without gml:posList"))).otherwise(F.concat(
            F.array(_pos_list(F.regexp_extract(p, _EXTERIOR_RE, 1))),
            F.transform(F.regexp_extract_all(p, F.lit(_INTERIOR_RE), 1), _pos_list),
        )))


def scan_gml_features(responses: DataFrame, with_geometry: bool = True) -> DataFrame:
    """One row per feature element of every response without a service error.

    ``feature_no`` is the 1-based position of the element among the feature
    elements of its document.  Attribute texts are XML-decoded and not trimmed.
    """
    feats = valid_responses(responses).select(
        "source_file", "fetched_at",
        F.posexplode(F.regexp_extract_all(F.col("body"), F.lit(_FEATURE_RE), 0)).alias("pos", "xml"))
    return _decoded(feats.withColumn("feature_no", (F.col("pos") + 1).cast("long")), with_geometry)


def _decoded(features: DataFrame, with_geometry: bool) -> DataFrame:
    xml = F.col("xml")
    cols = [
        "source_file", "feature_no",
        F.regexp_extract(xml, r"^<([\w:]+)", 1).alias("typename"),
        _attribute(xml, "gml:id").alias("gml_id"),
        *[_element_text(xml, a).alias(a) for a in ATTRIBUTES],
        "fetched_at",
    ]
    if with_geometry:
        cols.append(G.multipolygon(feature_polygons(xml)).alias("geom"))
    return features.select(*cols)


def scan_response_files(spark: SparkSession, root: str, paths: Sequence[str], record_end: str = "</gml:featureMember>",
                        with_geometry: bool = True) -> DataFrame:
    """Features of saved response files of any size, with the columns of :func:`scan_gml_features`.

    Spark cuts a file behind every ``record_end`` while it reads, so one file is shared
    by many tasks and only one record has to fit into memory.  ``source_file`` is the path
    below ``root`` and ``fetched_at`` the time at which the file was written.  A file with a
    service error in any place has no features.  The text ``record_end`` may not stand in
    a comment or CDATA section.
    """
    place = ["_path", "_start", "_no"]
    records = spark.read.option("lineSep", record_end).text(list(paths)).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_no"), plain_xml(F.col("value")).alias("body"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"))
    failed = records.filter(has_exception(F.col("body"))).select("_path").distinct()
    found = records.select(*place, "fetched_at", F.posexplode(F.regexp_extract_all("body", F.lit(_FEATURE_RE), 0)).alias("pos", "xml"))
    numbered = assign_ids(found.join(failed, "_path", "left_anti"), [*place, "pos"], id_col="_id")
    first = numbered.groupBy("_path").agg(F.min("_id").alias("_first"))
    return _decoded(numbered.join(first, "_path").withColumns({
        "feature_no": F.col("_id") - F.col("_first") + 1, "source_file": relative_path(F.col("_path"), root)}), with_geometry)
