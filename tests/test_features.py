"""Feature responses: service errors, attributes, polygons and the boundary."""

import pytest
from pyspark.sql import functions as F

from muniflow.plans import features
from muniflow.sources import gml


def _poly(x, hole=False):
    ext = f"{x} 0 {x} 10\n {x + 10} 10 {x + 10} 0 {x} 0"
    inner = (f"<gml:interior><gml:LinearRing><gml:posList>{x + 2} 2 {x + 4} 2 {x + 4} 4 {x + 2} 2"
             "</gml:posList></gml:LinearRing></gml:interior>") if hole else ""
    return (f"<gml:Polygon><gml:exterior><gml:LinearRing><gml:posList srsDimension=\"2\">{ext}</gml:posList>"
            f"</gml:LinearRing></gml:exterior>{inner}</gml:Polygon>")


def _county(key, polys):
    members = "".join(f"<gml:surfaceMember>{p}</gml:surfaceMember>" for p in polys)
    return (f"<gml:featureMember><dvg:kreise gml:id=\"k{key}\"><dvg:schluessel>{key}</dvg:schluessel>"
            f"<dvg:geom><gml:MultiSurface>{members}</gml:MultiSurface></dvg:geom></dvg:kreise></gml:featureMember>")


def _responses(spark, bodies):
    rows = [(f"wfs/{i}.xml", "dvg:kreise", "2026-01-01 00:00:00", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "source_file string, typename string, fetched_at string, body string") \
        .withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))


ERROR = ('<ows:ExceptionReport><ows:Exception exceptionCode="NoApplicableCode">'
         '<ows:ExceptionText>bad &amp; worse</ows:ExceptionText></ows:Exception></ows:ExceptionReport>')


def test_boundary_golden(spark):
    doc = "<wfs:FeatureCollection>" + _county(13003, [_poly(0)]) + _county(13004, [_poly(10), _poly(30, True)]) \
        + _county(13071, [_poly(60)]) + "</wfs:FeatureCollection>"
    resp = _responses(spark, [doc, ERROR])
    row = features.boundary(resp, keys=["13003", "13004"]).first()
    assert row.id == 1 and row.features == 2
    assert [len(p) for p in row.geom.polygons] == [1, 1, 2]
    assert row.geom.polygons[0][0][1].y == 10.0
    one = features.boundary(resp, keys=["13003", "13004"], limit=1).first()
    assert len(one.geom.polygons) == 1
    with pytest.raises(Exception):
        features.boundary(resp, keys=["99999"]).collect()
    with pytest.raises(ValueError):
        features.boundary(resp, keys=[]).collect()


def test_service_errors(spark):
    errs = gml.check_service_errors(_responses(spark, ["<wfs:FeatureCollection/>", ERROR])).collect()
    assert [(e.source_file, e.exception_code, e.message) for e in errs] == [("wfs/1.xml", "NoApplicableCode", "bad & worse")]


def test_attributes_missing_and_empty(spark):
    doc = ("<wfs:FeatureCollection><gml:featureMember><dvg:aemter gml:id=\"a1\"><dvg:schluessel> 7 </dvg:schluessel>"
           "<dvg:kennung/><dvg:gen>A &amp; B</dvg:gen></dvg:aemter></gml:featureMember>"
           "<gml:featureMember><dvg:aemter><dvg:kennung></dvg:kennung></dvg:aemter></gml:featureMember>"
           "</wfs:FeatureCollection>")
    rows = gml.scan_gml_features(_responses(spark, [doc])).orderBy("feature_no").collect()
    assert [(r.feature_no, r.gml_id, r.schluessel, r.zugehoerig, r.kennung, r.gen, r.geom.polygons) for r in rows] == [
        (1, "a1", " 7 ", None, "", "A & B", []), (2, None, None, None, "", None, [])]
