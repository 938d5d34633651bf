"""Office upsert: key or name matches, rows created earlier in the run, and the
component split used to avoid a sequential pass."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from muniflow.functions.geometry import MULTIPOLYGON_TYPE
from muniflow.plans.features import offices, with_office_keys

OFFICE_SCHEMA = f"id long, schluessel long, name string, geom {MULTIPOLYGON_TYPE.simpleString()}"


def _feature(county, key, kind, name, x=0):
    return (
        "<gml:featureMember><dvg:aemter gml:id=\"a\">"
        f"<dvg:schluessel>{key}</dvg:schluessel><dvg:zugehoerig>{county}</dvg:zugehoerig>"
        f"<dvg:kennung>{kind}</dvg:kennung><dvg:gen>{name}</dvg:gen><dvg:geom><gml:MultiSurface><gml:surfaceMember>"
        f"<gml:Polygon><gml:exterior><gml:LinearRing><gml:posList>{x} 0 {x} 1 {x + 1} 1 {x} 0</gml:posList>"
        "</gml:LinearRing></gml:exterior></gml:Polygon></gml:surfaceMember></gml:MultiSurface></dvg:geom>"
        "</dvg:aemter></gml:featureMember>")


def _responses(spark, docs):
    rows = [(f"wfs/{i:03d}.xml", "dvg:aemter", f"2026-01-0{i + 1} 00:00:00",
             "<wfs:FeatureCollection>" + "".join(d) + "</wfs:FeatureCollection>") for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "source_file string, typename string, fetched_at string, body string") \
        .withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))


def _stored(spark, rows):
    return spark.createDataFrame([(i, k, n, None) for i, k, n in rows], OFFICE_SCHEMA)


def _sequential(features, stored):
    """Plain per-feature loop over the rules, used as the model."""
    table = {r[0]: [r[1], r[2]] for r in stored}
    actions = []
    for key, name in features:
        hits = [i for i, (k, n) in table.items()
                if k == key or (n is not None and n.strip(" ").lower() == name.lower())]
        if hits:
            target = min(hits)
            actions.append(("update", target))
        else:
            target = max(table, default=0) + 1
            actions.append(("create", target))
        table[target] = [key, name]
    return table, actions


def test_keys_and_names(spark):
    doc = [_feature(13072, " 12", "", "Nord"), _feature("", 5, "Amt", "X"), _feature(13072, "-7b", "Amt", "Y"),
           "<gml:featureMember><dvg:aemter><dvg:zugehoerig>13072</dvg:zugehoerig><dvg:gen>A &amp; B</dvg:gen>"
           "</dvg:aemter></gml:featureMember>"]
    f = with_office_keys(offices(_responses(spark, [doc]))).orderBy("feature_no").collect()
    assert [(r.key, r.name) for r in f] == [(130720012, " Nord"), (None, "Amt X"), (130720007, "Amt Y"),
                                            (130720000, " A & B")]


def _fits(pattern, name):
    parts = re.findall(r"(?s)\\.|.", pattern)
    regex = "".join(".*" if p == "%" else "." if p == "_" else re.escape(p[-1]) for p in parts)
    return re.fullmatch(regex, name, re.DOTALL) is not None


def _model(features, stored, wildcards):
    """Plain per-feature loop, with names as patterns where ``wildcards`` is set."""
    table, actions = {i: (k, n) for i, k, n in stored}, []
    for key, name in features:
        hits = [i for i, (k, n) in table.items() if (k is not None and k == key) or (
            n is not None and (n.strip(" ").lower() == name.lower() or wildcards and _fits(name.lower(), n.strip(" ").lower())))]
        target = min(hits, default=max(table, default=0) + 1)
        actions.append(("update" if hits else "create", target))
        table[target] = (key, name)
    return table, actions
