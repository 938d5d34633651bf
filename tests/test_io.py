"""Readers, the table store and the streaming merges on small hand-made files."""

import os
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from muniflow.plans.addresses import ADDRESS_FIELDS
from muniflow.sources import delimited, gml, shapefile


def test_address_csv_keeps_null_and_empty_apart(spark, tmp_folder):
    good = ";".join(["N", '"a;b"', '""', "", "x"] + ["ä"] * 15) + "\n" + ";".join(["M"] * 20) + "\n"
    bad = ";".join(["N"] * 19) + "\n"
    os.makedirs(os.path.join(tmp_folder, "d"))
    with open(os.path.join(tmp_folder, "d", "good.csv"), "wb") as fh:
        fh.write(good.encode("latin-1"))
    with open(os.path.join(tmp_folder, "d", "bad.csv"), "wb") as fh:
        fh.write(bad.encode("latin-1"))
    rows, rejected = delimited.scan_address_csv(
        spark, tmp_folder, [os.path.join(tmp_folder, "d", n) for n in ("good.csv", "bad.csv")])
    assert [r.source_file for r in rejected.collect()] == ["d/bad.csv"]
    got = rows.orderBy("line_no").collect()
    assert [(r.source_file, r.line_no) for r in got] == [("d/good.csv", 1), ("d/good.csv", 2)]
    first = got[0]
    assert (first.nba, first.oi, first.qua, first.lan, first.rbz, first.void) == ("N", "a;b", "", None, "x", "ä")


def test_address_csv_rows_are_not_sorted_to_find_their_line_numbers(spark, tmp_folder):
    paths = [os.path.join(tmp_folder, f"{n}.csv") for n in "ab"]
    for path in paths:
        with open(path, "w", encoding="latin-1") as fh:
            fh.write(("x" + ";" * 19 + "\n") * 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows, _ = delimited.scan_address_csv(spark, tmp_folder, paths)
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r.source_file, r.line_no) for r in rows.collect()) == [(f"{n}.csv", i) for n in "ab" for i in (1, 2, 3)]


def test_category_csv_positions_and_lines(spark, tmp_folder):
    text = 'a,b,c,d,e\nMain , Problem ,,,\n" Sub, x",,"Amt ""A""|B",,""\n'
    path = os.path.join(tmp_folder, "k.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    got = [tuple(r) for r in delimited.scan_category_csv(spark, tmp_folder, [path]).orderBy("line_no").collect()]
    assert got == [("k.csv", 2, "Main ", " Problem ", None, None, None),
                   ("k.csv", 3, " Sub, x", None, 'Amt "A"|B', None, "")]


def _write_shapefile(base, records):
    body, shapes = b"", []
    for i, (name, rings) in enumerate(records):
        if rings is None:
            content = struct.pack("<i", 0)
        else:
            pts = [p for r in rings for p in r]
            parts = [sum(len(r) for r in rings[:k]) for k in range(len(rings))]
            content = struct.pack("<i4d2i", 5, 0, 0, 0, 0, len(rings), len(pts))
            content += struct.pack(f"<{len(parts)}i", *parts) + b"".join(struct.pack("<2d", *p) for p in pts)
        body += struct.pack(">2i", i + 1, len(content) // 2) + content
        shapes.append(name)
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(body)) // 2) + struct.pack("<2i8d", 1000, 5, *[0.0] * 8)
    with open(base + ".shp", "wb") as fh:
        fh.write(header + body)
    width = max(len(n) for n in shapes)
    dbf = struct.pack("<B3BIHH20x", 3, 125, 1, 1, len(shapes), 65, 1 + width)
    dbf += b"BEZEICH".ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([width, 0]) + b"\x00" * 14 + b"\x0D"
    dbf += b"".join(b" " + n.ljust(width, b" ") for n in shapes) + b"\x1A"
    with open(base + ".dbf", "wb") as fh:
        fh.write(dbf)


def test_shapefile_records(spark, tmp_folder):
    ring = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (0.0, 0.0)]
    os.makedirs(os.path.join(tmp_folder, "t"))
    _write_shapefile(os.path.join(tmp_folder, "t", "Ortsteile"),
                     [("Süd".encode("latin-1"), [ring, ring[::-1]]), (b"Leer", None)])
    got = shapefile.scan_shapefiles(spark, tmp_folder).orderBy("record_no").collect()
    assert [(r.source_file, r.record_no, bytes(r.bezeich)) for r in got] == [
        ("t/Ortsteile.shp", 0, "Süd".encode("latin-1")), ("t/Ortsteile.shp", 1, b"Leer")]
    assert [(v.x, v.y) for v in got[0].rings[1]] == ring[::-1]
    assert got[1].rings is None


def _delivery(folder, seq, rows):
    schema = pa.schema([("source_file", pa.string()), ("line_no", pa.int64()), ("delivered_at", pa.timestamp("us")),
                        ("received_at", pa.timestamp("us"))] + [(f, pa.string()) for f in ADDRESS_FIELDS])
    cols = {n: [r.get(n) for r in rows] for n in schema.names}
    path = os.path.join(folder, f"{seq:04d}.parquet")
    pq.write_table(pa.table(cols, schema=schema), path)
    os.utime(path, (1_600_000_000 + seq, 1_600_000_000 + seq))


def test_large_response_file_is_shared_by_tasks(spark, tmp_folder):
    # Features made up for the test; the second file reports an error behind its features.
    member = ('<gml:featureMember><dvg:aemter gml:id="a{0}"><dvg:gen>Ort &amp; {0}</dvg:gen><gml:Polygon><gml:exterior><gml:posList>'
              '{0} 0 {0} 1 9 9 {0} 0</gml:posList></gml:exterior></gml:Polygon></dvg:aemter></gml:featureMember>\n')
    body = "<?xml version='1.0'?>\n<c>" + "".join(map(member.format, range(5000)))
    os.makedirs(os.path.join(tmp_folder, "w"))
    paths = [os.path.join(tmp_folder, "w", name) for name in ("large.xml", "failed.xml")]
    for path, end in zip(paths, ("</c>", "<ows:Exception/></c>"), strict=True):
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body + end)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert spark.read.option("lineSep", "</gml:featureMember>").text(paths).rdd.getNumPartitions() > 10
        got = gml.scan_response_files(spark, tmp_folder, paths).orderBy("feature_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert [(r.source_file, r.feature_no, r.gml_id, r.gen, r.geom.polygons[0][0][0].x) for r in got] == [
        ("w/large.xml", i + 1, f"a{i}", f"Ort & {i}", float(i)) for i in range(5000)]
