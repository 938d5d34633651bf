"""Address reload on a hand-made delivery: localities, streets, points and lines."""

from pyspark.sql import functions as F

from muniflow.plans import addresses as A
from muniflow.plans.districts import district_table

FIELDS = A.ADDRESS_FIELDS


def _square(x, y, size, clockwise=True):
    pts = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    if not clockwise:
        pts = pts[::-1]
    return [{"x": float(a), "y": float(b)} for a, b in pts]


def _districts(spark):
    rows = [
        ("o/a.shp", 0, "Altstadt".encode("latin-1"), [_square(311000, 5998000, 100)]),
        ("o/a.shp", 1, "Südstadt".encode("latin-1"),
         [_square(311050, 5997850, 100), _square(312000, 5996900, 200), _square(312050, 5996950, 20, False)]),
    ]
    df = spark.createDataFrame(rows, "source_file string, record_no long, bezeich binary, "
                                     "rings array<array<struct<x:double,y:double>>>")
    return district_table(df).select("id", "name", "geom")


def _line(i, hnr, adz, eee, nnn, stn, onm, pot, file="adr/a.csv", **extra):
    values = dict.fromkeys(FIELDS)
    values.update(hnr=hnr, adz=adz, eee=eee, nnn=nnn, stn=stn, onm=onm, pot=pot, **extra)
    return (file, i, "2026-01-01 00:00:00", "2026-01-02 00:00:00", *[values[f] for f in FIELDS])


def _lines(spark, rows):
    schema = "source_file string, line_no long, delivered_at string, received_at string, " + ", ".join(
        f"{f} string" for f in FIELDS)
    return spark.createDataFrame(rows, schema).withColumn("delivered_at", F.to_timestamp_ntz("delivered_at")) \
        .withColumn("received_at", F.to_timestamp_ntz("received_at"))


GOLDEN = [
    ("10", None, "33311000,500", "5998000,250", "Lange Straße", "Musterstadt", "Altstadt"),
    ("2", "a", "33311010,000", "5998010,000", "Lange Straße", "Musterstadt", "Altstadt"),
    ("30", None, "33311100,000", "5997900,000", "Lange Straße", "Musterstadt", "Südstadt"),
    ("1", None, "33312000,000", "5997000,000", "Mühlweg", "Musterstadt", "Südstadt"),
    ("x", None, "33313000,000", "5996000,000", "Feldweg", "Nebendorf", "Unbekannt"),
    ("5", None, "33314000,000", "5995000,000", "Am Markt", None, "Altstadt"),
]


def test_districts_group_rings(spark):
    d = {r.id: r for r in _districts(spark).collect()}
    assert d[1].name == "Altstadt" and d[2].name == "Südstadt"
    assert d[2].geom.srid == 25833
    assert [len(p) for p in d[2].geom.polygons] == [1, 2]


def test_golden_reload(spark):
    lines = _lines(spark, [_line(i + 1, *r) for i, r in enumerate(GOLDEN)])
    reload = A.address_reload(lines, _districts(spark))
    assert sorted((r.id, r.name) for r in reload.localities.collect()) == [
        (1, "Musterstadt"), (2, "Nebendorf"), (3, None)]
    streets = {r.id: r for r in reload.streets.collect()}
    assert [(streets[i].name, streets[i].district_id) for i in (1, 2, 3)] == [
        ("Lange Straße", 1), ("Lange Straße", 2), ("Mühlweg", 2)]
    expected = [(311010.0, 5998010.0), (311000.5, 5998000.25), (311100.0, 5997900.0)]
    for sid in (1, 2):
        pts = [(round(p.x, 3), round(p.y, 3)) for p in streets[sid].line.points]
        assert pts == expected
    assert [(p.x, p.y) for p in streets[3].line.points] == [(312000.0, 5997000.0)]
    assert reload.addresses.count() == 7
    by_district = A.address_reload(lines, _districts(spark), "district")
    assert by_district.addresses.count() == 4
    ids = [r.id for r in reload.addresses.orderBy("id").collect()]
    assert ids == list(range(1, 8))


def test_rejected_files_contribute_nothing(spark):
    rows = [_line(1, *GOLDEN[0]), _line(2, "12a", None, "33311000,5", "5998000,2", "Lange Straße", "M", "Altstadt",
                                           file="adr/b.csv"),
            _line(1, "3", None, None, None, "Lange Straße", "M", "Altstadt", file="adr/c.csv", plz="123456")]
    lines = _lines(spark, rows)
    violations = sorted(tuple(r) for r in A.address_violations(lines, _districts(spark)).collect())
    assert violations == [("adr/b.csv", 2, "hnr", "house_number", "12a"), ("adr/c.csv", 1, "plz", "width", "123456")]
    reload = A.address_reload(lines, _districts(spark))
    assert reload.addresses.count() == 1


def test_streets_of_one_name_measure_their_line_once(spark):
    lines = _lines(spark, [_line(i + 1, *r) for i, r in enumerate(GOLDEN)])
    for scope, points in (("name", [3, 3, 1]), ("district", [2, 1, 1])):
        streets = A.address_reload(lines, _districts(spark), scope).measured_streets(points=F.size("line.points"))
        assert [r.points for r in streets.orderBy("id").collect()] == points


def test_streets_with_a_long_line_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(A, "POINTS_PER_TASK", 4)
    districts = spark.range(1, 13).select("id", F.concat(F.lit("D"), "id").alias("name"))
    rows = [_line(i, str(20 - i), "b" if i % 3 else None, f"3331100{i % 7},5", "5998000,25", "Weg", "M", f"D{i}") for i in range(1, 13)]
    rows.append(_line(13, None, None, None, None, None, "M", "D1"))
    streets = A.address_reload(_lines(spark, rows), districts).streets
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = streets.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = [float(311000 + i % 7) + 0.5 for i in range(12, 0, -1)]
    assert [r.line and [p.x for p in r.line.points] for r in sorted(found, key=lambda r: r.id)] == [*[want] * 12, None]
    assert len({r.task for r in found if r.name}) > 3


def _joins_by_sorting(df):
    """Whether ``df`` is planned with a join that sorts and sends both sides, when Spark may not choose to broadcast by itself."""
    return "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_lines_of_rejected_files_are_left_out_without_sending_all_lines(spark):
    lines = _lines(spark, [_line(i + 1, *r) for i, r in enumerate(GOLDEN)] + [_line(1, *GOLDEN[0], file="adr/c.csv", plz="123456")])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        accepted = A.accepted_lines(lines, A.address_violations(lines, _districts(spark)))
        assert not _joins_by_sorting(accepted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r.source_file for r in accepted.collect()} == {"adr/a.csv"}


def _check_lines_are_not_sorted(spark, scope, points):
    lines = _lines(spark, [_line(i + 1, *r) for i, r in enumerate(GOLDEN)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        streets = A.address_reload(lines, _districts(spark), scope).streets
        assert not _joins_by_sorting(streets)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [len(r.line.points) for r in streets.orderBy("id").collect()] == points


def test_lines_of_district_streets_are_neither_sorted_nor_sent(spark):
    _check_lines_are_not_sorted(spark, "district", [2, 1, 1])


def test_lines_that_streets_share_are_neither_sorted_nor_sent(spark):
    _check_lines_are_not_sorted(spark, "name", [3, 3, 1])
