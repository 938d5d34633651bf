"""Duplicates among stored rows and street ids of two reloads, against plain Python."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from muniflow.plans.addresses import street_ids_between
from muniflow.plans.stored_rows import duplicate_categories, duplicate_offices


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        value = key(row)
        if value is not None and None not in value:
            groups[value].append(row[0])
    return {(min(ids), tuple(sorted(ids)[1:])) for ids in groups.values() if len(ids) > 1}


def found(df, rule):
    return {(r.first_id, tuple(r.other_ids)) for r in df.collect() if r.rule == rule}


def test_duplicates_equal_plain_grouping(spark):
    rng = random.Random(2)
    name = lambda: rng.choice([None, "Wege", " wege ", "WEGE", "Licht", "\tLicht", ""])
    low = lambda text: None if text is None else text.strip(" ").lower()
    offices = [(i, rng.choice([None, 1, 2, 3, 4]), name()) for i in range(40)]
    got = duplicate_offices(spark.createDataFrame(offices, "id long, schluessel long, name string"))
    assert found(got, "office_key") == grouped(offices, lambda r: (r[1],))
    assert found(got, "office_name") == grouped(offices, lambda r: (low(r[2]),))
    store = [(i, None, rng.choice([None, "idee", "Idee", "problem"]), name()) for i in range(20)]
    store += [(i, rng.choice([*range(20), 21, 999]), None, name()) for i in range(20, 120)]
    by_id = {r[0]: r for r in store}
    kind = lambda r: (None if r[2] is None else r[2].lower(), low(r[3]))
    got = duplicate_categories(spark.createDataFrame(store, "id long, parent_id long, type string, name string").withColumn("deleted", F.lit(False)))
    assert found(got, "main_category") == grouped(store, lambda r: kind(r) if r[1] is None else None)
    assert found(got, "subcategory") == grouped(store, lambda r: (*kind(by_id[r[1]]), low(r[3])) if r[1] in by_id else None)


def test_street_ids_of_two_reloads(spark):
    schema = "id long, name string, district_id long, line struct<srid:int,points:array<struct<x:double,y:double>>>"
    line = lambda *points: (25833, [(float(x), float(y)) for x, y in points])
    old = [(1, "A", 1, line((0, 0), (1, 1))), (2, "B", 1, line((0, 0), (1, 1))), (3, "C", 1, None), (4, "D", 1, None), (5, None, 1, None), (6, "old", 2, None)]
    new = [(1, "0", 1, None), (2, "A", 1, line((0, 0), (1, 1))), (3, "B", 1, line((1, 1), (0, 0))), (4, "C", 1, None), (5, "D", 1, line((0, 0))), (6, None, 1, None), (7, "a", 1, None)]
    got = street_ids_between(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {tuple(r) for r in got} == {
        ("A", 1, 1, 2, False), ("B", 1, 2, 3, True), ("C", 1, 3, 4, False), ("D", 1, 4, 5, True), (None, 1, 5, 6, False),
        ("old", 2, 6, None, None), ("0", 1, None, 1, None), ("a", 1, None, 7, None)} and len(got) == 8
