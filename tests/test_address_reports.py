"""Reports on delivered address lines against exact counts on rows made up for the test."""

import os
from random import Random

import pytest
from pyspark.sql import functions as F

from muniflow.plans import addresses
from muniflow.sources.schemas import ADDRESS_FIELDS


@pytest.fixture
def folder(spark, tmp_folder):
    lines = spark.range(20_000).select(
        F.concat(F.lit("f"), F.col("id") % 4).alias("source_file"), F.col("id").alias("line_no"),
        F.when(F.col("id") % 2 == 0, F.to_timestamp_ntz(F.lit("2026-01-31 23:59:59"))).otherwise(
            F.to_timestamp_ntz(F.lit("2026-02-01 00:00:00"))).alias("delivered_at"),
        F.when(F.col("id") % 10 != 9, F.concat(F.lit("o"), F.col("id") % 3000)).alias("oi"),
        F.when(F.col("id") % 5 == 0, "Dorf").when(F.col("id") % 5 == 1, "Leer").when(F.col("id") % 5 < 4, "Stadt").alias("onm"),
        F.when(F.col("id") % 5 != 1, F.concat(F.lit("Weg "), F.col("id") % 70)).alias("stn"),
        F.lit("1").alias("hnr"), F.lit(None).cast("string").alias("adz"))
    lines.unionByName(lines.filter("line_no < 100")).write.parquet(os.path.join(tmp_folder, "address_lines.parquet"))
    return tmp_folder


def test_streets_per_locality(spark, folder):
    got = {r.onm: r.streets for r in addresses.approx_streets_per_locality(spark, folder).collect()}
    assert got == {"Dorf": 14, "Leer": 0, "Stadt": 28}


def test_distinct_objects_per_month(spark, folder):
    got = {str(r.month): (r.objects, r.lines) for r in addresses.approx_distinct_objects_per_month(spark, folder).collect()}
    assert {m: lines for m, (_, lines) in got.items()} == {"2026-01-01": 10_050, "2026-02-01": 10_050}
    assert got["2026-01-01"][0] == pytest.approx(1500, rel=0.02)
    assert got["2026-02-01"][0] == pytest.approx(1200, rel=0.02)


def test_sample_is_repeatable_and_holds_each_line_once(spark, folder):
    sample = lambda **options: sorted((r.source_file, r.line_no) for r in addresses.sample_addresses_for_review(spark, folder, **options).collect())
    lines = sample(fraction=0.1)
    assert len(lines) == len(set(lines)) == pytest.approx(2000, abs=200)
    assert lines == sample(fraction=0.1) != sample(fraction=0.1, seed=1)
    assert len(sample(fraction=1.0)) == 20_000 and not sample(fraction=0.0)


def test_house_number_quantiles_are_close_to_exact_ranks(spark, tmp_folder):
    # House numbers made up for the test; the file "bad" has one that is no number.
    rng = Random(5)
    rows = [("good", i, rng.choice(["Dorf", "Stadt", "Stadt", "Stadt"]), "Mitte", str(int(rng.expovariate(0.02)))) for i in range(4000)]
    rows += [("good", 4000, "Stadt", "Unknown", "12 a"), ("good", 4001, None, "Mitte", "9"), ("good", 4002, "Einzeln", "Mitte", " 7 ")]
    rows += [("bad", 1, "Stadt", "Mitte", "12 a"), ("bad", 2, "Stadt", "Mitte", "99999")]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, onm string, pot string, hnr string")
    others = [F.lit("x" if c == "stn" else None).cast("string").alias(c) for c in ADDRESS_FIELDS if c not in lines.columns]
    lines.select("*", *others).write.parquet(f"{tmp_folder}/address_lines.parquet")
    spark.createDataFrame([("a.shp", 0, b"Mitte", None)], "source_file string, record_no long, bezeich binary, rings array<array<struct<x:double,y:double>>>").write.parquet(
        f"{tmp_folder}/district_records.parquet")
    got = {r.onm: r for r in addresses.approx_house_number_quantiles(spark, tmp_folder).collect()}
    assert set(got) == {"Dorf", "Stadt", "Einzeln"} and tuple(got["Einzeln"]) == ("Einzeln", 1, 7, 7)
    for onm in ("Dorf", "Stadt"):
        numbers = sorted(int(r[4]) for r in rows[:4000] if r[2] == onm)
        assert got[onm].n == len(numbers)
        for value, share in ((got[onm].median, 0.5), (got[onm].p90, 0.9)):
            assert numbers[int(len(numbers) * (share - 0.01))] <= value <= numbers[int(len(numbers) * (share + 0.01))]
