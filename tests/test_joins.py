"""The skew-safe join returns exactly the rows of a plain join, salted or broadcast."""

from pyspark.sql import functions as F

from muniflow.operators.joins import fits_broadcast, skew_safe_join


def test_salted_and_broadcast_paths_equal_plain_join(spark):
    # A third of the rows share key 0.
    big = spark.range(20000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"), "id")
    small = spark.range(200).select((F.col("id") % 50).alias("k"), F.col("id").alias("v"))
    plain = sorted(big.join(small, "k").collect())
    salted = skew_safe_join(big, small, ["k"], min_hot_rows=100, max_key_share=0.01, broadcast_rows=0)
    assert sorted(salted.collect()) == plain
    assert sorted(skew_safe_join(big, small, ["k"]).collect()) == plain
    left = skew_safe_join(big, small.filter("k > 0"), ["k"], "left", min_hot_rows=100, broadcast_rows=0)
    assert left.count() == big.join(small.filter("k > 0"), "k", "left").count()


def test_broadcasts_are_bounded_by_rows_and_bytes(spark):
    ids = spark.range(100)
    assert fits_broadcast(ids, max_rows=100) and not fits_broadcast(ids, max_rows=99)
    texts = ids.select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    assert fits_broadcast(texts, max_bytes=200_000) and not fits_broadcast(texts, max_bytes=90_000)
    assert fits_broadcast(texts.filter("false"))
