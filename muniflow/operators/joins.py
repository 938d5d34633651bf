"""Joins that stay fast when one key holds a large share of the rows.

``skew_safe_join`` counts the rows per key on the large side (a partial
aggregation, so the hot keys never meet in one task), marks keys whose count
exceeds a share of all rows as hot, and spreads each hot key over as many salt
buckets as it needs.  Rows of the small side for hot keys are repeated once per
bucket.  The hot-key table is broadcast; its size is bounded by
``1 / max_key_share`` rows because no more keys than that can each exceed the
share.  Cold keys join normally, so Catalyst and AQE keep choosing the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fits_broadcast(df: DataFrame, max_rows: int = 200_000, max_bytes: int = 64 << 20) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of texts, arrays and structs.

    The bytes are those of the values written as JSON.  Counting stops once there are too many rows.
    """
    kinds = (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)
    wide = [f.name for f in df.schema if isinstance(f.dataType, kinds)]
    size = F.octet_length(F.to_json(F.struct(*wide))) if wide else F.lit(0)
    rows, total = df.select(size.cast("long").alias("_size")).limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.coalesce(F.sum("_size"), F.lit(0))).first()
    return rows <= max_rows and total <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Hint a broadcast only after checking the rows and bytes of ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for joins that sort and merge it instead of sending it whole to every executor.

    Spark estimates tables by the size of their compressed files, so columns that repeat
    or are exploded later look small however many rows they have.
    """
    return df.hint("merge")


def skew_safe_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                   max_key_share: float = 1e-3, min_hot_rows: int = 1_000_000,
                   salt_seed: Sequence[Column] | None = None, broadcast_rows: int = 200_000) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys``, splitting hot keys of ``big`` into buckets.

    When ``small`` has at most ``broadcast_rows`` rows and fits in memory it is simply broadcast.
    ``how`` is ``inner`` or ``left`` (rows of ``big`` are kept).  ``salt_seed``
    are the columns hashed to pick a row's bucket; by default all columns of
    ``big``, so identical rows land together and the choice is reproducible.
    """
    keys = list(keys)
    if fits_broadcast(small, broadcast_rows):
        # A broadcast join never moves the large side, so hot keys cost nothing extra.
        return big.join(F.broadcast(small), keys, how)
    per_key = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = per_key.agg(F.sum("_rows")).first()[0] or 0
    threshold = max(min_hot_rows, int(total * max_key_share))
    hot = per_key.filter(F.col("_rows") > threshold).select(
        *keys, F.ceil(F.col("_rows") / F.lit(threshold)).cast("int").alias("_buckets"))
    hot = F.broadcast(hot)
    seed = salt_seed if salt_seed is not None else [F.col(c) for c in big.columns]
    salted_big = big.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_buckets").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(*seed), F.col("_buckets")).cast("int")),
    ).drop("_buckets")
    salted_small = small.join(hot, keys, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_buckets").isNull(), F.array(F.lit(0)))
                  .otherwise(F.sequence(F.lit(0), F.col("_buckets") - 1))),
    ).drop("_buckets")
    return salted_big.join(shuffled(salted_small), keys + ["_salt"], how).drop("_salt")
