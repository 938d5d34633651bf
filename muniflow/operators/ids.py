"""Dense, reproducible row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-sorted across all partitions, each row takes its
position inside its sorted partition, the per-partition counts (one row per
partition, so bounded by the shuffle width) are summed up front, and every row
adds its partition's offset.  The sorted rows are checkpointed first so that the
counting pass and the numbering pass see exactly the same partitions.

The sort columns must order distinct rows totally: rows that tie on every sort
column must be identical, otherwise a rerun could swap their numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muniflow.session import materialize

_ROW_BITS = 33


def assign_ids(df: DataFrame, order: Sequence[Column | str], id_col: str = "id",
               start: int = 1) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order``."""
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = materialize(ordered)
    pid = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), pid == F.col("_pid"))
    row_in_part = F.col("_mid") - F.shiftleft(F.col("_pid"), _ROW_BITS)
    return numbered.withColumn(id_col, (F.col("_offset") + row_in_part + F.lit(start)).cast("long")) \
        .drop("_mid", "_pid", "_offset")


def max_id(df: DataFrame, col: str = "id") -> int:
    """Highest value of ``col``, or 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def running_total(df: DataFrame, order: Sequence[Column | str], weight: str, out_col: str = "offset") -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over all rows before this one in ``order``.

    Same scheme as :func:`assign_ids`: per-partition sums of the range-sorted,
    checkpointed rows are added up over partitions, and a window inside each
    sorted partition adds the rows before it there.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = materialize(ordered.withColumn("_pid", F.shiftright(F.col("_mid"), _ROW_BITS)))
    sums = ordered.groupBy("_pid").agg(F.sum(weight).alias("_w"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_part_offset"))
    inside = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    within = ordered.withColumn("_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return within.join(F.broadcast(offsets), "_pid").withColumn(
        out_col, (F.col("_part_offset") + F.col("_inside")).cast("long")).drop("_mid", "_pid", "_part_offset", "_inside")
