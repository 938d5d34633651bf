"""History of every address object in two times: when data was valid, and when that was known.

Address files arrive late and out of order, so a file can change what was valid months
ago.  Each version is kept with the time during which it was valid and the time during
which the deliveries at hand said so; a report for any past day can be repeated as it
would have been written then, or as it is known now.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muniflow.plans.addresses import LATEST_COLUMNS
from muniflow.sinks.store import TableStore, default_store, run_id
from muniflow.sources.tables import read_table

CARRIED = tuple(c for c in LATEST_COLUMNS if c not in ("oi", "source_file", "line_no", "delivered_at"))


def known_spans(valid: Sequence, known: Sequence) -> list[tuple[int, int, int | None, int | None]]:
    """Spans of knowledge of one object's versions, which are sorted by ``valid``, then ``known``.

    Each span is ``(version, known_from, known_to, valid_to)``, all of them positions of
    versions; the last two are None while nothing ends the span.  Going backwards, ``later``
    holds the versions that can still end an earlier one: the nearest on top, each known
    later than those below it.  Every version is taken off at most once.
    """
    spans, later = [], []
    for i in reversed(range(len(valid))):
        replaced = i + 1 if i + 1 < len(valid) and valid[i + 1] == valid[i] else None
        end = replaced
        while later and known[later[-1]] > known[i]:
            following = later.pop()
            if end is None or known[following] < known[end]:
                spans.append((i, following, end, following))
                end = following
        spans.append((i, i, end, later[-1] if later else None))
        if i == 0 or valid[i - 1] != valid[i]:
            while later and known[later[-1]] >= known[i]:
                later.pop()
            later.append(i)
    return spans


_SPAN = ("line", "known_from", "known_to", "valid_to")


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in _SPAN])))
def _known_spans(valid: pd.Series, known: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(_SPAN, s, strict=True)) for s in known_spans(v, k)] for v, k in zip(valid, known, strict=True)])


def address_history(lines: DataFrame) -> DataFrame:
    """One row per line and unbroken time during which its validity was known to be the same.

    Of lines that became known at the same time for the same extract only the last can
    ever be valid.  Without the others an object has at most one version per delivery,
    however often it is repeated.  Lines without an object id or one of the times are
    left out.
    """
    best = lines.filter(F.col("oi").isNotNull() & F.col("delivered_at").isNotNull() & F.col("received_at").isNotNull()).groupBy(
        "oi", "delivered_at", "received_at").agg(F.max(F.struct("source_file", "line_no", *CARRIED)).alias("line"))
    objects = best.groupBy("oi").agg(F.sort_array(F.collect_list(F.struct("delivered_at", "received_at", "line"))).alias("v"))
    spans = objects.withColumn("s", F.explode(_known_spans("v.delivered_at", "v.received_at")))
    at = lambda position: F.get("v", F.col(f"s.{position}"))
    return spans.select("oi", at("line").alias("own"), at("valid_to")["delivered_at"].alias("valid_to"),
                        at("known_from")["received_at"].alias("known_from"), at("known_to")["received_at"].alias("known_to")).select(
        "oi", "own.line.source_file", "own.line.line_no", F.col("own.delivered_at").alias("valid_from"), "valid_to",
        "known_from", "known_to", *(f"own.line.{c}" for c in CARRIED))


def publish_address_history(spark: SparkSession, base_dir: str, store: TableStore) -> DataFrame:
    """Write the history as table ``address_history`` of ``store``, once per state of the input, and read it back."""
    run = run_id(spark, "address_history", base_dir, ["address_lines"])
    paths = store.publish("address_history", run, {"address_history": lambda: address_history(read_table(spark, base_dir, "address_lines"))})
    return spark.read.parquet(paths["address_history"])


def address_history_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored history of all address objects, late deliveries included."""
    return publish_address_history(spark, base_dir, default_store(spark))
