"""Shows how text filters interact: what each one removes in every possible order.

One pass over a text's bytes decides the filters on its own content.  A table gives
every UTF-8 byte its class, and the state between two bytes (inside a word or not)
follows from the class of the byte before, so a whole text passes through the
table at once.  The spans of its words go into a hash table that compares the
bytes of equal hashes.

What a filter removes in some order depends only on which filters a document fails.
Documents are therefore counted by their failed filters, and the counts, not the
documents, are put through all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.llm.corpus import LAST_ID, read, stored

FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << i for i in range(len(FILTERS)))
_OTHER, _SPACE, _CAPITAL, _SYMBOL, _INSIDE = range(5)


def _byte_classes() -> bytes:
    """The class of each byte; ``_INSIDE`` marks those that continue a character."""
    table = bytearray(256)
    for kind, members in ((_SPACE, b" \t\n\x0b\f\r"), (_CAPITAL, range(65, 91)), (_SYMBOL, b"#$%&*|"), (_INSIDE, range(128, 192))):
        for byte in members:
            table[byte] = kind
    return bytes(table)


_CLASSES = _byte_classes()


def failed_filters(data: bytes) -> int:
    """The filters that a UTF-8 text fails by its content, as a sum of their bits.

    It fails with under 200 words, with distinct words below half of all, with over
    2 % capitals among its characters, and with any of ``#$%&*|``.
    """
    classes = np.frombuffer(data.translate(_CLASSES), np.uint8)
    counts = np.bincount(classes, minlength=5)
    in_word = np.zeros(len(classes) + 2, bool)
    np.not_equal(classes, _SPACE, out=in_word[1:-1])
    ends = np.flatnonzero(in_word[1:] != in_word[:-1]).tolist()
    words = len(ends) // 2
    distinct = len({data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)})
    return (SHORT * (words < 200) + REPETITIVE * (100 * distinct < 50 * words)
            + CAPITALS * bool(100 * counts[_CAPITAL] > 2 * (len(data) - counts[_INSIDE])) + SYMBOLS * bool(counts[_SYMBOL]))


def _outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield rows.drop(columns="_data").assign(
            _failed=[failed_filters(d) for d in rows["_data"]], _text=[xxhash.xxh3_128_digest(d) for d in rows["_data"]])


def order_table(spark: SparkSession, filters: str) -> DataFrame:
    """What happens to a document that fails the filters ``_failed``, for every order and step.

    The rows depend on the number of filters only: 19,200 for five.
    """
    names = {name: 1 << i for i, name in enumerate(filters)}
    everything, rows = factorial(len(filters)), []
    for order in permutations(filters):
        before = 0
        for step, bit in enumerate((names[f] for f in order), 1):
            for failed in range(1 << len(filters)):
                here, earlier = bool(failed & bit), bool(failed & before)
                rows.append((failed, "".join(order), step, int(not here and not earlier), int(here and not earlier), int(here and earlier),
                             int(failed == bit), here * everything // max(failed.bit_count(), 1)))
            before |= bit
    return spark.createDataFrame(rows, "_failed int, filter_order string, step int, _kept int, _removed int, _redundant int, _only int, _share int")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Effects of the filters A to E on every part of ``docs``, in all 120 orders.

    A to D are those of :func:`failed_filters`; E fails a text that a document with a
    smaller id holds too, in whatever part and whether or not it was removed.
    Returns ``part, filter_order, step`` and counts of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (its filter fails them too, but they are
    gone), ``unique_fails`` (no other filter fails them), ``good_lost`` and
    ``toxic_lost`` (removed here and labelled so), and ``shapley``, the removals of
    the step's filter summed over all orders.

    Null texts are empty.  A null part is the empty text.  Of rows that share text and
    id, one counts as the first and the others as copies; rows without an id come
    after all others.  Where labels are repeated, one mark of good or toxic is enough.
    """
    spark = docs.sparkSession
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("_good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("_toxic"))
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("_data"))
    own = ["part", "_good", "_toxic", "_failed"]
    rows = stored(texts.mapInPandas(_outcomes, "doc_id long, part string, _failed int, _text binary").join(marks, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("_id"), "part", F.coalesce("_good", F.lit(0)).alias("_good"),
        F.coalesce("_toxic", F.lit(0)).alias("_toxic"), "_failed", "_text"), "filter-outcomes")
    # All rows count as copies first; then the first row of every text is counted as none.
    copies = rows.groupBy(*own).agg(F.count(F.lit(1)).alias("_n")).withColumn("_failed", F.col("_failed") + COPY)
    firsts = rows.groupBy("_text").agg(F.min(F.struct("_id", *own)).alias("_first")).select("_first.*").groupBy(*own).agg(
        F.count(F.lit(1)).alias("_n"))
    counts = copies.unionByName(firsts).unionByName(firsts.withColumn("_failed", F.col("_failed") + COPY).withColumn("_n", -F.col("_n"))).groupBy(
        "part", "_failed").agg(F.sum("_n").alias("_n"), F.sum(F.col("_n") * F.col("_good")).alias("_good"), F.sum(F.col("_n") * F.col("_toxic")).alias("_toxic"))
    total = lambda what, n="_n": F.sum(F.col(what) * F.col(n)).cast("long")
    return counts.join(F.broadcast(order_table(spark, FILTERS)), "_failed").groupBy("part", "filter_order", "step").agg(
        total("_kept").alias("kept"), total("_removed").alias("removed"), total("_redundant").alias("redundant"),
        total("_only").alias("unique_fails"), total("_removed", "_good").alias("good_lost"), total("_removed", "_toxic").alias("toxic_lost"),
        total("_share").alias("shapley"))


def filter_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the five filters interact on each source of ``documents``."""
    return audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))
