"""Helpers shared by the corpus operators.

Every operator treats unusual rows alike: a null text is an empty text, rows
without a ``doc_id`` count as one document that sorts after all others, repeated
rows get one result row each, and further columns are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.operators.joins import broadcast_if_small
from muniflow.session import stored

LAST_ID = 2**63 - 1
WHITE_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``folder``; any store that Spark reads will do."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    plain = F.char_length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def keyed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``docs`` reduced to a row key, the text and ``columns``.

    ``_id`` is the document's id and ``_text_hash`` tells rows apart that share
    one; both are never null, so they can be joined on.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id"), F.lit(LAST_ID)).alias("_id"), F.xxhash64(text).alias("_text_hash"),
                       text.alias("_text"), *columns)


def public_id(column: str = "_id") -> Column:
    """The ``doc_id`` behind a row key: null where the row had none."""
    return F.when(F.col(column) != LAST_ID, F.col(column)).alias("doc_id")


def without_rows(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``found`` names by ``doc_id`` and ``_text_hash``."""
    gone = found.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("_gone_id"), F.col("_text_hash").alias("_gone_hash")).distinct()
    same = (F.coalesce(docs["doc_id"], F.lit(LAST_ID)) == F.col("_gone_id")) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("_gone_hash"))
    return docs.join(broadcast_if_small(stored(gone, "dropped-rows")), same, "left_anti")
