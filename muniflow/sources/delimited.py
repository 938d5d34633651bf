"""Delimited text files: address files (semicolon, ISO-8859-1, no header) and
category files (comma, UTF-8, one header line).

Both keep null and empty apart: an empty unquoted field is null, a quoted ``""``
is the empty string.  Quoted fields may hold separators, doubled quotes and
line breaks, so records are parsed with ``multiLine``; a file is then read by
one task, and files are spread over tasks.  The position of a record in its
file is recovered from the scan order: within one task the records of a file
are contiguous and in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muniflow.operators.joins import broadcast_if_small
from muniflow.session import materialize, stored
from muniflow.sources.schemas import ADDRESS_FIELDS

# A null marker that never occurs in the files, so that only unquoted empty
# fields read as null.
_NO_NULL_MARKER = "\u0000\u0001"
CATEGORY_FIELDS = ("name", "type", "responsible", "request", "detail")


def _read(spark: SparkSession, paths: Sequence[str], fields: Sequence[str], **options) -> DataFrame:
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields]
                          + [T.StructField("_corrupt", T.StringType())])
    reader = spark.read.options(quote='"', escape='"', nullValue=_NO_NULL_MARKER, multiLine="true",
                                mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt",
                                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", **options)
    df = reader.schema(schema).csv(list(paths))
    return df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_pos", F.monotonically_increasing_id())


def relative_path(path_col: Column, root: str) -> Column:
    """The part of a file's path below ``root``."""
    prefix = root.rstrip("/") + "/"
    return F.regexp_replace(path_col, "^(file:(//)?)?" + _regex_quote(prefix), "")


def _regex_quote(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)


def _with_record_numbers(df: DataFrame, first_line: int) -> DataFrame:
    # Files are parsed once; the first positions, one row per file, then come from the stored rows.
    df = stored(df, "parsed-files")
    firsts = materialize(df.groupBy("_file").agg(F.min("_pos").alias("_first")))
    return df.join(broadcast_if_small(firsts), "_file").withColumn(
        "line_no", (F.col("_pos") - F.col("_first") + first_line).cast("long"))


def scan_address_csv(spark: SparkSession, root: str, paths: Sequence[str],
                     encoding: str = "ISO-8859-1") -> tuple[DataFrame, DataFrame]:
    """Address lines with ``source_file`` (relative to ``root``) and 1-based ``line_no``.

    Returns the rows and the files rejected for a line with a wrong field count;
    a rejected file contributes no rows.
    """
    df = _with_record_numbers(_read(spark, paths, ADDRESS_FIELDS, sep=";", encoding=encoding, header="false"), 1)
    df = df.withColumn("source_file", relative_path(F.col("_file"), root))
    rejected = materialize(df.filter(F.col("_corrupt").isNotNull()).select("source_file").distinct())
    rows = df.join(broadcast_if_small(rejected), "source_file", "left_anti").select("source_file", "line_no", *ADDRESS_FIELDS)
    return rows, rejected


def scan_category_csv(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Category file rows by position; the header is line 1, so data starts at line 2."""
    df = _with_record_numbers(_read(spark, paths, CATEGORY_FIELDS, sep=",", encoding="UTF-8", header="true"), 2)
    return df.withColumn("source_file", relative_path(F.col("_file"), root)).select(
        "source_file", "line_no", *CATEGORY_FIELDS)
