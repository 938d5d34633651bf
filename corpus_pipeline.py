"""Prepares a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept.  They are written as
Parquet in between, so a lost executor costs no more than the stage it was in.

All stages treat unusual rows alike: a null text counts as empty, rows without an id
count as one document after all others, and an empty text has no quality signs, lines,
shingles or tokens that could remove it.  Of repeated rows near-duplicate removal
keeps one; ties go to the smallest id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.llm.corpus import read, stored, without_rows
from muniflow.llm.decontamination import contaminated_documents
from muniflow.llm.line_dedup import without_repeated_lines
from muniflow.llm.near_dedup import without_near_duplicates
from muniflow.llm.pieces import encode_pieces
from muniflow.llm.quality import held_out, quality_scorer, train

MIN_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rates below the threshold."""
    score = quality_scorer(spark, train(docs, read(spark, sf_dir, "labels").filter(~held_out())))
    return docs.filter(score("text") >= MIN_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each longer line in the first document that holds it, and drop documents that lose all their text."""
    left = without_repeated_lines(docs).filter((F.col("text") != "") | (F.coalesce("n_chars", F.lit(0)) == 0))
    return left.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_rows(docs, contaminated_documents(docs, read(spark, sf_dir, "benchmark")).filter("n_hit > 0"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left as SentencePiece ids."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("SentencePiece encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the ids of the texts that are left."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
