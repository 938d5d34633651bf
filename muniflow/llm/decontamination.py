"""Finds passages of benchmark items in documents by a prefix-filtered set join.

An item is cut into windows of consecutive words.  A document can only contain a
window if it contains every word of it, so one word is a sufficient prefix: the
rarest in the corpus.  Document words are joined to those prefixes; position and
length bounds and then an exact comparison of the words around a match decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.functions.binding import let
from muniflow.llm.corpus import ascii_lower, keyed, public_id, read, stored
from muniflow.operators.joins import broadcast_if_small

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK = 32


def words_of(text: Column) -> Column:
    """The words of ``text``: digits, a-z and letters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``_window, _items``: the distinct word windows with the ids of the items that hold them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = items.select(F.col("item_id").alias("_item"), words_of(text).alias("_words")).filter(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - window + 1, F.lit(1)))
    cut = let(F.col("_words"), lambda ws: F.transform(starts, lambda i: F.slice(ws, i, window)))
    return words.select("_item", F.explode(cut).alias("_window")).groupBy("_window").agg(
        F.collect_set("_item").alias("_items"))


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Count the words of each document that lie in a window of a benchmark item.

    A window is ``window`` consecutive words of an item, or the whole item where
    it has fewer.  Returns ``doc_id, n_words, n_hit, item_ids`` (sorted as
    strings) per row of ``docs``.  Null and empty texts have no words; an item
    without an id marks words but is not listed.
    """
    windows = stored(item_windows(items, window), "item-windows")
    rows = keyed(docs)
    words = rows.select("_id", "_text_hash", words_of(F.col("_text")).alias("_words"))
    vocabulary = windows.select(F.explode("_window").alias("_word")).distinct()
    counts = words.select(F.explode("_words").alias("_word")).join(
        broadcast_if_small(vocabulary), "_word").groupBy("_word").agg(F.count(F.lit(1)).alias("_count"))
    rarest = windows.select("_window", "_items", F.posexplode("_window").alias("_offset", "_word")).join(
        counts, "_word").groupBy("_window").agg(
        F.min(F.struct("_count", "_word", "_offset")).alias("_prefix"), F.count(F.lit(1)).alias("_known"),
        F.first("_items").alias("_items"))
    prefixes = stored(rarest.filter(F.col("_known") == F.size("_window")).select(
        F.col("_prefix._word").alias("_word"), F.col("_prefix._offset").alias("_offset"), "_window", "_items"), "prefixes")
    # Each block of words carries the words around it, as far as a window can reach.
    reach = window - 1
    blocks = words.filter(F.size("_words") > 0).select("_id", "_text_hash", "_words", F.explode(
        F.sequence(F.lit(0), F.size("_words") - 1, F.lit(BLOCK))).alias("_base")).select(
        "_id", "_text_hash", F.greatest(F.col("_base") - reach, F.lit(0)).alias("_from"),
        F.slice("_words", F.col("_base") + 1, BLOCK).alias("_block"), "_base",
        F.slice("_words", F.greatest(F.col("_base") - reach, F.lit(0)) + 1,
                F.least(F.col("_base"), F.lit(reach)) + BLOCK + reach).alias("_around"))
    tokens = blocks.select("_id", "_text_hash", "_from", "_base", "_around", F.posexplode("_block").alias("_pos", "_word"))
    start = F.col("_base") + F.col("_pos") - F.col("_offset")
    size = F.size("_window")
    matches = tokens.join(broadcast_if_small(prefixes), "_word").filter(
        (start >= F.col("_from")) & (start - F.col("_from") + size <= F.size("_around"))).filter(
        F.slice("_around", start - F.col("_from") + 1, size) == F.col("_window"))
    hits = matches.groupBy("_id", "_text_hash").agg(
        F.sort_array(F.collect_set(F.struct(start.alias("a"), (start + size).alias("b")))).alias("_spans"),
        F.array_distinct(F.flatten(F.collect_set("_items"))).alias("_items"))
    covered = F.aggregate("_spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, x: F.struct(
        (s["n"] + F.greatest(x["b"] - F.greatest(x["a"], s["end"]), F.lit(0))).alias("n"),
        F.greatest(x["b"], s["end"]).alias("end")))["n"]
    hits = hits.select("_id", "_text_hash", covered.cast("long").alias("_hit"),
                       F.array_sort(F.transform("_items", lambda x: x.cast("string"))).alias("_items"))
    return words.select("_id", "_text_hash", F.size("_words").cast("long").alias("n_words")).join(
        hits, ["_id", "_text_hash"], "left").select(
        public_id(), "_text_hash", "n_words", F.coalesce("_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("item_ids"))


def decontamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in each row of ``documents``, with a digest of the item ids."""
    found = contaminated_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
