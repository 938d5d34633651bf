"""Identifies the language of web pages from several kinds of evidence.

The page's text gives a likelihood per language, from counts of neighbouring
characters in labelled texts.  What the page declares in its markup, the suffix of
its address and its host are further evidence.  How far each can be trusted is
counted over all pages: hosts are smoothed towards their suffix and suffixes towards
all pages, and a page never counts as evidence for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.llm.corpus import LAST_ID, read, stored
from muniflow.operators.joins import broadcast_if_small

BINS = 1 << 14
SAMPLE = 2000
TRUST = 0.05
STRENGTH = 5.0


def pair_counts(text: str) -> np.ndarray:
    """How often each hashed triple of neighbouring bytes occurs in ``text``."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(BINS, np.int64)
    triples = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(18)
    return np.bincount(triples, minlength=BINS)


def train(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """All languages that labelled texts have, and their log likelihoods.

    These come from about ``sample`` texts of each language, chosen by a hash, and
    from all texts of a language with fewer.
    """
    known = docs.filter("lang is not null and text is not null and text != ''").select(
        "lang", "text", (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("_place"))
    # The first text always counts, so that no language is lost where many rows are alike.
    shares = known.groupBy("lang").agg(F.greatest(F.min("_place"), sample / F.count(F.lit(1))).alias("_share"))
    chosen = known.join(F.broadcast(shares), "lang").filter("_place <= _share").select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for rows in batches:
            for lang, text in zip(rows["lang"], rows["text"], strict=True):
                totals[lang] = totals.get(lang, 0) + pair_counts(text)
        if totals:
            yield pd.DataFrame({"lang": list(totals), "counts": [t.tobytes() for t in totals.values()]})

    totals: dict[str, np.ndarray] = {}
    for row in chosen.mapInPandas(count, "lang string, counts binary").toLocalIterator():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int64)
    languages = sorted(totals)
    counts = np.array([totals[lang] for lang in languages], float).reshape(-1, BINS) + 0.5
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def visible_text(html: Column) -> Column:
    """``html`` without scripts, styles, comments and tags."""
    plain = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.regexp_replace(plain, r"&#?\w+;", " ")


def _normal(weights: Column) -> Column:
    """``weights`` scaled to a sum of 1."""
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, x: a + x))


def _counted(pages: DataFrame, key: list[str], languages: list[str], name: str) -> DataFrame:
    """Per ``key``, how much of its pages' text speaks for each language."""
    sums = [F.sum(F.col("_text_share")[i]) for i in range(len(languages))]
    return pages.groupBy(*key).agg(F.array(*sums).alias(name))


def page_languages(pages: DataFrame, languages: list[str], likelihoods: np.ndarray) -> DataFrame:
    """``page_id, lang, probability, text_lang, declared_lang, host`` per row of ``pages``.

    ``text_lang`` is what the text alone suggests.  Null and empty pages are judged
    by their address, and without one by the shares of all pages.  With no languages
    to choose from, ``lang`` is null.
    """
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("lang"), F.lit(None).cast("double").alias("probability"),
                            none.alias("text_lang"), none.alias("declared_lang"), none.alias("host"))

    @F.pandas_udf("array<double>")
    def text_share(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            # Neighbouring characters are far from independent, so each counts for a part only.
            score = likelihoods @ pair_counts(text or "") * TRUST
            share = np.exp(score - score.max())
            found.append(share / share.sum())
        return pd.Series(found)

    n = len(languages)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1))
    seen = stored(pages.select(
        F.coalesce("page_id", F.lit(LAST_ID)).alias("_page"), host.alias("host"), F.element_at(F.split(host, r"\."), -1).alias("_suffix"),
        declared.alias("_declared"), text_share(visible_text(F.coalesce("html", F.lit("")))).alias("_text_share")), "page-evidence")
    names = F.array(*map(F.lit, languages))
    every = _counted(seen, [], languages, "_every").first()[0]
    total = sum(x or 0 for x in every)
    shares = F.array(*(F.lit(((x or 0) + 1) / (total + n)) for x in every))
    less_own = lambda counts: F.zip_with(counts, "_text_share", lambda c, x: F.greatest(c - x, F.lit(0.0)))
    towards = lambda counts, prior: _normal(F.zip_with(less_own(counts), prior, lambda c, p: c + STRENGTH * p))
    joined = seen
    for key, name in ((["_suffix"], "_by_suffix"), (["host"], "_by_host"), (["_declared"], "_by_declared")):
        joined = joined.join(broadcast_if_small(_counted(seen, key, languages, name)), key, "left")
    prior = joined.withColumn("_suffix_share", towards(F.col("_by_suffix"), shares)).withColumn(
        "_host_share", towards(F.col("_by_host"), F.col("_suffix_share"))).withColumn(
        "_declared_share", towards(F.col("_by_declared"), shares))
    # The share of a language among pages that declare the same, over its share among all, is how much that speaks for it.
    fused = _normal(F.transform(F.arrays_zip("_text_share", "_host_share", "_declared_share", shares.alias("_all")), lambda e:
                    (e["_text_share"] + 1e-9) * e["_host_share"] * e["_declared_share"] / e["_all"]))
    best = lambda weights: F.get(names, F.array_position(weights, F.array_max(weights)).cast("int") - 1)
    return prior.withColumn("_fused", fused).select(
        F.when(F.col("_page") != LAST_ID, F.col("_page")).alias("page_id"), best("_fused").alias("lang"),
        F.array_max("_fused").alias("probability"), best("_text_share").alias("text_lang"),
        F.when(F.col("_declared") != "", F.col("_declared")).alias("declared_lang"), F.when(F.col("host") != "", F.col("host")).alias("host"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of ``pages``, with text likelihoods learned from ``documents``."""
    return page_languages(read(spark, folder, "pages"), *train(read(spark, folder, "documents")))
