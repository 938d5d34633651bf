"""Removes long repeated byte strings, as a suffix array would find them.

Sorting every suffix of a corpus moves many times its size, so only sampled
suffixes are sorted into buckets.  Every window of ``length`` bytes is filed under
the q-gram of lowest rank in it; equal windows pick the same one, wherever they
stand.  Neighbouring windows with the same pick form a run.  The buckets of equal
q-grams are then refined: runs whose whole surroundings occur twice are settled at
once, buckets with one kind of surroundings hold no other repeats, and the rest is
split into shorter runs, which go to buckets by the longer string that all of their
windows share.  The last runs are single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.llm.corpus import keyed, public_id, read, stored
from muniflow.operators.joins import broadcast_if_small

LENGTH = 400
STEP = 24
_MIX = np.uint32(0x9E3779B1)
_DOCUMENT = ["_id", "_text_hash"]
_PIECE = "_id long, _text_hash long, _first int, _last int, _at int, _bucket long, _kind binary"


def gram_size(length: int) -> int:
    """Bytes of a q-gram: the greatest power of two up to a third of ``length``.

    Shorter ones would give fewer runs, but buckets full of texts that are alike by
    chance, and more of them the larger the corpus.
    """
    return 1 << max((length // 3).bit_length() - 1, 0)


def gram_ranks(data: np.ndarray, gram: int) -> np.ndarray:
    """A pseudo-random number for the ``gram`` bytes (a power of two) from each position on."""
    ranks = data.astype(np.uint32) + np.uint32(1)
    span = 1
    while span < gram:
        left = ranks[:-span] * _MIX
        left ^= left >> np.uint32(15)
        left *= _MIX
        left += ranks[span:]
        ranks, span = left, 2 * span
    ranks ^= ranks >> np.uint32(16)
    return ranks * _MIX


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def runs_of(data: np.ndarray, length: int) -> np.ndarray:
    """First window, last window and picked position of each run, one run per row."""
    gram = gram_size(length)
    ranks = gram_ranks(data, gram).astype(np.uint64) << np.uint64(32)
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    picked = smallest_in_windows(ranks, length - gram + 1).astype(np.uint32)
    first = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]]))
    return np.stack([first, np.append(first[1:], len(picked)) - 1, picked[first]], axis=1).astype(np.int64)


def split(runs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``runs`` cut wherever the distance to the picked position is a multiple of ``width``, and those multiples."""
    first, last, at = runs.T
    low = (at - last) // width
    n = (at - first) // width - low + 1
    first, last, at = np.repeat(runs, n, axis=0).T
    part = np.arange(n.sum()) - np.repeat(n.cumsum() - n - low, n)
    return np.stack([np.maximum(first, at - (part + 1) * width + 1), np.minimum(last, at - part * width), at], axis=1), part


def _pieces(length: int, width: int):
    """Runs of up to ``width`` windows with their bucket (what all windows share) and kind (what they cover)."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids, places, buckets, kinds = [], [], [], []
            known = rows["_runs"] if "_runs" in rows else [None] * len(rows)
            for doc, key, text, runs in zip(rows["_id"], rows["_text_hash"], rows["_text"], known, strict=True):
                data = text.encode("utf-8", "surrogatepass")
                runs = runs_of(np.frombuffer(data, np.uint8), length) if runs is None else np.stack(runs).astype(np.int64)
                runs, parts = split(runs, width)
                ids.append((doc, key, len(runs)))
                places.append(runs)
                for (first, last, at), part in zip(runs.tolist(), parts.tolist(), strict=True):
                    shared = data[at - part * width:at - (part + 1) * width + 1 + length]
                    buckets.append(xxhash.xxh3_64_intdigest(shared, part))
                    kinds.append(xxhash.xxh3_128_digest(data[first:last + length], (at - first) * length + last - first))
            if ids:
                docs, keys, n = (np.array(x, np.int64) for x in zip(*ids, strict=True))
                first, last, at = np.concatenate(places).T
                yield pd.DataFrame({"_id": docs.repeat(n), "_text_hash": keys.repeat(n), "_first": first, "_last": last, "_at": at,
                                    "_bucket": np.array(buckets, np.uint64).view(np.int64), "_kind": kinds})
    return find


def _unsettled(kinds: DataFrame) -> DataFrame:
    """One run of each kind in buckets of several kinds, as a list per document."""
    mixed = stored(kinds.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_kinds"), F.min("_copies").alias("_fewest")).filter(
        "_kinds > 1 and _fewest = 1").select("_bucket"), "mixed-buckets")
    return stored(kinds.join(mixed, "_bucket").select("_run.*").groupBy(*_DOCUMENT).agg(
        F.collect_list(F.array("_first", "_last", "_at")).alias("_runs")), "unsettled-runs")


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for text, spans in zip(rows["_text"], rows["_spans"], strict=True):
            data = text.encode("utf-8", "surrogatepass")
            kept, end, removed, n = [], 0, 0, 0
            for start, stop in sorted((s["_from"], s["_to"]) for s in ([] if spans is None else spans)):
                if start > end or not n:
                    kept.append(data[end:start])
                    n, end = n + 1, start
                if stop > end:
                    removed, end = removed + stop - end, stop
            kept.append(data[end:])
            found.append((len(data), removed, n, b"".join(kept)))
        yield pd.concat([rows[["_id", "_text_hash"]].reset_index(drop=True), pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts somewhere else.

    Texts count as UTF-8; strings do not reach over documents, and all copies go.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (binary: the cut may fall
    within a character) per row of ``docs``.  Null texts are empty; repeated rows
    are copies of each other.
    """
    rows = keyed(docs)
    texts, found = rows.filter(F.octet_length("_text") >= length), None
    for width in (length - gram_size(length) + 1, STEP, 1):
        pieces = stored(texts.mapInPandas(_pieces(length, width), _PIECE), "pieces")
        # Stored, so that Spark can split a hot bucket in the join.
        shared = stored(pieces.groupBy("_bucket").count().filter("count > 1").select("_bucket"), "shared-buckets")
        pieces = stored(pieces.join(shared, "_bucket"), "shared-pieces")
        kinds = stored(pieces.groupBy("_bucket", "_kind").agg(
            F.count(F.lit(1)).alias("_copies"), F.min(F.struct(*_DOCUMENT, "_first", "_last", "_at")).alias("_run")), "kinds")
        repeated = pieces.join(kinds.filter("_copies > 1").select("_bucket", "_kind"), ["_bucket", "_kind"]).select(
            *_DOCUMENT, F.col("_first").alias("_from"), (F.col("_last") + length).alias("_to"))
        found = found.unionByName(repeated) if found else repeated
        if width > 1:
            texts = rows.join(broadcast_if_small(_unsettled(kinds)), _DOCUMENT)
    spans = stored(found.groupBy(*_DOCUMENT).agg(F.collect_set(F.struct("_from", "_to")).alias("_spans")), "spans")
    return rows.join(spans, _DOCUMENT, "left").select(*_DOCUMENT, "_text", "_spans").mapInPandas(
        _cut, "_id long, _text_hash long, n_bytes long, n_removed long, n_spans long, kept binary").select(
        public_id(), "n_bytes", "n_removed", "n_spans", "kept")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every row of ``documents`` that repeats cover, with a digest of the bytes that stay."""
    found = remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
