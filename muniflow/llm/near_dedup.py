"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact verification.

Documents with the same set of word shingles form a class and are compared once.
Classes that agree on a band of their MinHash signature are candidates.  Their
signatures are compared batch by batch; a pair is dropped as soon as the posterior
probability that it is similar enough falls below the accepted miss probability.
What survives is decided on the full shingle sets.

In a bucket of many classes every class first meets the two ends of the bucket.
Links found that way join most of it, and only classes that are still in different
components are then compared with one another, block by block, so dense groups of
copies never become rows for all of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.llm.corpus import LAST_ID, keyed, public_id, read, stored
from muniflow.operators.graph import connected_components
from muniflow.operators.joins import broadcast_if_small

WORDS = 5
BANDS, ROWS = 28, 5
BATCH = 20
BLOCK = 500
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of ``text``.

    Words end at ASCII white space and A-Z count as a-z.  A text of fewer words
    than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    if not size:
        return hashes
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(31))) * _MIX + hashes[i:i + len(out)]
    return np.unique(out ^ (out >> np.uint64(32)))


@cache
def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of ``hashes`` under each of the hash functions, as 32 bits."""
    out = np.empty(BANDS * ROWS, np.uint32)
    for i, factor in enumerate(_multipliers()):
        out[i] = (hashes * factor).min() >> np.uint64(32)
    return out


def fewest_matches(compared: int, similarity: float, miss: float) -> int:
    """Matches out of ``compared`` below which P(true similarity >= ``similarity``) < ``miss``.

    With a uniform prior the posterior is a Beta distribution, whose upper tail is
    a binomial sum.
    """
    tail, matches = 0.0, -1
    while tail < miss:
        matches += 1
        tail += comb(compared + 1, matches) * similarity**matches * (1 - similarity) ** (compared + 1 - matches)
    return matches


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for text in rows["_text"]:
            own = shingles(text)
            found.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), signature(own).tobytes()) if len(own) else (0, None, None))
        n, classes, signatures = zip(*found, strict=True) if found else ((), (), ())
        yield rows.drop(columns="_text").assign(n_shingles=n, _class=classes, _signature=signatures)


def _bounds(similarity: float, miss: float) -> list[tuple[int, int]]:
    """How many values are compared after each batch, and the fewest matches among them to go on."""
    return [(end, fewest_matches(end, similarity, miss)) for end in range(BATCH, BANDS * ROWS + 1, BATCH)]


def _still_likely(a: np.ndarray, b: np.ndarray, left: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Those of the rows ``left`` whose signatures in ``a`` and ``b`` match often enough after every batch."""
    matches = np.zeros(len(left), int)
    for end, least in bounds:
        matches += (a[left, end - BATCH:end] == b[left, end - BATCH:end]).sum(1)
        left, matches = left[matches >= least], matches[matches >= least]
    return left


def _likely(similarity: float, miss: float):
    bounds = _bounds(similarity, miss)

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            if len(pairs):
                a, b = (np.frombuffer(b"".join(pairs[c]), np.uint32).reshape(len(pairs), -1) for c in ("_sa", "_sb"))
                yield pairs.iloc[_still_likely(a, b, np.arange(len(pairs)), bounds)][["a", "b"]]
    return prune


def _similar(similarity: float):
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, own = None, None
        for pairs in batches:
            keep = []
            for a, ta, tb in zip(pairs["a"], pairs["_ta"], pairs["_tb"], strict=True):
                if a != last:
                    last, own = a, shingles(ta)
                other = shingles(tb)
                common = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(common >= similarity * (len(own) + len(other) - common))
            yield pairs.loc[keep, ["a", "b"]]
    return verify


def _texts(needed: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """One text for every class in ``needed``."""
    return stored(rows.join(broadcast_if_small(needed), ["_id", "_text_hash"]).groupBy("_node").agg(
        F.first("_text").alias("_text"), *(F.first(c).alias(c) for c in columns)), "class-texts")


def _links(pairs: DataFrame, classes: DataFrame, rows: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Those of ``pairs`` (``a, b``: class nodes) whose shingle sets are similar enough."""
    pair = "a long, b long"
    own = classes.select("_node", "_signature")
    likely = stored(pairs.join(own.toDF("a", "_sa"), "a").join(own.toDF("b", "_sb"), "b").mapInPandas(
        _likely(similarity, miss), pair), "likely-pairs")
    needed = likely.select(F.explode(F.array("a", "b")).alias("_node")).distinct().join(
        classes.select("_node", "_id", "_text_hash"), "_node")
    texts = _texts(needed, rows)
    return stored(likely.join(texts.toDF("b", "_tb"), "b").join(texts.toDF("a", "_ta"), "a").select(
        "a", "_ta", "b", "_tb").mapInPandas(_similar(similarity), pair), "links")


def _buckets(classes: DataFrame) -> DataFrame:
    """``_key, _band, _node`` for every class and band, without classes that are alone in a bucket."""
    width = 4 * ROWS
    keys = F.array(*(F.xxhash64(F.lit(i), F.substring("_signature", i * width + 1, width)) for i in range(BANDS)))
    members = classes.select("_node", F.posexplode(keys).alias("_band", "_key"))
    ends = members.groupBy("_key").agg(F.min("_node").alias("_low"), F.max("_node").alias("_high")).filter("_low < _high")
    return members.join(ends, "_key")


def _candidates(a: pd.DataFrame, b: pd.DataFrame, bounds: list[tuple[int, int]]) -> Iterator[tuple[int, np.ndarray]]:
    """Every row of ``a`` with the rows of ``b`` in other components that are likely enough to be similar."""
    if len(a) and len(b):
        sa, sb = (np.frombuffer(b"".join(x["_signature"]), np.uint32).reshape(len(x), -1) for x in (a, b))
        band, groups = int(a["_band"].iloc[0]), b["_component"].to_numpy()
        for i, (group, own) in enumerate(zip(a["_component"], sa, strict=True)):
            near = _still_likely(np.broadcast_to(own, sb.shape), sb, np.flatnonzero(groups != group), bounds)
            # A pair is decided in the first bucket that it shares.
            earlier = (own[:band * ROWS] == sb[near, :band * ROWS]).reshape(len(near), band, ROWS)
            near = near[~earlier.all(2).any(1)]
            if len(near):
                yield i, near


def _prune_blocks(similarity: float, miss: float, columns: list[str]):
    bounds = _bounds(similarity, miss)

    def promising(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """The rows of a block that have a candidate there."""
        a, b = rows[rows["_open"]], rows[~rows["_open"]]
        found = list(_candidates(a, b, bounds))
        near = np.unique(np.concatenate([n for _, n in found])) if found else []
        return pd.concat([a.iloc[[i for i, _ in found]], b.iloc[near]])[columns]
    return promising


def _compare_blocks(similarity: float, miss: float):
    bounds = _bounds(similarity, miss)

    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the open classes of a bucket and its other members, both in blocks."""
        found: list[tuple[int, int]] = []
        a, b = rows[rows["_open"]], rows[~rows["_open"]]
        sets = [shingles(t) for t in b["_text"]]
        sizes, others = np.array([len(s) for s in sets]), b["_node"].to_numpy()
        for i, near in _candidates(a, b, bounds):
            mine = shingles(a["_text"].iloc[i])
            hashes = np.concatenate([sets[j] for j in near])
            hits = mine[np.minimum(np.searchsorted(mine, hashes), len(mine) - 1)] == hashes
            common = np.add.reduceat(hits, np.concatenate([[0], sizes[near].cumsum()[:-1]]), dtype=int)
            linked = near[common >= similarity * (len(mine) + sizes[near] - common)]
            found += [(a["_node"].iloc[i], x) for x in others[linked].tolist()]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return links


def _links_between_components(buckets: DataFrame, links: DataFrame, classes: DataFrame, rows: DataFrame,
                              similarity: float, miss: float) -> DataFrame:
    """Links of classes that share a bucket but, by ``links``, no component.

    Classes outside a bucket's largest component are open: they meet all others in
    it.  Large buckets are dealt out in blocks, and only links leave a task.
    """
    components = connected_components(links, "a", "b").toDF("_node", "_component")
    members = buckets.drop("_low", "_high").join(components, "_node", "left").withColumn("_component", F.coalesce("_component", "_node"))
    sizes = members.groupBy("_key", "_component").count().groupBy("_key").agg(
        F.max(F.struct("count", "_component")).alias("_main"), F.sum("count").alias("_all"))
    mixed = sizes.filter(F.col("_main.count") < F.col("_all")).select(
        "_key", F.col("_main._component").alias("_main"), F.ceil(F.col("_all") / BLOCK).cast("int").alias("_b"),
        F.ceil((F.col("_all") - F.col("_main.count")) / BLOCK).cast("int").alias("_a"))
    members = members.join(mixed, "_key")
    own = lambda n: F.array(F.pmod(F.xxhash64("_node"), n).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    columns = ["_key", "_band", "_node", "_component"]
    dealt = members.filter("_component != _main").select(*columns, F.lit(True).alias("_open"), own(F.col("_a"))[0].alias("_i"), F.explode(every("_b")).alias("_j")).unionByName(
        members.select(*columns, F.lit(False).alias("_open"), F.explode(every("_a")).alias("_i"), own(F.col("_b"))[0].alias("_j")))
    # Signatures are compared first; whole texts are fetched only for what they leave.
    kept = [*columns, "_open", "_i", "_j"]
    dealt = stored(dealt.join(classes.select("_node", "_signature"), "_node").groupBy("_key", "_i", "_j").applyInPandas(
        _prune_blocks(similarity, miss, kept), dealt.select(*kept).schema), "open-buckets")
    needed = dealt.select("_node").distinct().join(classes, "_node").select("_node", "_id", "_text_hash", "_signature")
    texts = _texts(needed, rows, "_signature")
    return stored(dealt.join(texts, "_node").groupBy("_key", "_i", "_j").applyInPandas(
        _compare_blocks(similarity, miss), "a long, b long"), "links")


def near_duplicates(docs: DataFrame, similarity: float = 0.75, miss: float = 1e-4) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``similarity`` or more.

    Returns ``doc_id, n_shingles, component_id, kept`` per row of ``docs``;
    ``component_id`` is the smallest id that links lead to and ``kept`` marks that
    document.  Null and empty texts have no shingles and stand alone.  Rows without
    an id are kept only where no numbered document is in their group.  ``miss``
    bounds the posterior probability with which a similar pair may be pruned before
    verification.
    """
    found = _grouped(keyed(docs), similarity, miss)
    return found.select(public_id(), "n_shingles", public_id("_component").alias("component_id"),
                        (F.col("_id") == F.col("_component")).alias("kept"), "_text_hash")


def without_near_duplicates(docs: DataFrame, similarity: float = 0.75, miss: float = 1e-4) -> DataFrame:
    """``docs`` with one row of each group that :func:`near_duplicates` finds.

    The row with the smallest id stays, also where rows share an id or have none.
    Texts without shingles are in no group: they stay, but only once where id and
    text are repeated.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = stored(_grouped(keyed(numbered, "_row"), similarity, miss).select("_group", "_id", "_text_hash", "_row"), "groups")
    alone = F.when(F.col("_group").isNull(), F.struct("_id", "_text_hash", F.when(F.col("_id") == LAST_ID, F.col("_row"))))
    first = found.groupBy("_group", alone).agg(F.min(F.struct("_id", "_text_hash", "_row")).alias("_first")).select("_first._row")
    gone = stored(found.select("_row").join(first, "_row", "left_anti"), "dropped-rows")
    return numbered.join(broadcast_if_small(gone), "_row", "left_anti").select(*docs.columns)


def _grouped(rows: DataFrame, similarity: float, miss: float) -> DataFrame:
    """``rows`` (see :func:`keyed`) with sketches for texts.

    ``_group`` is the same for all rows of a group and null without shingles;
    ``_component`` is the group's smallest id.
    """
    own = ", ".join(f"{c} long" for c in rows.columns if c != "_text")
    sketches = stored(rows.mapInPandas(_sketches, f"{own}, n_shingles long, _class binary, _signature binary"), "sketches")
    classes = stored(sketches.filter("n_shingles > 0").groupBy("_class").agg(
        F.min(F.struct("_id", "_text_hash")).alias("_first"), F.first("_signature").alias("_signature")).select(
        "_class", "_first.*", "_signature", F.monotonically_increasing_id().alias("_node")), "classes")
    buckets = stored(_buckets(classes), "buckets")
    ends = buckets.select("_node", F.explode(F.array("_low", "_high")).alias("_end")).filter("_node != _end").select(
        F.least("_node", "_end").alias("a"), F.greatest("_node", "_end").alias("b")).distinct()
    links = _links(ends, classes, rows, similarity, miss)
    links = links.unionByName(_links_between_components(buckets, links, classes, rows, similarity, miss))
    groups = classes.join(connected_components(links, "a", "b").toDF("_node", "_group"), "_node").select(
        "_class", "_group", "_id")
    smallest = groups.groupBy("_group").agg(F.min("_id").alias("_smallest"))
    grouped = groups.join(smallest, "_group").select("_class", "_group", "_smallest")
    alone = classes.select("_class", "_node", F.col("_id").alias("_own"))
    # Stored, so that Spark can split a class of many copies in the join.
    components = stored(alone.join(grouped, "_class", "left").select(
        "_class", F.coalesce("_group", "_node").alias("_group"), F.coalesce("_smallest", "_own").alias("_component")), "components")
    return sketches.drop("_signature").join(components, "_class", "left").withColumn(
        "_component", F.coalesce("_component", "_id"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return near_duplicates(read(spark, folder, "documents")).drop("_text_hash")
