"""Deals documents to shards on a consistent-hash ring with bounded loads.

The ring has fixed cells; virtual nodes of every shard sit on some of them and
own the cells before them.  A shard takes the documents of its own cells until it
is full; the rest continue clockwise to the next virtual node whose shard has
room.  One distributed sort numbers the documents along the ring, so only the
count of each cell reaches the driver.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.llm.corpus import read
from muniflow.operators.ids import assign_ids

RING_BITS = 12


def ring_owners(shards: int, virtual_nodes: int = 64) -> list[tuple[int, int]]:
    """``(cell, shard)`` of the virtual nodes in ring order; a cell has one node at most."""
    nodes: dict[int, int] = {}
    for node in range(virtual_nodes):
        for shard in range(shards):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            nodes.setdefault(int.from_bytes(digest, "big") >> (64 - RING_BITS), shard)
    return sorted(nodes.items())


def bounded_segments(counts: dict[int, int], shards: int, virtual_nodes: int = 64) -> list[tuple]:
    """Where each cell's documents go: ``(cell, from rank, to rank, shard, first slot)``.

    Shards hold ``total / shards`` documents, rounded up for the first ones.
    """
    total = sum(counts.values())
    free = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    nodes = ring_owners(shards, virtual_nodes)
    segments, overflow, at = [], [], 0

    def take(cell: int, start: int, end: int, shard: int) -> int:
        n = min(end - start, free[shard])
        if n:
            segments.append((cell, start, start + n, shard, used[shard]))
            free[shard] -= n
            used[shard] += n
        return start + n

    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        home = at % len(nodes)
        start = take(cell, 0, counts[cell], nodes[home][1])
        if start < counts[cell]:
            overflow.append((cell, start, home))
    for cell, start, home in overflow:
        for step in range(1, len(nodes) + 1):
            start = take(cell, start, counts[cell], nodes[(home + step) % len(nodes)][1])
            if start == counts[cell]:
                break
        for shard in range(shards):  # shards that lost all their cells to others
            start = take(cell, start, counts[cell], shard)
    return segments


def shard_documents(docs: DataFrame, shards: int = 16, virtual_nodes: int = 64) -> DataFrame:
    """Give every row of ``docs`` a shard and a slot in it; shard counts differ by one at most.

    Returns ``doc_id, size, text_crc32, shard, slot``.  ``size`` is the text's
    UTF-8 length plus one; a null text has no bytes.  Repeated rows and rows
    without an id are dealt like any other row.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    point = F.xxhash64("doc_id")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), point.alias("_point"),
                       F.shiftrightunsigned(point, 64 - RING_BITS).cast("int").alias("_cell"),
                       F.monotonically_increasing_id().alias("_row"))
    rows = assign_ids(rows, ["_cell", "_point", "text_crc32", "_row"], "_rank", start=0)
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}  # one number per ring cell
    before = dict(zip(sorted(counts), accumulate((counts[c] for c in sorted(counts)), initial=0), strict=False))
    segments = [(cell, before[cell] + start, before[cell] + end, shard, slot - before[cell] - start)
                for cell, start, end, shard, slot in bounded_segments(counts, shards, virtual_nodes)]
    plan = spark.createDataFrame(segments, "_cell int, _from long, _to long, shard int, _shift long")
    placed = rows.join(F.broadcast(plan), "_cell").filter((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("_rank") + F.col("_shift")).alias("slot"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every row of ``documents`` for 16 shards, balanced by rows."""
    return shard_documents(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
