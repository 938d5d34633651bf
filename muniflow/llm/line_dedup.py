"""Removes lines that an earlier document already holds.

The keys of all lines seen so far are kept in sorted runs, as a log-structured
merge tree keeps them: every batch of documents anti-joins its keys to the runs,
writes those that are new as a run of its own, and full levels are merged into
one run of the next level.  A line stays where its key and document are the pair
that the batch's run recorded, so no task ever gathers the copies of a line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.functions.binding import let
from muniflow.llm.corpus import WHITE_SPACE, ascii_lower, keyed, public_id, read, stored
from muniflow.session import scratch_path

KEY = ["_h1", "_h2"]


class LineRuns:
    """Sorted runs of line keys, each with the first document that holds it.

    Runs are tables bucketed and sorted by key in the shared checkpoint folder,
    so a batch is shuffled to them and they stay where they are.  A level that
    reaches ``fanout`` runs is merged.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self._spark = spark
        self._fanout = fanout
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[list[str]] = [[]]

    def add(self, lines: DataFrame) -> DataFrame:
        """Record a batch (``_id, _h1, _h2``); returns its new keys with their owners.

        Batches have to come in ascending order of ``_id``.
        """
        new = lines.groupBy(*KEY).agg(F.min("_id").alias("_id"))
        for name in (name for level in self._levels for name in level):
            new = new.join(self._spark.table(name).hint("merge"), KEY, "left_anti")
        run = self._write(new)
        self._levels[0].append(run)
        owners = self._spark.table(run)
        self._compact()
        return owners

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        keys.repartition(self._buckets, *KEY).write.bucketBy(self._buckets, *KEY).sortBy(*KEY).option(
            "path", scratch_path(self._spark, name)).saveAsTable(name)
        return name

    def _compact(self) -> None:
        for depth, level in enumerate(self._levels):
            if len(level) < self._fanout:
                return
            merged = self._spark.table(level[0])
            for name in level[1:]:
                merged = merged.unionByName(self._spark.table(name))
            if depth + 1 == len(self._levels):
                self._levels.append([])
            self._levels[depth + 1].append(self._write(merged))
            self._levels[depth] = []


def without_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` with the texts that :func:`dedup_lines` leaves and all other columns as they were."""
    others = [c for c in docs.columns if c != "text"]
    found = _dedup(docs, F.struct(*others).alias("_row"), min_chars, batches)
    return found.select(*("text" if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """Drop every line that a document with a smaller id holds too.

    Lines are compared without white space at their ends and with A-Z in lower
    case; those under ``min_chars`` characters always stay, and so do all copies
    within the first document.  ``batches`` sets how many steps the documents are
    taken in, by ascending id; the result is the same for any number.

    Returns ``doc_id, n_lines, n_dropped, text`` per row of ``docs``.  A null or
    empty text is one empty line; a text that loses all lines becomes empty.
    """
    return _dedup(docs, F.lit(None).alias("_row"), min_chars, batches).drop("_row")


def _dedup(docs: DataFrame, row: Column, min_chars: int, batches: int) -> DataFrame:
    spark = docs.sparkSession
    rows = keyed(docs, row)
    key = ascii_lower(F.btrim(F.col("_line"), F.lit(WHITE_SPACE)))
    lines = rows.select("_id", "_text_hash", F.posexplode(F.split("_text", "\n", -1)).alias("_pos", "_line")).select(
        "_id", "_text_hash", "_pos", key.alias("_key")).filter(F.char_length("_key") >= min_chars).select(
        "_id", "_text_hash", "_pos", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), "_key").alias("_h2"))
    bounds = sorted(set(rows.agg(F.percentile_approx("_id", [i / batches for i in range(batches)])).first()[0] or []))
    batch = sum((F.when(F.col("_id") >= b, 1).otherwise(0) for b in bounds), F.lit(0))
    lines = stored(lines.withColumn("_batch", batch), "lines", "_batch")
    runs = LineRuns(spark)
    dropped = None
    for number in range(len(bounds) + 1):
        part = lines.filter(F.col("_batch") == number)
        rest = part.join(runs.add(part), [*KEY, "_id"], "left_anti").select("_id", "_text_hash", "_pos")
        dropped = rest if dropped is None else dropped.unionByName(rest)
    dropped = dropped.groupBy("_id", "_text_hash").agg(F.collect_set("_pos").alias("_drop"))
    all_lines = F.split("_text", "\n", -1)
    kept = let(all_lines, lambda ls: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), F.col("_drop")), lambda i: F.get(ls, i)), "\n"))
    return rows.join(dropped.hint("shuffle_hash"), ["_id", "_text_hash"], "left").select(
        public_id(), F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("_drop").isNull(), F.col("_text")).otherwise(kept).alias("text"), "_row")


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines per document of ``documents``, with a digest of the text that stays."""
    found = dedup_lines(read(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
