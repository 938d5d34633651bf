"""Line dedup, sharding and decontamination against plain Python versions."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from muniflow.llm.decontamination import contaminated_documents
from muniflow.llm.line_dedup import LineRuns, dedup_lines
from muniflow.llm.sharding import bounded_segments, shard_documents
from tests.llm.rows import SCHEMA, corpus, frame

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LAST = 2**63 - 1


def rank(doc_id):
    return LAST if doc_id is None else doc_id


def expected_lines(rows):
    owner = {}
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(owner.get(key(line), LAST), rank(doc_id))
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == rank(doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(out)


@pytest.mark.parametrize("batches", [1, 7])
def test_line_dedup_equals_plain_version(spark, batches):
    rows = corpus(1)
    got = dedup_lines(frame(spark, rows), batches=batches)
    assert Counter(map(tuple, got.collect())) == expected_lines(rows)


def test_line_runs_are_merged_and_keep_all_keys(spark):
    runs = LineRuns(spark, fanout=2)
    schema = "_id long, _h1 long, _h2 long"
    new = [runs.add(spark.createDataFrame([(i, i // 2, 0), (i, 99, 0)], schema)).collect() for i in range(5)]
    assert [{r._h1 for r in rows} for rows in new] == [{0, 99}, set(), {1}, set(), {2}]
    assert sum(map(len, runs._levels)) < 5


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected_hits(rows, items):
    windows = defaultdict(set)
    for item, text in items:
        ws = words(text)
        for i in range(max(len(ws) - 9, 1) if ws else 0):
            windows[tuple(ws[i:i + 10])].add(item)
    out = []
    for doc_id, text, *_ in rows:
        ws, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(ws) - size + 1):
                if own := windows.get(tuple(ws[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        out.append((doc_id, len(ws), len(hit), tuple(sorted(str(x) for x in found if x is not None))))
    return Counter(out)


def test_decontamination_equals_plain_version(spark):
    rows = corpus(2)
    texts = [r[1] for r in rows if r[1] and len(r[1]) > 60]
    items = [(i, " ".join(words(t)[3:3 + n])) for i, (t, n) in enumerate(zip(texts, [4, 9, 10, 11, 25, 60, 2, 14], strict=False))]
    items += [(20, None), (21, ""), (22, "..."), (23, "words nobody wrote"), (None, items[3][1]), (24, items[3][1]), items[2], (25, "ONE")]
    got = contaminated_documents(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got.collect())
    assert got == expected_hits(rows, items)
    assert sum(1 for r in got if r[2]) > 5


def test_shards_are_level_and_slots_gapless(spark):
    rows = corpus(3, 200)
    got = shard_documents(frame(spark, rows), shards=7).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_one_more_shard_moves_a_limited_part():
    counts = {cell: 100 for cell in range(4096)}
    place = lambda n: {(c, i): shard for c, a, b, shard, _ in bounded_segments(counts, n, 256) for i in range(a, b)}
    old, new = place(16), place(17)
    assert sum(old[k] != new[k] for k in old) < 0.35 * len(old)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert dedup_lines(none).count() == shard_documents(none).count() == contaminated_documents(none, items).count() == 0
    assert contaminated_documents(frame(spark, corpus(4)), items).filter("n_hit > 0").count() == 0
