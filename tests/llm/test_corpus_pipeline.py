"""The corpus pipeline on a small table of its own, written by the test."""

import os
from collections import Counter

from corpus_pipeline import STAGES, drop_near_duplicates, run
from tests.llm.rows import frame
from tests.llm.test_near_dedup import near_copies
from tests.llm.test_quality import texts


def test_stages_drop_what_they_should(spark, tmp_folder):
    good = [(i, t, y) for i, t, y in texts(11, 200)]
    copies = [(1000 + i, t, 1) for i, (_, t, *_) in enumerate(near_copies(3, 5))]
    passage = " ".join(good[1][1].split()[:15])
    shared = "A line that several texts hold."
    docs = [(i, f"{shared}\n{t}" if i in (7, 9) else t, "en", "s", len(t)) for i, t, _ in good + copies] + [
        (2000, f"{good[2][1]} {passage}", "en", "s", 1), (2001, None, None, None, None)]
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_folder, f"{name}.parquet"))
    write("documents", docs, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, y, 0) for i, _, y in good], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, passage)], "item_id long, text string")
    got = {r.doc_id: r for r in run(spark, tmp_folder).collect()}
    assert all(r.restored for r in got.values())
    assert not {2000, 1} & set(got)
    clean = {i for i, _, y in good if y} - {1}
    assert clean <= set(got)
    assert len(set(got) & {i for i, _, y in good if not y}) <= 2
    assert got[7].n_tokens > 0 and len(STAGES) == 5


def test_one_row_of_each_group_stays(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(40))
    once = [(1, text("a"), "s", "x"), (2, text("a"), "s", "x"), (3, text("b"), "s", "x"), (4, "", "s", "x")]
    unnumbered = [(None, text("c"), "s", "x"), (None, text("c") + " more", "s", "x"), (None, text("b"), "s", "x")]
    docs = frame(spark, 2 * (once + unnumbered) + [(3, text("d"), "s", "x"), (None, None, "s", "x"), (None, None, "s", "x")])
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    got = Counter((r[0], (r[1] or "")[:1]) for r in left.collect())
    assert got == {(1, "a"): 1, (3, "b"): 1, (3, "d"): 1, (4, ""): 1, (None, "c"): 1, (None, ""): 2}
