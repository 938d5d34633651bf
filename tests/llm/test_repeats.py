"""Removed repeats against a table of all byte strings."""

import random
from collections import Counter

import numpy as np
import pytest

from muniflow.llm.repeats import remove_repeats, smallest_in_windows
from tests.llm.rows import SCHEMA, corpus, frame


def expected(rows, length):
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, *_), t in zip(rows, texts, strict=True):
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        out.append((doc_id, len(t), sum(gone), sum(g and not before for g, before in zip(gone, [False, *gone], strict=False)), kept))
    return Counter(out)


@pytest.mark.parametrize("length", [50, 400])
def test_repeats_equal_plain_version(spark, length):
    rng = random.Random(4)
    rows = corpus(9)
    shared = "".join(rng.choice("abcdefgh ") for _ in range(900))
    for i in range(40):
        a = rng.randrange(500)
        cut = shared[a:a + rng.randrange(380, 430)]
        rows.append((2000 + i, f"{rng.random()}{cut}{rng.random()}{'xy' * rng.randrange(300) if i < 5 else ''}{shared[:rng.randrange(420)]}", "s", "x"))
    got = remove_repeats(frame(spark, rows), length)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()) == expected(rows, length)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("width", [1, 2, 3, 7, 8, 13])
def test_smallest_in_windows(width):
    values = np.random.default_rng(width).integers(0, 99, 60)
    assert smallest_in_windows(values, width).tolist() == [values[i:i + width].min() for i in range(61 - width)]
