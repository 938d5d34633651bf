"""Held-out accuracy of the quality scorer on made-up good and broken texts."""

import random

import pytest

from muniflow.llm.quality import quality_scorer, train
from tests.llm.rows import SCHEMA, frame


def texts(seed, n):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(("an", "el", "or", "it", "us", "em")) for _ in range(rng.randint(1, 4)))
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 200))]
        bad = i % 4 == 0
        if bad:
            kind = rng.randrange(3)
            words = [[w.upper() + "!!" for w in words], [f"{w}$$%" for w in words], [w for w in words[:9] for _ in range(9)]][kind]
        yield i, " ".join(words), int(not bad)


def quality_scores(docs, model):
    return docs.select("doc_id", quality_scorer(docs.sparkSession, model)("text").alias("score"))


def test_held_out_accuracy(spark):
    known, new = list(texts(1, 240)), list(texts(2, 120))
    labels = [(i, y, None) for i, _, y in known] + [(i, y, 0) for i, _, y in known[:9]] + [(5, 0, 0), (999, 1, 1), (None, 1, 0), (6, None, 0)]
    model = train(frame(spark, [(i, t, "s", "x") for i, t, _ in known] + [(999, None, "s", "x")]),
                  spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert 235 <= len(model.labels) <= 239
    got = {r.doc_id: r.score for r in quality_scores(frame(spark, [(i, t, "s", "x") for i, t, _ in new]), model).collect()}
    assert sum((got[i] >= 0.3) == y for i, _, y in new) >= 0.97 * len(new)
    assert all(got[i] >= 0.3 for i, _, y in new if y)
    odd = [(1, None, None, None), (2, "", "s", "x"), (None, "an el or", "s", "x"), (3, "an or it " * 50_000, "s", "x"), (3, "a", "s", "x")]
    scores = [r.score for r in quality_scores(frame(spark, odd), model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert [r.score for r in quality_scores(frame(spark, odd[:2]), model).collect()] == [pytest.approx(model.labels.mean())] * 2


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = train(none, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert quality_scores(none, model).count() == 0
    assert quality_scores(frame(spark, [(1, "a b", "s", "x")]), model).first().score == 0.5
