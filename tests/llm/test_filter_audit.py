"""The filter audit against plain counting over all documents and orders."""

from collections import Counter
from itertools import permutations

from muniflow.llm.filter_audit import audit_filters, failed_filters
from tests.llm.rows import SCHEMA, corpus, frame

SPACE = " \t\n\x0b\f\r"


def fails(text):
    words = [w for w in text.translate(str.maketrans(SPACE, " " * 6)).split(" ") if w]
    return {name for name, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text)}.items() if bad}


def expected(rows, labels):
    first = {}
    order = lambda i: 2**63 if i is None else i
    for row in sorted(range(len(rows)), key=lambda i: order(rows[i][0])):
        first.setdefault(rows[row][1] or "", row)
    good, toxic = ({d for d, *marks in labels if d is not None and marks[i] == 1} for i in (0, 1))
    out, shapley = Counter(), Counter()
    for i, (doc_id, text, part, *_) in enumerate(rows):
        failed = fails(text or "") | ({"E"} if first[text or ""] != i else set())
        for order_ in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order_, 1):
                here = name in failed and not gone
                own = {"kept": not gone and not here, "removed": here, "redundant": gone and name in failed,
                       "unique_fails": failed == {name}, "good_lost": here and doc_id in good, "toxic_lost": here and doc_id in toxic}
                for column, value in own.items():
                    out[part or "", "".join(order_), step, column] += value
                shapley[part or "", name] += here
                gone |= here
    return out, shapley


def test_audit_equals_plain_counts(spark):
    filler = " ".join(f"w{i}" for i in range(230))
    rows = [(i, t, p, "x") for i, (t, p) in enumerate([
        (filler, "a"), (filler, "b"), (filler + " #", None), ("w " * 300, "a"), ("W " * 300, ""), (filler.upper(), "a"), (filler + " é😀" * 90, "b")])]
    rows = [*rows, *((None if r[0] is None else r[0] + 10, *r[1:]) for r in corpus(6, 25)), (2000, None, None, None)]
    ids = [r[0] for r in rows]
    labels = [(d, i % 3, i % 2) for i, d in enumerate(ids)] + [(5, None, None), (None, 1, 1), (3, 1, 1)]
    got = audit_filters(frame(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    counts, shapley = expected(rows, labels)
    assert len(got) == 600 * len({r[2] or "" for r in rows})
    for r in got:
        for column in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[column] == counts[r.part, r.filter_order, r.step, column]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_very_long_text():
    assert failed_filters(b"ab cd " * 500_000) == 2
    assert failed_filters("é".encode() * 1_000_000) == 1


def test_no_documents(spark):
    assert audit_filters(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
