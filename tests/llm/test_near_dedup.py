"""Near-duplicate groups against all pairs in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from muniflow.llm import near_dedup
from muniflow.llm.near_dedup import BANDS, ROWS, fewest_matches, near_duplicates, shingles, signature
from tests.llm.rows import SCHEMA, corpus, frame

LAST = 2**63 - 1


def plain_shingles(text):
    words = [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
             for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = {(LAST if i is None else i, t): plain_shingles(t) for i, t, *_ in rows}
    keys = list(sets)
    group = {k: k for k in keys}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for n, a in enumerate(keys):
        for b in keys[n + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                group[root(a)] = root(b)
    smallest = {}
    for k in keys:
        smallest[root(k)] = min(smallest.get(root(k), LAST), k[0])
    out = []
    for i, t, *_ in rows:
        key = (LAST if i is None else i, t)
        first = smallest[root(key)]
        out.append((i, len(sets[key]), None if first == LAST else first, first == key[0]))
    return Counter(out)


def near_copies(seed, n):
    """One text and copies of copies, each with a few words changed."""
    rng = random.Random(seed)
    texts = [[f"w{rng.randrange(500)}" for _ in range(120)]]
    while len(texts) < n:
        new = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            new[rng.randrange(len(new))] = f"x{rng.randrange(10**6)}"
        texts.append(new)
    return [(10_000 + i, " ".join(t), "s", "x") for i, t in enumerate(texts)]


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 9)
    rows = corpus(5) + near_copies(1, 80)
    got = near_duplicates(frame(spark, rows)).drop("_text_hash")
    assert Counter(map(tuple, got.collect())) == expected(rows)


def test_no_documents_and_no_copies(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, "s", "x"), (2, "a b", "s", "x")]
    assert Counter(map(tuple, near_duplicates(frame(spark, rows)).drop("_text_hash").collect())) == expected(rows)


def test_signatures_estimate_similarity_and_bounds_are_low_enough():
    a, b = shingles(" ".join(map(str, range(400)))), shingles(" ".join(map(str, range(50, 450))))
    truth = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs((signature(a) == signature(b)).mean() - truth) < 0.12
    assert 0.5 < fewest_matches(BANDS * ROWS, 0.75, 1e-4) / (BANDS * ROWS) < 0.7


def test_blocks_drop_a_pair_after_the_first_batch_that_hardly_matches():
    text = " ".join(map(str, range(40)))
    own = signature(shingles(text))
    # Made-up signatures of the same text: 20 other values at the start or spread over all batches.
    early, spread = own.copy(), own.copy()
    early[:20] += 1
    spread[6::7] += 1
    rows = pd.DataFrame([(n, n, n == 1, s.tobytes(), text) for n, s in ((1, own), (2, early), (3, spread))],
                        columns=["_node", "_component", "_open", "_signature", "_text"])
    assert near_dedup._compare_blocks(0.75, 1e-4)((), rows.assign(_band=4)).to_numpy().tolist() == []
    assert near_dedup._compare_blocks(0.75, 1e-4)((), rows.assign(_band=0)).to_numpy().tolist() == [[1, 3]]
