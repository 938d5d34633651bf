"""Vector groups against the full cosine matrix."""

from collections import Counter

import numpy as np

from muniflow.llm import vector_dedup
from muniflow.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def rows(seed=0, size=12):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(300):
        if out and rng.random() < 0.6:
            base = np.array(out[rng.integers(0, min(len(out), 30))][1])
            new = base + rng.normal(size=size) * rng.choice([0, 0.01, 0.05, 0.08]) * np.linalg.norm(base)
        else:
            new = rng.normal(size=size)
        out.append((i, [float(np.float32(x)) for x in new], int(rng.integers(0, 2)), "x"))
    plain = out[0][1]
    odd = [None, [], [0.0] * size, [None, *plain[1:]], [float("nan"), *plain[1:]], [float("inf"), *plain[1:]], plain[:5], plain[:5]]
    return out + [(400 + i, v, 0, None) for i, v in enumerate(odd)] + [(420, plain, None, "x"), (421, plain, None, "x"), (422, [x * 1024 for x in plain], 0, "x")]


def expected(data, cosine):
    fine = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) and lab is not None for _, v, lab, _ in data]
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if ok else None for ok, (_, v, *_) in zip(fine, data, strict=True)]
    near = [[j for j in range(len(data)) if i != j and fine[i] and fine[j] and data[i][2] == data[j][2]
             and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine] for i in range(len(data))]
    group = [r[0] for r in data]
    for _ in data:
        group = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(data))]
    return Counter((r[0], len(n), g, g == r[0]) for r, n, g in zip(data, near, group, strict=True))


def test_groups_equal_full_matrix(spark):
    data = rows()
    got = near_duplicate_vectors(spark.createDataFrame(data, SCHEMA))
    assert Counter(map(tuple, got.collect())) == expected(data, 0.98)


def test_crowded_cells_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CHUNK", 7)
    data = [(i, [1.0, 0.001 * i, 0.0], 0, "x") for i in range(60)] + [(70 + i, [1.0, 0.0, 0.0], 0, "x") for i in range(9)]
    got = near_duplicate_vectors(spark.createDataFrame(data, SCHEMA), cosine=0.9999)
    assert Counter(map(tuple, got.collect())) == expected(data, 0.9999)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
