"""Connected components on chains, whose length used to set the number of rounds."""

import random

from muniflow.operators.graph import connected_components


def components(spark, edges, schema="src long, dst long"):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(edges, schema)).collect()}


def test_long_chains_in_any_order(spark):
    n = 1000
    for seed in (None, 1):
        order = list(range(n))
        if seed:
            random.Random(seed).shuffle(order)
        edges = list(zip(order, order[1:], strict=False)) + [(n, n + 1), (n + 2, n + 2)]
        assert components(spark, edges) == {**dict.fromkeys(range(n), 0), n: n, n + 1: n, n + 2: n + 2}


def test_adverse_order(spark):
    # Neighbours alternate between small and large ids, so the smallest one spreads slowly.
    order = [x for i in range(500) for x in (i, 999 - i)]
    assert set(components(spark, list(zip(order, order[1:], strict=False))).values()) == {0}


def test_nulls_and_no_edges(spark):
    assert components(spark, [(None, 1), (2, None)]) == {}
    assert components(spark, []) == {}
