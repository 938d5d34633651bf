"""Exact relation of two regions, and the district adjacency job on hand-made districts."""

import numpy as np
import pytest

from muniflow.functions.planar import relation


def sq(x, y, s, cw=True):
    pts = [(x, y), (x, y + s), (x + s, y + s), (x + s, y), (x, y)]
    return np.asarray(pts if cw else pts[::-1], dtype=float)


@pytest.mark.parametrize("a,b,expected", [
    ([[sq(0, 0, 2)]], [[sq(2, 0, 2)]], (True, False)),          # shared edge
    ([[sq(0, 0, 2)]], [[sq(2, 2, 2)]], (True, False)),          # shared corner
    ([[sq(0, 0, 2)]], [[sq(1, 1, 2)]], (True, True)),           # crossing edges
    ([[sq(0, 0, 2)]], [[sq(0, 0, 2)]], (True, True)),           # identical
    ([[sq(0, 0, 10)]], [[sq(2, 2, 2)]], (True, True)),          # contained
    ([[sq(0, 0, 2)]], [[sq(5, 5, 2)]], (False, False)),         # apart
    ([[sq(0, 0, 10), sq(2, 2, 4, False)]], [[sq(3, 3, 1)]], (False, False)),   # inside the hole
    ([[sq(0, 0, 10), sq(2, 2, 4, False)]], [[sq(2, 2, 4)]], (True, False)),    # fills the hole
    ([[sq(0, 0, 2)]], [[sq(0, 2, 1)]], (True, False)),          # partial shared edge
])
def test_relation(a, b, expected):
    assert relation(a, b) == expected
    assert relation(b, a) == expected


def test_triangles_that_share_a_slanted_border_do_not_overlap():
    rng = np.random.default_rng(3)
    for _ in range(400):
        a, b = rng.uniform([3.8e5, 5.9e6], [3.9e5, 5.91e6], (2, 2))
        side = np.array([a[1] - b[1], b[0] - a[0]]) * rng.uniform(0.2, 1)
        left, right = (a + b) / 2 + side, (a + b) / 2 - side
        one, two = [[np.array([a, b, left, a])]], [[np.array([b, a, right, b])]]
        assert relation(one, two) == (True, False)
        assert relation(one, [[np.array([a, b, (left + a) / 2 + side / 9, a])]]) == (True, True)
