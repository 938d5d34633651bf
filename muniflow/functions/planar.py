"""Exact relation of two polygonal regions, for one pair at a time inside a task.

Used by the district adjacency check on candidate pairs that already share a
grid cell.  Regions are lists of polygons (outer ring first, then holes), with
the region to the right of every edge (clockwise outer rings, counter-clockwise
holes).  All tests are orientation signs of exact double arithmetic; only the
midpoints of edge pieces are computed values.
"""

from __future__ import annotations

import numpy as np


def region_from_flat(xs, ys, ring_sizes, poly_sizes) -> list[list[np.ndarray]]:
    """Rebuild polygons of rings (``k x 2`` arrays) from flat vertex and size arrays."""
    pts = np.column_stack([np.asarray(xs, dtype=float), np.asarray(ys, dtype=float)])
    rings, at = [], 0
    for n in ring_sizes:
        rings.append(pts[at:at + int(n)])
        at += int(n)
    region, at = [], 0
    for n in poly_sizes:
        region.append(rings[at:at + int(n)])
        at += int(n)
    return region


def _rings(region) -> list[np.ndarray]:
    return [ring for poly in region for ring in poly]


def _edges(region) -> np.ndarray:
    segs = []
    for pts in _rings(region):
        if len(pts) < 2:
            continue
        nxt = np.roll(pts, -1, axis=0)
        keep = ~np.all(pts == nxt, axis=1)
        segs.append(np.hstack([pts[keep], nxt[keep]]))
    return np.vstack(segs) if segs else np.zeros((0, 4))


def _ring_locate(p: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """1 inside, 0 on the boundary, -1 outside, for every point in ``p`` (k x 2)."""
    if len(ring) < 2:
        return np.full(len(p), -1)
    a = ring
    b = np.roll(ring, -1, axis=0)
    px = p[:, 0:1]
    py = p[:, 1:2]
    ax, ay, bx, by = a[:, 0], a[:, 1], b[:, 0], b[:, 1]
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    on = (cross == 0) & (px >= np.minimum(ax, bx)) & (px <= np.maximum(ax, bx)) \
        & (py >= np.minimum(ay, by)) & (py <= np.maximum(ay, by))
    with np.errstate(divide="ignore", invalid="ignore"):
        xint = (bx - ax) * (py - ay) / (by - ay) + ax
    crosses = ((ay > py) != (by > py)) & (px < xint)
    inside = (crosses.sum(axis=1) % 2) == 1
    return np.where(on.any(axis=1), 0, np.where(inside, 1, -1))


def _strictly_inside(p: np.ndarray, region) -> np.ndarray:
    result = np.zeros(len(p), dtype=bool)
    for poly in region:
        if not poly:
            continue
        rings = poly
        ok = _ring_locate(p, rings[0]) == 1
        for hole in rings[1:]:
            ok &= _ring_locate(p, hole) == -1
        result |= ok
    return result


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_segment(ax, ay, bx, by, cx, cy):
    return (np.minimum(ax, bx) <= cx) & (cx <= np.maximum(ax, bx)) & (np.minimum(ay, by) <= cy) & (cy <= np.maximum(ay, by))


def _pieces_inside(ea: np.ndarray, eb: np.ndarray, region_b) -> bool:
    """True when some piece of an edge of ``ea``, cut at the vertices of ``eb`` on it, lies inside ``region_b``.

    Pieces that run along an edge of ``eb`` are border; rounding their midpoints could move them inside.
    """
    mids = []
    bv = eb[:, 0:2]
    for ax, ay, bx, by in ea:
        o = _orient(ax, ay, bx, by, bv[:, 0], bv[:, 1])
        on = (o == 0) & _on_segment(ax, ay, bx, by, bv[:, 0], bv[:, 1])
        dx, dy = bx - ax, by - ay
        ts = [0.0, 1.0]
        if on.any():
            ts += list(((bv[on, 0] - ax) * dx + (bv[on, 1] - ay) * dy) / (dx * dx + dy * dy))
        ts = np.unique(np.clip(np.asarray(ts), 0.0, 1.0))
        m = (ts[:-1] + ts[1:]) / 2.0
        along = eb[(o == 0) & (_orient(ax, ay, bx, by, eb[:, 2], eb[:, 3]) == 0)]
        if len(along):
            ends = np.sort(((along.reshape(-1, 2, 2) - [ax, ay]) @ [dx, dy]) / (dx * dx + dy * dy), axis=1)
            m = m[~((ends[:, :1] < m) & (m < ends[:, 1:])).any(axis=0)]
        mids.append(np.column_stack([ax + m * dx, ay + m * dy]))
    if not mids:
        return False
    return bool(_strictly_inside(np.vstack(mids), region_b).any())


def relation(region_a, region_b) -> tuple[bool, bool]:
    """``(shares_a_point, interiors_overlap)`` of two closed regions."""
    ea, eb = _edges(region_a), _edges(region_b)
    if len(ea) == 0 or len(eb) == 0:
        return False, False
    a1x, a1y, a2x, a2y = (ea[:, i:i + 1] for i in range(4))
    b1x, b1y, b2x, b2y = (eb[:, i] for i in range(4))
    d1 = _orient(a1x, a1y, a2x, a2y, b1x, b1y)
    d2 = _orient(a1x, a1y, a2x, a2y, b2x, b2y)
    d3 = _orient(b1x, b1y, b2x, b2y, a1x, a1y)
    d4 = _orient(b1x, b1y, b2x, b2y, a2x, a2y)
    proper = (np.sign(d1) * np.sign(d2) < 0) & (np.sign(d3) * np.sign(d4) < 0)
    if proper.any():
        return True, True
    touch = ((d1 == 0) & _on_segment(a1x, a1y, a2x, a2y, b1x, b1y)) \
        | ((d2 == 0) & _on_segment(a1x, a1y, a2x, a2y, b2x, b2y)) \
        | ((d3 == 0) & _on_segment(b1x, b1y, b2x, b2y, a1x, a1y)) \
        | ((d4 == 0) & _on_segment(b1x, b1y, b2x, b2y, a2x, a2y))
    collinear = (d1 == 0) & (d2 == 0)
    if collinear.any():
        dot = (a2x - a1x) * (b2x - b1x) + (a2y - a1y) * (b2y - b1y)
        ux, uy = a2x - a1x, a2y - a1y
        denom = ux * ux + uy * uy
        tb1 = ((b1x - a1x) * ux + (b1y - a1y) * uy) / denom
        tb2 = ((b2x - a1x) * ux + (b2y - a1y) * uy) / denom
        lo = np.maximum(np.minimum(tb1, tb2), 0.0)
        hi = np.minimum(np.maximum(tb1, tb2), 1.0)
        if (collinear & (dot > 0) & (hi > lo)).any():
            return True, True
    if _pieces_inside(ea, eb, region_b) or _pieces_inside(eb, ea, region_a):
        return True, True
    return bool(touch.any()), False


def hull(points: np.ndarray) -> np.ndarray:
    """Positions of the corners of the convex hull of ``points`` (``n x 2``), each place once."""
    p = points - points[0]
    order = np.lexsort((p[:, 1], p[:, 0]))
    corners: list[int] = []
    for way in (order, order[::-1]):
        side: list[int] = []
        for i in way:
            while len(side) > 1 and _orient(*p[side[-2]], *p[side[-1]], *p[i]) <= 0:
                side.pop()
            side.append(int(i))
        corners += side[:-1]
    places = np.array(corners or [0])
    return places[np.unique(points[places], axis=0, return_index=True)[1]]


def widest(points: np.ndarray) -> float:
    """Greatest distance between two of ``points``."""
    p = points[hull(points)]
    return max(float(np.hypot(*(p - q).T).max()) for q in p)
