"""Near-duplicate vectors by a range join in subspaces.

Unit vectors with a cosine of c are sqrt(2 - 2c) apart.  After a rotation the
coordinates are split into blocks; by the pigeonhole principle two close vectors
are within their share of the squared distance in at least one block.  Each block
is joined on a grid over its first coordinates, whose cells are twice as wide as
that share reaches, and every pair that meets is verified exactly.  A pair counts
in the first block that brings it together, so it counts once.
"""

from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.llm.corpus import read, stored
from muniflow.operators.graph import connected_components

SLACK = 1e-6  # rounding of the rotation may not lose a pair
CHUNK = 2000


@cache
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size`` dimensions."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _unit(vectors: pd.Series) -> np.ndarray:
    own = np.stack(vectors.to_numpy()).astype(np.float64)
    own /= np.abs(own).max(1, keepdims=True)  # squares of very large or small values stay finite
    return own / np.linalg.norm(own, axis=1, keepdims=True)


def _parts(size: int, blocks: int) -> list[slice]:
    edges = np.linspace(0, size, min(blocks, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]


def _share(part: slice, size: int, cosine: float) -> float:
    """How far apart two vectors may be in a block that holds its part of their distance."""
    return np.sqrt((2 - 2 * cosine) * (part.stop - part.start) / size) + SLACK


def _cells(cosine: float, blocks: int, grid_dims: int):
    def place(batches):
        for rows in batches:
            found = []
            for size, own in rows.groupby(rows["vector"].map(len)):
                turned = _unit(own["vector"]) @ rotation(size)
                for block, part in enumerate(_parts(size, blocks)):
                    share = _share(part, size, cosine)
                    x = turned[:, part][:, :grid_dims]
                    home = np.floor(x / (2 * share)).astype(int)
                    side = np.where(x / (2 * share) - home < 0.5, -1, 1)
                    for step in product((0, 1), repeat=x.shape[1]):
                        cell = home + side * np.array(step)
                        names = [",".join(map(str, (size, block, *c))) for c in cell.tolist()]
                        found.append(pd.DataFrame({"node": own["node"], "label": own["label"], "cell": names, "home": not any(step)}))
            if found:
                yield pd.concat(found)
    return place


def _compare(cosine: float, blocks: int):
    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links of the vectors at home in a cell to all that reach into it."""
        block = int(key[1].split(",")[1])
        a, b = rows[rows["side"] == "home"], rows[rows["side"] == "near"]
        if not len(a) or not len(b):
            return pd.DataFrame({"node": [], "links": [], "other": []})
        ua, ub = _unit(a["vector"]), _unit(b["vector"])
        i, j = np.nonzero(ua @ ub.T >= cosine - SLACK)
        exact = np.einsum("ij,ij->i", ua[i], ub[j]) >= cosine
        i, j = i[exact], j[exact]
        turn, parts = rotation(ua.shape[1]), _parts(ua.shape[1], blocks)
        apart = (ua[i] - ub[j]) @ turn
        within = np.stack([np.linalg.norm(apart[:, p], axis=1) <= _share(p, len(turn), cosine) - SLACK / 2 for p in parts])
        first = (within.argmax(0) == block) & (a["node"].to_numpy()[i] != b["node"].to_numpy()[j])
        i, j = i[first], j[first]
        nodes, copies = a["node"].to_numpy(), b["copies"].to_numpy()
        counts = np.bincount(i, copies[j], len(a)).astype(int)
        # One edge per vector to the root of its group within this cell keeps all groups connected.
        names = np.unique(np.concatenate([nodes[i], b["node"].to_numpy()[j]]))
        x, y = np.searchsorted(names, nodes[i]), np.searchsorted(names, b["node"].to_numpy()[j])
        root = np.arange(len(names))
        while True:
            low = root.copy()
            np.minimum.at(low, x, root[y])
            np.minimum.at(low, y, root[x])
            low = low[low]
            if (low == root).all():
                break
            root = low
        return pd.concat([pd.DataFrame({"node": nodes, "links": counts, "other": nodes})[counts > 0],
                          pd.DataFrame({"node": names, "links": 0, "other": names[root]})])
    return links


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, blocks: int = 4, grid_dims: int = 3) -> DataFrame:
    """Link vectors of the same label whose cosine is ``cosine`` or more.

    Returns ``vec_id, n_links, component_id, kept`` per row of ``vectors``: the
    number of rows linked to it, the smallest id that links lead to, and whether
    that is its own.  Vectors that are null, empty or all zero, hold null, NaN or
    infinite components, or have no label link with nothing.  Equal vectors are
    compared once; their copies count as links of one another.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    marked = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.when(
        usable, F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))).alias("_same"),
        F.col("embedding").cast("array<double>").alias("_vector"))
    classes = stored(marked.filter("_same is not null").groupBy("label", "_same").agg(
        F.min("vec_id").alias("_first"), F.count(F.lit(1)).alias("copies"), F.first("_vector").alias("vector")).withColumn(
        "node", F.monotonically_increasing_id()), "vector-classes")
    cells = stored(classes.select("node", "label", "vector").mapInPandas(
        _cells(cosine, blocks, grid_dims), "node long, label long, cell string, home boolean"), "vector-cells")
    # Cells with more vectors than a task should hold are compared chunk by chunk.
    sizes = cells.groupBy("label", "cell").agg(F.count_if("home").alias("_home"), F.count(F.lit(1)).alias("_near")).filter(
        "_home > 0 and _near > 1").withColumns({c: F.ceil(F.col(c) / CHUNK).cast("int") for c in ("_home", "_near")})
    dealt = cells.join(sizes, ["label", "cell"])
    own, all_of = (lambda n: F.array(F.pmod(F.xxhash64("node"), n).cast("int"))), (lambda n: F.sequence(F.lit(0), F.col(n) - 1))
    near = dealt.select("node", "label", "cell", F.lit("near").alias("side"), F.explode(all_of("_home")).alias("_i"), own(F.col("_near"))[0].alias("_j"))
    home = dealt.filter("home").select("node", "label", "cell", F.lit("home").alias("side"), own(F.col("_home"))[0].alias("_i"), F.explode(all_of("_near")).alias("_j"))
    met = home.unionByName(near).join(classes.select("node", "vector", "copies"), "node")
    links = stored(met.groupBy("label", "cell", "_i", "_j").applyInPandas(
        _compare(cosine, blocks), "node long, links long, other long"), "vector-links")
    counts = links.groupBy("node").agg(F.sum("links").alias("_links"))
    groups = classes.select("node", "_first").join(connected_components(links, "node", "other"), "node")
    smallest = groups.groupBy("component").agg(F.min("_first").alias("_component"))
    found = classes.select("node", "label", "_same", "copies", "_first").join(counts, "node", "left").join(
        groups.join(smallest, "component").select("node", "_component"), "node", "left").select(
        "label", "_same", (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("_n"),
        F.coalesce("_component", "_first").alias("_component"))
    result = marked.drop("_vector").join(found, ["label", "_same"], "left")
    component = F.coalesce("_component", "vec_id")
    return result.select("vec_id", F.coalesce("_n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def vector_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of every row of ``embeddings``."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))
