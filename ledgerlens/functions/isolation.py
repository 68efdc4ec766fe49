"""Isolation forest trees in numpy (Liu, Ting and Zhou, 2008).

A tree is a set of node rows: ``node``, ``feature`` (-1 for a leaf), ``threshold``,
``left``, ``right`` and ``size`` (points that reached a leaf). A forest is stored in runs of
consecutive nodes: ``tree``, ``first_node`` and one array for each of the other columns.
Fitting one tree and following a block of points through a few trees are pure numpy, called
from Spark's grouped maps: one group per tree, and one per block of points and group of trees.
This module is pickled by value, so Python workers do not need the package installed.
"""

from __future__ import annotations

import math
import sys
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_COLUMNS = ("feature", "threshold", "left", "right", "size")
FOREST_SCHEMA = ("tree int, first_node int, feature array<int>, threshold array<double>, left array<int>, right array<int>, "
                 "size array<int>")
# Nodes in one stored run: few enough that a batch of rows stays small.
RUN_NODES = 256
EULER = 0.5772156649015329


def average_path(n: np.ndarray | float) -> np.ndarray:
    """c(n): average path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def fit_tree(points: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict[str, np.ndarray]:
    """Grow one isolation tree on ``points`` (rows x features)."""
    feature, threshold, left, right, size = array("i"), array("d"), array("i"), array("i"), array("i")

    def new_node():
        feature.append(-1), threshold.append(0.0), left.append(-1), right.append(-1), size.append(0)
        return len(feature) - 1

    root = new_node()
    stack = [(root, np.arange(points.shape[0]), 0)]
    while stack:
        node, idx, depth = stack.pop()
        if depth >= max_depth or idx.size <= 1:
            size[node] = int(idx.size)
            continue
        sub = points[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            size[node] = int(idx.size)
            continue
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        ln, rn = new_node(), new_node()
        feature[node], threshold[node], left[node], right[node] = f, t, ln, rn
        stack.append((ln, idx[go_left], depth + 1))
        stack.append((rn, idx[~go_left], depth + 1))
    return {"feature": np.array(feature, dtype="int32"), "threshold": np.array(threshold, dtype="float64"),
            "left": np.array(left, dtype="int32"), "right": np.array(right, dtype="int32"),
            "size": np.array(size, dtype="int32")}


def fit_group(features: list[str], sample_size: int, seed: int):
    """``applyInPandas`` function: the rows of one tree's sample -> that tree's nodes in runs."""
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        points = pdf[features].to_numpy(dtype="float64")
        if len(points) > sample_size:
            points = points[np.argsort(pdf["u"].to_numpy())[:sample_size]]
        rng = np.random.default_rng([seed, tree])
        t = fit_tree(points, rng, max_depth)
        starts = np.arange(0, len(t["feature"]), RUN_NODES, dtype="int32")
        return pd.DataFrame({"tree": np.full(len(starts), tree, dtype="int32"), "first_node": starts,
                             **{c: [t[c][i:i + RUN_NODES] for i in starts] for c in NODE_COLUMNS}})

    return fit


def path_lengths(points: np.ndarray, tree: dict[str, np.ndarray]) -> np.ndarray:
    """Path length of each point in one tree, with c(size) added at the leaf."""
    node = np.zeros(points.shape[0], dtype="int64")
    depth = np.zeros(points.shape[0], dtype="float64")
    active = tree["feature"][node] >= 0
    while active.any():
        at = node[active]
        f = tree["feature"][at]
        go_left = points[active, f] < tree["threshold"][at]
        node[active] = np.where(go_left, tree["left"][at], tree["right"][at])
        depth[active] += 1.0
        active = tree["feature"][node] >= 0
    return depth + average_path(tree["size"][node])


# Path lengths are added as whole numbers of this fraction, so their sum doesn't depend on the order.
PATH_UNIT = 2.0 ** -20


def sum_paths(key: list[str], features: list[str]):
    """Cogrouped ``applyInArrow`` function: payments and some trees -> each payment's path lengths, summed up.

    The trees stay in Arrow's columns and are taken out one at a time.
    """

    def run(points: pa.Table, nodes: pa.Table) -> pa.Table:
        x = np.column_stack([points[c].to_numpy() for c in features])
        total = np.zeros(len(x), dtype="int64")
        trees, first = nodes["tree"].to_numpy(), nodes["first_node"].to_numpy()
        for tree in np.unique(trees) if len(x) else ():
            rows = np.flatnonzero(trees == tree)
            runs = nodes.select(NODE_COLUMNS).take(pa.array(rows[np.argsort(first[rows])]))
            arrays = {c: pc.list_flatten(runs[c]).to_numpy() for c in NODE_COLUMNS}
            total += np.rint(path_lengths(x, arrays) / PATH_UNIT).astype("int64")
        return points.select(key).append_column("paths", pa.array(total))

    return run
