"""Two-nearest-neighbour distances between tables.

Reference rows are cut into cells, boxes that hold about equally many different rows, by a
tree of cuts along the widest feature. Each query row is first compared with the rows of the
cell it lies in. The distances found there are bounds: only cells whose box is nearer can
still hold a nearer row, and only those are visited in a second pass. Within a cell a finer
tree leads each query row to the few rows near it, so the work for a query row hardly grows
with the number of reference rows. Only the two smallest distances leave the task.

The nearest rows of a query row far from all reference rows lie at the edges of cells, often not
of its own. So a few rows at these edges are landmarks, known to every task: such a query row
starts in the cell of its nearest landmark.

Equal reference rows are one row with a count, so they neither crowd a cell nor cost more
than one comparison.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import col
from cohortkit.session import materialize

# Bounds of what reaches the driver and every task: the boxes, the rows they are cut from, and
# the features at whose edges landmarks are taken.
MOST_CELLS = 4096
SAMPLED_PER_CELL = 20
EDGE_FEATURES = 3
# Within a task: rows compared at once with a point, the differences held at a time, and the
# widening rings in which further rows are visited, as shares of the first bound.
ROWS_PER_LEAF = 24
DIFFERENCES = 1_000_000
RINGS = (0.4, 0.6, 0.8, 1.0)

_FOUND = "__row long, __qid long, __f array<double>, __cell int, __d1 double, __d2 double"


def _points(features: pd.Series, dims: int) -> np.ndarray:
    return np.stack(features.to_numpy()).astype(np.float64).reshape(-1, dims)


@dataclass
class CellTree:
    """Cuts of a binary tree, whose leaves are the cells: rows with a greater value than
    ``cut`` in feature ``axis`` go to the right child, which follows the left one, ``child``.
    A leaf has no child (0) and holds the number of its cell."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    cell: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, depth: int) -> CellTree:
        """Up to ``2**depth`` cells. The fullest cell is cut next, at the median of the feature
        whose values lie furthest from theirs on average. So 0/1 features that are rarely 1,
        which would part a few rows from all others, come late."""
        axis, cut, child = [0], [np.inf], [0]
        held = [(-len(points), 0, np.arange(len(points)))]
        while held and len(axis) < 2 ** (depth + 1) - 1:
            _, node, rows = heapq.heappop(held)
            if len(rows) < 2:
                break
            part = points[rows]
            middle = np.median(part, axis=0)
            spread = np.abs(part - middle).mean(axis=0)
            k = int(spread.argmax())
            if not spread[k] > 0:
                continue
            values = part[:, k]
            # The median, or the value below it when no row is greater.
            axis[node], cut[node], child[node] = k, min(middle[k], values[values < values.max()].max()), len(axis)
            right = values > cut[node]
            for side in (rows[~right], rows[right]):
                heapq.heappush(held, (-len(side), len(axis), side))
                axis.append(0)
                cut.append(np.inf)
                child.append(0)
        leaf = np.array(child) == 0
        return cls(np.array(axis), np.array(cut), np.array(child), np.where(leaf, np.cumsum(leaf) - 1, -1))

    def cells(self, points: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        while len(rows := rows[self.child[node[rows]] > 0]):
            at = node[rows]
            node[rows] = self.child[at] + (points[rows, self.axis[at]] > self.cut[at])
        return self.cell[node]


def _outside(x: np.ndarray, low, high) -> np.ndarray:
    """How far values lie outside a range."""
    return np.maximum(np.maximum(low - x, x - high), 0)


class NearRows:
    """The two smallest distances from points to ``rows``, of which some are ``repeated``.

    The rows are held in small groups, the leaves of a tree. A point is compared with the
    group it falls into, then with those whose box is nearer than the second-nearest row
    met so far, in widening rings around the point.
    """

    def __init__(self, rows: np.ndarray, repeated: np.ndarray):
        self.tree = tree = CellTree.grow(rows, max(0, math.ceil(math.log2(max(1, len(rows) / ROWS_PER_LEAF)))))
        cell = tree.cells(rows)
        order = np.argsort(cell, kind="stable")
        groups = np.split(order, np.searchsorted(cell[order], np.arange(1, tree.cell.max() + 1)))
        self.groups = [(rows[g], repeated[g], g) for g in groups]
        self.low, self.high = np.zeros((2, len(tree.cell), rows.shape[1]))
        for node in reversed(range(len(tree.cell))):
            parts = [self.groups[tree.cell[node]][0]] * 2
            if left := tree.child[node]:
                parts = [self.low[left : left + 2], self.high[left : left + 2]]
            self.low[node], self.high[node] = parts[0].min(axis=0), parts[1].max(axis=0)

    def two_nearest(self, points: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Per point, the distances to its two nearest rows; those not below ``limit`` may be
        left out, as infinity."""
        return self.search(points, limit)[:, :2]

    def search(self, points: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The distances of ``two_nearest`` and, third, the position of the nearest row."""
        best = np.full((len(points), 3), [np.inf, np.inf, 0])
        home = self.tree.cells(points)
        order = np.argsort(home, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
            self._compare(points, at, home[at[0]], best)
        # A little wider, for rounding.
        reach = np.minimum(best[:, 1], limit) * (1 + 1e-9)
        inner = np.full(len(points), -1.0)
        for share in RINGS:
            outer = reach * share
            for at, cell in self._leaves(points, best, outer, inner):
                self._compare(points, at[home[at] != cell], cell, best)
            inner = outer
        return best

    def _leaves(self, points: np.ndarray, best: np.ndarray, outer: np.ndarray, inner: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Groups and the points from which their box is at least ``inner`` and less than
        ``outer`` away, and nearer than the second-nearest row so far."""
        tree, everything = self.tree, (self.low[0], self.high[0])
        away = (_outside(points, *everything) ** 2).sum(axis=1)
        # Boxes shrink along one feature from parent to child, so only that part of the
        # distance is computed anew; a leaf's own box is tighter.
        waiting = [(0, np.arange(len(points)), away, *everything)]
        while waiting:
            node, at, away, low, high = waiting.pop()
            if not tree.child[node]:
                near = np.sqrt((_outside(points[at], self.low[node], self.high[node]) ** 2).sum(axis=1))
                at = at[(near >= inner[at]) & (near < np.minimum(outer[at], best[at, 1] * (1 + 1e-9)))]
                yield at, tree.cell[node]
                continue
            k = tree.axis[node]
            x = points[at, k]
            rest = away - _outside(x, low[k], high[k]) ** 2
            most = np.minimum(outer[at], best[at, 1] * (1 + 1e-9)) ** 2
            for child in (tree.child[node], tree.child[node] + 1):
                a, b = low.copy(), high.copy()
                a[k], b[k] = self.low[child, k], self.high[child, k]
                further = rest + _outside(x, a[k], b[k]) ** 2
                reached = further < most
                if reached.any():
                    waiting.append((child, at[reached], further[reached], a, b))

    def _compare(self, points: np.ndarray, at: np.ndarray, cell: int, best: np.ndarray) -> None:
        """Bring ``best`` of the points ``at`` up to date with the rows of a group."""
        rows, repeated, position = self.groups[cell]
        chunk = max(1, DIFFERENCES // max(1, rows.size))
        for part in (at[s : s + chunk] for s in range(0, len(at), chunk)):
            # Direct differences rather than the |a|^2 - 2ab + |b|^2 expansion, which loses
            # precision for near-identical rows.
            dist = np.sqrt(((points[part, None, :] - rows[None, :, :]) ** 2).sum(axis=2))
            nearest, each = dist.argmin(axis=1), np.arange(len(dist))
            d1 = dist[each, nearest]
            dist[each, nearest] = np.where(repeated[nearest], d1, np.inf)
            d2 = dist.min(axis=1)
            b1, b2, at1 = best[part].T
            best[part] = np.column_stack([np.minimum(b1, d1), np.minimum(np.maximum(b1, d1), np.minimum(b2, d2)),
                                          np.where(d1 < b1, position[nearest], at1)])


class Landmarks:
    """Reference rows at the edges of the cells of ``tree``, whose boxes reach from ``low`` to ``high``."""

    def __init__(self, rows: np.ndarray, tree: CellTree, low: np.ndarray, high: np.ndarray):
        rows = np.unique(rows, axis=0)
        self.tree, self.low, self.high = tree, low, high
        self.cell, self.rows = tree.cells(rows), NearRows(rows, np.zeros(len(rows), bool))

    def start(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per point, the cell to search first and the distance to the second-nearest landmark.

        That is the cell the point lies in, or the one of the nearest landmark if the box of
        the former is more than half as far away as this landmark."""
        found = self.rows.search(points, np.full(len(points), np.inf))
        own = self.tree.cells(points)
        away = np.sqrt((_outside(points, self.low[own], self.high[own]) ** 2).sum(axis=1))
        return np.where(2 * away > found[:, 0], self.cell[found[:, 2].astype(int)], own), found[:, 1]


def cells_in_reach(points: np.ndarray, home: np.ndarray, limit: np.ndarray, cells: np.ndarray, low: np.ndarray,
                   high: np.ndarray) -> list[np.ndarray]:
    """For each point, the ``cells`` other than its ``home`` whose box, from ``low`` to
    ``high``, is nearer than ``limit``."""
    out: list[np.ndarray] = []
    step = max(1, DIFFERENCES // max(1, len(cells)))
    for s in range(0, len(points), step):
        part = points[s:s + step]
        near = np.zeros((len(part), len(cells)))
        for k in range(points.shape[1]):
            x = part[:, k, None]
            near += np.maximum(np.maximum(low[:, k] - x, x - high[:, k]), 0) ** 2
        # A little wider, for rounding.
        reached = (np.sqrt(near) < limit[s:s + step, None] * (1 + 1e-9)) & (cells != home[s:s + step, None])
        out += [cells[row] for row in reached]
    return out


def finite(c: F.Column) -> F.Column:
    """Infinity (no second reference row) becomes NULL."""
    return F.when(c < F.lit(float("inf")), c)


def _compare(queries: DataFrame, refs: DataFrame, dims: int, rows_per_block: int, size: int | None = None) -> DataFrame:
    """The two smallest distances from each query row to the reference rows of its cell.
    Cells with many query rows are dealt over several tasks. ``size``, when given, is the
    number of query rows. A row's ``__limit`` is infinite or the distance to a second reference
    row that is known already, in whatever cell: it stands in for greater second distances."""

    def per_cell(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        best = np.full((len(left), 2), np.inf)
        if len(left) and len(right):
            rows = NearRows(_points(right["__f"], dims), right["__n"].to_numpy() > 1)
            best = rows.two_nearest(_points(left["__f"], dims), left["__limit"].to_numpy())
        return left[["__row", "__qid", "__f", "__cell"]].assign(
            __d1=best[:, 0], __d2=np.minimum(best[:, 1], left["__limit"].to_numpy()))

    if size is not None and size <= rows_per_block:
        return queries.groupBy("__cell").cogroup(refs.groupBy("__cell")).applyInPandas(per_cell, _FOUND)
    parts = F.broadcast(queries.groupBy("__cell").agg(F.ceil(F.count(F.lit(1)) / rows_per_block).alias("__parts")))
    q = queries.join(parts, "__cell").withColumn("__part", F.pmod(F.xxhash64("__row"), F.col("__parts"))).drop("__parts")
    r = refs.join(parts, "__cell").withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__parts") - 1))).drop("__parts")
    return q.groupBy("__cell", "__part").cogroup(r.groupBy("__cell", "__part")).applyInPandas(per_cell, _FOUND)


def _nearest_two(queries: DataFrame, references: DataFrame, features, id_col: str, rows_per_block: int,
                 exact_second: bool) -> DataFrame:
    features = list(features)
    dims = len(features)
    point = F.array(*[col(c).cast("double") for c in features]).alias("__f")
    q = queries.select(F.monotonically_increasing_id().alias("__row"), col(id_col).cast("long").alias("__qid"), point)
    r = references.select(point).groupBy("__f").agg(F.count(F.lit(1)).alias("__n"))
    sizes = {x["s"]: x["count"] for x in queries.select(F.lit(0).alias("s")).unionByName(
        references.select(F.lit(1).alias("s"))).groupBy("s").count().collect()}
    large = max(sizes.values(), default=0) > rows_per_block
    if large:
        r = materialize(r, "references")
    n = r.count() if large else sizes.get(1, 0)
    depth = max(0, math.ceil(math.log2(max(1, min(MOST_CELLS, n / rows_per_block)))))
    if depth == 0:
        one = F.lit(0).alias("__cell")
        q = q.select("*", F.lit(float("inf")).alias("__limit"), one)
        found = _compare(materialize(q, "queries") if large else q, r.select("*", one), dims, rows_per_block, sizes.get(0, 0))
        return found.select(F.col("__qid").alias(id_col), finite(F.col("__d1")).alias("d1"), finite(F.col("__d2")).alias("d2"))

    sample = r.select("__f").sample(min(1.0, SAMPLED_PER_CELL * 2**depth / n), seed=7).toPandas()
    drawn = _points(sample["__f"], dims) if len(sample) else np.zeros((0, dims))
    tree = CellTree.grow(drawn, depth)

    @F.pandas_udf("int")
    def cell_of(f: pd.Series) -> pd.Series:
        return pd.Series(tree.cells(_points(f, dims)) if len(f) else [], dtype="int32")

    r = materialize(r.withColumn("__cell", cell_of("__f")), "cells")
    spread = np.ptp(drawn, axis=0) if len(drawn) else np.zeros(dims)
    widest = np.argsort(-spread)[:EDGE_FEATURES].tolist()
    boxes = r.groupBy("__cell").agg(
        *[edge(F.col("__f")[k]).alias(f"{name}{k}") for name, edge in (("low", F.min), ("high", F.max)) for k in range(dims)],
        *[edge("__f", F.col("__f")[k]).alias(f"{name}{k}") for name, edge in (("lowest", F.min_by), ("highest", F.max_by))
          for k in widest]).toPandas().sort_values("__cell")
    cells = boxes["__cell"].to_numpy()
    low, high = (boxes[[f"{name}{k}" for k in range(dims)]].to_numpy() for name in ("low", "high"))
    edges = [_points(boxes[f"{name}{k}"], dims) for name in ("lowest", "highest") for k in widest]
    landmarks = Landmarks(np.vstack(edges), tree, low, high)

    @F.pandas_udf("__cell int, __limit double")
    def start(f: pd.Series) -> pd.DataFrame:
        cell, limit = landmarks.start(_points(f, dims)) if len(f) else ([], [])
        return pd.DataFrame({"__cell": cell, "__limit": limit})

    @F.pandas_udf("array<int>")
    def others(f: pd.Series, home: pd.Series, limit: pd.Series) -> pd.Series:
        if not len(f):
            return pd.Series([], dtype=object)
        return pd.Series(cells_in_reach(_points(f, dims), home.to_numpy(), limit.to_numpy(), cells, low, high))

    q = materialize(q.withColumn("__start", start("__f")).select("__row", "__qid", "__f", "__start.*"), "queries")
    first = materialize(_compare(q, r, dims, rows_per_block), "first-distances")
    # Without a second distance there is no bound.
    limit = F.col("__d2") if exact_second else F.when(finite(F.col("__d2")).isNull(), F.col("__d2")).otherwise(F.col("__d1"))
    visits = first.select("__row", "__qid", "__f", F.col("__d2").alias("__limit"), F.explode(others("__f", "__cell", limit)).alias("__cell"))
    second = _compare(materialize(visits, "visits"), r, dims, rows_per_block)
    both = first.unionByName(second.filter(finite(F.col("__d1")).isNotNull())).groupBy("__row", "__qid").agg(
        F.array_sort(F.flatten(F.collect_list(F.array("__d1", "__d2")))).alias("__ds"))
    return both.select(F.col("__qid").alias(id_col), finite(F.col("__ds")[0]).alias("d1"), finite(F.col("__ds")[1]).alias("d2"))


def knn_distances(queries: DataFrame, references: DataFrame, features, id_col: str, rows_per_block: int = 20_000) -> DataFrame:
    """Exact distances ``d1 <= d2`` from each query row to its two nearest reference rows
    (identical reference rows count separately). Rows must have no NULL feature.
    Returns (``id_col``, d1, d2); d2 is NULL when there is a single reference row.

    Cells hold about ``rows_per_block`` different reference rows, more in tables of over
    ``MOST_CELLS`` times as many.
    """
    return _nearest_two(queries, references, features, id_col, rows_per_block, exact_second=True)


def knn_distances_approx(queries: DataFrame, references: DataFrame, features, id_col: str, rows_per_block: int = 20_000) -> DataFrame:
    """Like ``knn_distances``, but only ``d1`` is sure to be exact. Cells are visited only if they
    can hold a nearer row than the nearest one so far, which are far fewer; ``d2`` is the
    distance to the second-nearest row met, so it may be too large."""
    return _nearest_two(queries, references, features, id_col, rows_per_block, exact_second=False)
