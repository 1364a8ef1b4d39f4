"""Single-linkage clusters of points in the plane, for any number and density of points.

Points fall in grid cells so small that all points of a cell are linked. Cells are split
into sub-cells, each summed up by the bounding box of its points, and square tiles of cells
are clustered one by one: a tile has a bounded number of boxes, however many points they
hold. Neighbouring tiles share the cells along their border, so what remains is to connect
the few clusters that reach a border. No list of near pairs leaves a tile, but for the rare
boxes whose distance leaves open whether their points are linked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.graph import connected_components, ensure_checkpoint_dir

# Sub-cells per side of a cell, and cells per side of a tile.
SPLIT = 8
TILE_CELLS = 64
# Grid columns from one period to the next, more than the cells around the globe.
PERIOD_CELLS = 1 << 23
# Most pairs of boxes left open that are shipped to every executor.
BROADCAST_PAIRS = 100_000


def _fine(link: float) -> float:
    return link / math.sqrt(2.0) * (1.0 - 1e-9) / SPLIT


def _boxed(points: DataFrame, link: float) -> DataFrame:
    """``points`` with their sub-cell ``fx, fy``; those without a place or period are left out."""
    place = [F.floor(F.col(c) / F.lit(_fine(link))) for c in ("x", "y")]
    return (points.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("period").isNotNull())
            .withColumn("fx", place[0] + F.col("period").cast("long") * F.lit(PERIOD_CELLS * SPLIT)).withColumn("fy", place[1]))


def _cell(axis: str) -> Column:
    return F.floor(F.col(axis) / F.lit(SPLIT))


def _cell_id() -> Column:
    return F.shiftleft(_cell("fx"), 32) + _cell("fy")


def _tile_clusters(link: float, least: int):
    """The function that clusters the boxes of one tile, see :func:`clustered_cells`."""
    fine, split, tile = _fine(link), SPLIT, TILE_CELLS
    reach = math.ceil(link / fine) + 1
    steps = sorted((math.hypot(max(abs(dx) - 1, 0), max(abs(dy) - 1, 0)), dx, dy)
                   for dx in range(reach + 1) for dy in range(-reach, reach + 1) if (dx, dy) > (0, 0))
    steps = [(dx, dy) for gap, dx, dy in steps if gap * fine <= link * (1 + 1e-6)]

    def connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``root`` after linking nodes a and b: the least node that each is connected to."""
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            if (low == high).all():
                return root
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]

    def cluster(boxes: pa.Table) -> pa.Table:
        col = {name: boxes.column(name).to_numpy() for name in boxes.column_names}
        fx, fy, x0, x1, y0, y1 = (col[c] for c in ("fx", "fy", "x0", "x1", "y0", "y1"))
        cells, first, node = np.unique((fx // split << 32) + fy // split, return_index=True, return_inverse=True)
        cx, cy = fx[first] // split, fy[first] // split
        wide = int(fy.max() - fy.min()) + 1 + 2 * reach
        at = (fx - fx.min()) * wide + fy - fy.min() + reach
        grid = np.full((int(fx.max() - fx.min()) + 1 + reach) * wide + reach, -1, np.int32)
        grid[at] = np.arange(len(at))
        root, left = np.arange(len(cells)), []
        for dx, dy in steps:  # nearest first: most boxes are connected before the far ones are compared
            b = grid[at + dx * wide + dy]
            a = np.flatnonzero(b >= 0)
            b = b[a]
            apart = root[node[a]] != root[node[b]]
            a, b = a[apart], b[apart]
            if not len(a):
                continue
            far = np.sqrt((np.maximum(x1[a], x1[b]) - np.minimum(x0[a], x0[b])) ** 2 + (np.maximum(y1[a], y1[b]) - np.minimum(y0[a], y0[b])) ** 2)
            near = np.sqrt(np.maximum(0, np.maximum(x0[b] - x1[a], x0[a] - x1[b])) ** 2 + np.maximum(0, np.maximum(y0[b] - y1[a], y0[a] - y1[b])) ** 2)
            root = connect(root, node[a[far <= link]], node[b[far <= link]])
            unsure = (far > link) & (near <= link)
            left.append((a[unsure], b[unsure]))
        a, b = (np.concatenate([pair[i] for pair in left]) if left else np.empty(0, np.int64) for i in (0, 1))
        apart = root[node[a]] != root[node[b]]
        a, b = a[apart], b[apart]

        own = (cx // tile == col["tx"][0]) & (cy // tile == col["ty"][0])
        shared = ~own | (cx % tile < 2) | (cy % tile < 2) | (cy % tile >= tile - 2)
        mine = own[node]
        count, points = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
        sum_x, sum_y, least_id = np.zeros(len(cells)), np.zeros(len(cells)), np.full(len(cells), np.iinfo(np.int64).max)
        to = root[node[mine]]
        for total, part in ((count, "count"), (points, "points"), (sum_x, "sum_x"), (sum_y, "sum_y")):
            np.add.at(total, to, col[part][mine])
        np.minimum.at(least_id, to, col["least_id"][mine])
        # a cluster that ends within the tile is complete, and too small below the least count
        unfinished = np.zeros(len(cells), bool)
        unfinished[np.concatenate([root[shared], root[node[a]], root[node[b]]])] = True
        kept = np.flatnonzero((unfinished | (count >= least))[root])
        # the totals of a cluster go with one of its cells
        carrier = np.zeros(len(cells), bool)
        carrier[kept[np.unique(root[kept], return_index=True)[1]]] = True
        carrier = carrier[kept]
        of = root[kept]

        def column(values: np.ndarray, rest: np.ndarray | None = None) -> pa.Array:
            """Values of the cells kept, then those of the pairs left open."""
            nothing = pa.nulls(len(a), pa.from_numpy_dtype(values.dtype))
            return pa.concat_arrays([pa.array(values), nothing if rest is None else pa.array(rest)])

        def pair(values: np.ndarray) -> pa.Array:
            return pa.concat_arrays([pa.nulls(len(kept), pa.int64()), pa.array(values)])

        return pa.table({
            "cell": column(cells[kept], cells[root[node[a]]]), "root": column(cells[of], cells[root[node[b]]]),
            "own": column(own[kept]), "shared": column(shared[kept]),
            **{name: column(np.where(carrier, total[of], 0)) for name, total in
               (("count", count), ("points", points), ("sum_x", sum_x), ("sum_y", sum_y))},
            "least_id": column(np.where(carrier, least_id[of], np.iinfo(np.int64).max)),
            "fx": pair(fx[a]), "fy": pair(fy[a]), "gx": pair(fx[b]), "gy": pair(fy[b])})

    return cluster


def clustered_cells(points: DataFrame, checkpoint_fallback: str, link: float, least: int = 1) -> DataFrame:
    """Clusters of each period's points, chained within ``link`` degrees, by grid cell.

    ``points`` holds distinct ``period, x, y`` with ``count, least_id``, which are added up
    and of which the least is taken. Periods are whole numbers from 0 to 255, such as years
    counted from some year on; they are laid side by side on one grid, too far apart to touch.
    Returns ``cell, component, count, least_id, points, sum_x, sum_y``, whose totals over a component are those
    of the cluster. Clusters with a count below ``least`` may be left out.
    """
    ensure_checkpoint_dir(points.sparkSession, checkpoint_fallback)
    boxes = _boxed(points, link).groupBy("fx", "fy").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"), F.sum("count").alias("count"),
        F.min("least_id").alias("least_id"), F.count("*").alias("points"), F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"))
    # each cell goes to every tile that holds a cell up to two steps before it
    tiles = F.array_distinct(F.array(*[
        F.struct(F.floor((_cell("fx") - dx) / TILE_CELLS).alias("tx"), F.floor((_cell("fy") - dy) / TILE_CELLS).alias("ty"))
        for dx in (0, 2) for dy in (-2, 0, 2)]))
    found = (boxes.withColumn("tile", F.explode(tiles)).select("tile.tx", "tile.ty", *boxes.columns).groupBy("tx", "ty")
             .applyInArrow(_tile_clusters(link, least), "cell bigint, root bigint, own boolean, shared boolean, count bigint, points bigint, "
                           "sum_x double, sum_y double, least_id bigint, fx bigint, fy bigint, gx bigint, gy bigint").checkpoint())
    links = found.where("shared AND cell != root").select(F.col("cell").alias("src"), F.col("root").alias("dst"))
    unsure = found.where("own IS NULL").select(F.col("cell").alias("src"), F.col("root").alias("dst"), "fx", "fy", "gx", "gy")
    number = unsure.count()
    if number:
        places = _boxed(points.select("period", "x", "y"), link)
        few = F.broadcast if number <= BROADCAST_PAIRS else lambda pairs: pairs
        theirs = places.select(F.col("fx").alias("gx"), F.col("fy").alias("gy"), F.col("x").alias("x2"), F.col("y").alias("y2"))
        gap_x, gap_y = F.col("x") - F.col("x2"), F.col("y") - F.col("y2")
        mine = places.select("fx", "fy", "x", "y").join(few(unsure), ["fx", "fy"])
        links = links.union(mine.join(theirs.join(few(unsure.select("gx", "gy").distinct()), ["gx", "gy"], "left_semi"), ["gx", "gy"])
                            .where(F.sqrt(gap_x * gap_x + gap_y * gap_y) <= F.lit(link)).select("src", "dst").distinct())
    links = links.checkpoint()
    names = connected_components(links, links.select(F.col("src").alias("id")).union(links.select("dst")))
    totals = ["count", "least_id", "points", "sum_x", "sum_y"]
    return (found.where("own OR count > 0").join(names, F.col("root") == F.col("id"), "left")
            .select("cell", F.coalesce("component", "root").alias("component"), *totals))


def points_in_cells(points: DataFrame, cells: DataFrame, link: float) -> DataFrame:
    """The ``period, x, y`` of ``points`` that lie in the given cells of a clustering."""
    return _boxed(points, link).withColumn("cell", _cell_id()).join(cells.select("cell").distinct(), "cell", "left_semi").select("period", "x", "y")
