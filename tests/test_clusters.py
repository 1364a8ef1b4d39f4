"""Clusters of points against brute force, and how many rows dense points take."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from roadlens.operators.clusters import SPLIT, _tile_clusters, clustered_cells, points_in_cells

LINK = 0.0002


def clusters_of(points):
    """Sets of points chained within the link distance."""
    left, found = set(points), []
    while left:
        cluster, edge = set(), [left.pop()]
        while edge:
            p = edge.pop()
            cluster.add(p)
            near = {q for q in left if q[0] == p[0] and math.sqrt((q[1] - p[1]) ** 2 + (q[2] - p[2]) ** 2) <= LINK}
            left -= near
            edge.extend(near)
        found.append(cluster)
    return found


@pytest.mark.parametrize("spread, number", [(0.03, 2500), (0.004, 1500), (0.0009, 800)])
def test_clusters_equal_brute_force(spark, tmp_path, spread, number):
    chance = random.Random(7)
    points = {(chance.randrange(2), -74 + chance.random() * spread, 40.7 + chance.random() * spread) for _ in range(number)}
    # two dense groups whose edges are a little nearer or farther than the link distance
    for gap, y in ((0.0001999, 41), (0.0002001, 41.01)):
        points |= {(0, -74 - chance.random() * 2e-5, y + chance.random() * 2e-5) for _ in range(40)}
        points |= {(0, -74 + gap + chance.random() * 2e-5, y + chance.random() * 2e-5) for _ in range(40)}
        points |= {(0, -74.0, y + 1e-5), (0, -74 + gap, y + 1e-5)}
    rows = [(*p, 1, i) for i, p in enumerate(sorted(points))]
    ids = {r[:3]: r[4] for r in rows}
    df = spark.createDataFrame(rows, "period int, x double, y double, count bigint, least_id bigint")
    cells = clustered_cells(df, str(tmp_path), LINK, 3)
    found = {}
    for r in cells.collect():
        total = found.setdefault(r["component"], [r["least_id"], 0, 0, 0.0])
        total[0] = min(total[0], r["least_id"])
        for i, name in enumerate(("count", "points", "sum_x"), 1):
            total[i] += r[name]
    large = [c for c in clusters_of(points) if len(c) >= 3]
    got = sorted((least, count, number, round(x, 6)) for least, count, number, x in found.values() if count >= 3)
    assert got == sorted((min(ids[p] for p in c), len(c), len(c), round(sum(p[1] for p in c), 6)) for c in large)
    some = next(c for c in found if found[c][0] == min(ids[p] for p in large[0]))
    inside = points_in_cells(df, cells.where(cells["component"] == some), LINK)
    assert {tuple(r) for r in inside.collect()} == large[0]


def test_no_pairs_of_dense_boxes_leave_a_tile():
    # boxes of one point in every sub-cell of 20 x 20 cells: each has hundreds of others within the link distance
    side, fine = 20 * SPLIT, LINK / math.sqrt(2) / SPLIT
    fx, fy = (a.ravel() for a in np.meshgrid(np.arange(side), np.arange(side)))
    x, y, one = (fx + 0.5) * fine, (fy + 0.5) * fine, np.ones(side * side, np.int64)
    boxes = pa.table({"tx": 0 * one, "ty": 0 * one, "fx": fx, "fy": fy, "x0": x, "x1": x, "y0": y, "y1": y,
                      "count": one, "points": one, "sum_x": x, "sum_y": y, "least_id": np.arange(side * side)})
    found = _tile_clusters(LINK, 1)(boxes).to_pandas()
    assert len(found) == 20 * 20
    assert found["root"].nunique() == 1 and found["count"].sum() == side * side
