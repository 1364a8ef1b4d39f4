"""The grid distance join against a brute-force loop over every point and edge."""

import math
import random

import pytest
from pyspark.sql import functions as F

from roadlens.operators.spatial import (
    build_cell_index, line_edges, nearest_line, nearest_lines, pairs_within_distance,
)

POINT = "struct<x:double,y:double>"


def _dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    if len2 == 0:
        return math.hypot(px - ax, py - ay)
    t = ((px - ax) * dx + (py - ay) * dy) / len2
    if t <= 0:
        return math.hypot(px - ax, py - ay)
    if t >= 1:
        return math.hypot(px - bx, py - by)
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def _random_lines(rng, n):
    lines = []
    for i in range(n):
        parts = []
        for _ in range(rng.choice([1, 1, 1, 2])):
            x, y = rng.uniform(-0.02, 0.02), rng.uniform(-0.02, 0.02)
            verts = [(x, y)]
            for _ in range(rng.randint(1, 3)):
                if rng.random() < 0.15:
                    verts.append(verts[-1])  # a repeated vertex: a zero-length edge
                else:
                    verts.append((verts[-1][0] + rng.uniform(-0.004, 0.004),
                                  verts[-1][1] + rng.uniform(-0.004, 0.004)))
            parts.append(verts)
        lines.append((i, parts))
    # One long diagonal crossing many cells.
    lines.append((n, [[(-0.03, -0.03), (0.03, 0.029)]]))
    return lines


def _brute(points, lines, radius):
    pairs = {}
    for pid, px, py in points:
        for lid, parts in lines:
            best = None
            for part in parts:
                edges = list(zip(part, part[1:])) or [(part[0], part[0])]
                for (ax, ay), (bx, by) in edges:
                    d = _dist(px, py, ax, ay, bx, by)
                    best = d if best is None else min(best, d)
            if best is not None and best <= radius:
                pairs[(pid, lid)] = best
    return pairs


@pytest.mark.parametrize("cell_factor", [0.5, 2.0, 7.0])
def test_grid_join_equals_brute_force(spark, cell_factor):
    rng = random.Random(11)
    radius = 0.001
    lines = _random_lines(rng, 60)
    points = [(i, rng.uniform(-0.025, 0.025), rng.uniform(-0.025, 0.025)) for i in range(400)]
    # Points exactly on vertices and on cell borders.
    points += [(1000 + i, parts[0][0][0], parts[0][0][1]) for i, (_, parts) in enumerate(lines[:20])]
    points += [(2000 + k, k * radius * 2, 0.0) for k in range(-5, 5)]
    line_df = spark.createDataFrame(
        [(lid, [[{"x": x, "y": y} for x, y in part] for part in parts]) for lid, parts in lines],
        f"segment_id long, geom array<array<{POINT}>>")
    point_df = spark.createDataFrame(points, "collision_id long, lon double, lat double").repartition(3)
    index = build_cell_index(line_edges(line_df, "segment_id", "geom"), radius, radius * cell_factor)
    got = {(r["collision_id"], r["segment_id"]): r["distance"]
           for r in pairs_within_distance(point_df, index, ["collision_id"], ["segment_id"]).collect()}
    want = _brute(points, lines, radius)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-15)

    nearest = {r["collision_id"]: (r["segment_id"], r["distance"])
               for r in nearest_line(point_df, index, "collision_id", "segment_id", []).collect()}
    for pid in {p for p, _ in want}:
        best = min(d for (p, _), d in want.items() if p == pid)
        winners = sorted(lid for (p, lid), d in want.items() if p == pid and d == best)
        assert nearest[pid] == (winners[0], pytest.approx(best, abs=1e-15))
    assert set(nearest) == {p for p, _ in want}


def test_nearest_spans_all_rows_of_a_key(spark):
    line_df = spark.createDataFrame([(1, [[{"x": 0.0, "y": 0.0}, {"x": 0.01, "y": 0.0}]])],
                                    f"segment_id long, geom array<array<{POINT}>>")
    # Two reports of one crash: only the second is near the line, and it must win.
    pts = spark.createDataFrame([(7, 0.5, 0.5), (7, 0.005, 0.0004), (8, None, 0.0)],
                                "collision_id long, lon double, lat double")
    index = build_cell_index(line_edges(line_df, "segment_id", "geom"), 0.001)
    rows = nearest_line(pts, index, "collision_id", "segment_id", []).collect()
    assert [(r["collision_id"], r["lon"], r["segment_id"]) for r in rows] == [(7, 0.005, 1)]


def test_salted_join_matches_broadcast(spark, monkeypatch):
    import roadlens.operators.spatial as spatial
    rng = random.Random(5)
    lines = _random_lines(rng, 30)
    points = [(i, rng.uniform(-0.02, 0.02), rng.uniform(-0.02, 0.02)) for i in range(300)]
    # A crowded spot: many reports at one place.
    points += [(5000 + i, 0.001, 0.001) for i in range(200)]
    line_df = spark.createDataFrame(
        [(lid, [[{"x": x, "y": y} for x, y in part] for part in parts]) for lid, parts in lines],
        f"segment_id long, geom array<array<{POINT}>>")
    point_df = spark.createDataFrame(points, "collision_id long, lon double, lat double")
    index = build_cell_index(line_edges(line_df, "segment_id", "geom"), 0.001)
    broadcast_rows = sorted(map(tuple, pairs_within_distance(point_df, index, ["collision_id"],
                                                             ["segment_id"]).collect()))
    monkeypatch.setattr(spatial, "BROADCAST_INDEX_ROWS", 0)
    plan_rows = pairs_within_distance(point_df, index, ["collision_id"], ["segment_id"])
    assert sorted(map(tuple, plan_rows.collect())) == broadcast_rows


def test_only_edges_of_crowded_cells_are_repeated(spark, monkeypatch):
    import roadlens.operators.spatial as spatial
    rng = random.Random(8)
    line_df = spark.createDataFrame(
        [(lid, [[{"x": x, "y": y} for x, y in part] for part in parts]) for lid, parts in _random_lines(rng, 30)],
        f"segment_id long, geom array<array<{POINT}>>")
    points = [(i, rng.uniform(-0.02, 0.02), rng.uniform(-0.02, 0.02)) for i in range(300)]
    index = build_cell_index(line_edges(line_df, "segment_id", "geom"), 0.001)

    def matched(points):
        df = spark.createDataFrame(points, "collision_id long, lon double, lat double")
        return (sorted(map(tuple, nearest_line(df, index, "collision_id", "segment_id", []).collect())),
                spatial._dealt(df, index, "lon", "lat")[1].count())

    crowd = points + [(5000 + i, 0.001, 0.001) for i in range(200)]
    nearest, _ = matched(crowd)
    monkeypatch.setattr(spatial, "BROADCAST_INDEX_ROWS", 0)
    monkeypatch.setattr(spatial, "POINTS_PER_PART", 60)
    assert matched(points)[1] == index.rows
    again, dealt = matched(crowd)
    here = index.edges.where("cx = 0 AND cy = 0").count()
    assert again == nearest
    assert dealt == index.rows + 3 * here


def test_no_nested_loop_join_in_match(spark):
    line_df = spark.createDataFrame([(1, [[{"x": 0.0, "y": 0.0}, {"x": 0.01, "y": 0.0}]])],
                                    f"segment_id long, geom array<array<{POINT}>>")
    pts = spark.createDataFrame([(1, 0.001, 0.0)], "collision_id long, lon double, lat double")
    index = build_cell_index(line_edges(line_df, "segment_id", "geom"), 0.001)
    plan = nearest_line(pts, index, "collision_id", "segment_id", []).select(F.col("segment_id"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in text and "Cartesian" not in text


def test_nearest_lines_keep_columns_and_equally_near_lines(spark):
    lines = spark.createDataFrame([(1, [[(0.0, 0.0), (1.0, 0.0)]]), (2, [[(0.0, 0.0002), (1.0, 0.0002)]]), (3, [[(0.0, 0.0007), (1.0, 0.0007)]])],
                                  "segment_id bigint, geom array<array<struct<x:double,y:double>>>")
    index = build_cell_index(line_edges(lines, "segment_id"), 0.001)
    points = spark.createDataFrame([(2021, 0.5, 0.0001), (2022, 0.5, 0.0001), (2021, 0.5, 0.0006), (2021, 0.5, 0.5)], "year int, x double, y double")
    found = nearest_lines(points, index, "segment_id", x="x", y="y")
    assert sorted(map(tuple, found.collect())) == [(2021, 0.5, 0.0001, 1), (2021, 0.5, 0.0001, 2), (2021, 0.5, 0.0006, 3), (2022, 0.5, 0.0001, 1), (2022, 0.5, 0.0001, 2)]
