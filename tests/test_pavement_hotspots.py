"""Ratings before and after crash hot spots, against brute force over every pair of points and segments."""

import math

from roadlens import jobs
from roadlens.plans.city import CityTables


def edge_distance(px, py, a, b):
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    along = ((px - a["x"]) * dx + (py - a["y"]) * dy) / (dx * dx + dy * dy) if dx or dy else 0
    along = min(1, max(0, along))
    return math.hypot(px - a["x"] - along * dx, py - a["y"] - along * dy)


def hot_points(crashes):
    """Points of clusters, chained within 0.0002 degrees, that hold ten crashes."""
    left, found = set(crashes), set()
    while left:
        cluster, edge = set(), [left.pop()]
        while edge:
            x, y = edge.pop()
            cluster.add((x, y))
            near = {p for p in left if math.hypot(p[0] - x, p[1] - y) <= 0.0002}
            left -= near
            edge.extend(near)
        if len(set().union(*(crashes[p] for p in cluster))) >= 10:
            found |= cluster
    return found


def test_rating_before_and_after_hot_spots(spark, medium_dir):
    t = CityTables(spark, medium_dir)
    segments = [(r["segment_id"], [e for part in r["geom"] or [] for e in zip(part, part[1:])])
                for r in t.dim_street_segments.select("segment_id", "geom").collect()]
    by_year = {}
    for r in t.fct_crashes_enriched.select("crash_date", "crash_point", "collision_id").collect():
        point = (r["crash_point"]["x"], r["crash_point"]["y"])
        by_year.setdefault(r["crash_date"].year, {}).setdefault(point, set()).add(r["collision_id"])
    boxes = [(s, edges, min(p["x"] for e in edges for p in e), max(p["x"] for e in edges for p in e),
              min(p["y"] for e in edges for p in e), max(p["y"] for e in edges for p in e)) for s, edges in segments if edges]
    nearest = {}

    def nearest_segments(x, y):
        if (x, y) not in nearest:
            close = {s: min(edge_distance(x, y, a, b) for a, b in edges) for s, edges, x0, x1, y0, y1 in boxes
                     if x0 - 0.0011 <= x <= x1 + 0.0011 and y0 - 0.0011 <= y <= y1 + 0.0011}
            nearest[x, y] = {s for s, d in close.items() if d <= min(close.values()) + 1e-12}
        return nearest[x, y]

    inside = {year: set().union(*(nearest_segments(*p) for p in hot_points(crashes))) for year, crashes in by_year.items()}
    ratings = {}
    for r in jobs.link_pavement_to_segments(spark, medium_dir).collect():
        if r["inspection_time"] is not None and r["system_rating"] is not None:
            ratings.setdefault(r["segment_id"], []).append((r["inspection_time"], -r["system_rating"]))
    want = {}
    for segment in {s for s, _ in segments} & ratings.keys():
        for year in {time.year for time, _ in ratings[segment]}:
            earlier = [x for x in ratings[segment] if x[0].year < year]
            if earlier:
                now = max(x for x in ratings[segment] if x[0].year == year)
                want.setdefault((year, segment in inside.get(year, ())), []).append((-max(earlier)[1], -now[1]))
    found = {(r["year"], r["in_hotspot"]): r for r in jobs.rating_before_after_crash_clusters(spark, medium_dir).collect()}
    assert found.keys() == want.keys() and {True, False} == {inside for _, inside in found}
    for key, pairs in want.items():
        before, after = (sum(p[i] for p in pairs) / len(pairs) for i in (0, 1))
        r = found[key]
        assert r["segment_count"] == len(pairs)
        assert abs(r["mean_before"] - before) < 1e-9 and abs(r["mean_after"] - after) < 1e-9
        assert abs(r["mean_change"] - (after - before)) < 1e-9
