"""Network and clustering jobs on the small tables against plain-Python brute force."""

import math
from collections import deque

from roadlens import jobs
from roadlens.plans.city import CityTables


def _touch_points(dim_rows):
    touch = {}
    for r in dim_rows:
        if r["geom"] is None:
            continue
        pts = set()
        for part in r["geom"]:
            if part:
                pts.add((part[0]["x"], part[0]["y"]))
                pts.add((part[-1]["x"], part[-1]["y"]))
        if pts:
            touch[r["segment_id"]] = pts
    return touch


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_and_hops(spark, small_dir):
    dim = CityTables(spark, small_dir).dim_street_segments.collect()
    touch = _touch_points(dim)
    by_point = {}
    for s, pts in touch.items():
        for p in pts:
            by_point.setdefault(p, []).append(s)
    pairs = [(a, b) for segs in by_point.values() for a in segs for b in segs if a < b]
    roots = _union_find(list(touch), pairs)
    sizes = {}
    for s, r in roots.items():
        sizes[r] = sizes.get(r, 0) + 1
    got = {r["segment_id"]: (r["component_id"], r["component_size"])
           for r in jobs.road_network_components(spark, small_dir).collect()}
    assert got == {s: (r, sizes[r]) for s, r in roots.items()}

    kinds = {r["segment_id"]: r["roadway_type"] for r in dim}
    nbrs = {s: set() for s in touch}
    for a, b in pairs:
        nbrs[a].add(b)
        nbrs[b].add(a)
    hops = {s: (0 if kinds[s] in ("highway", "ramp") else None) for s in touch}
    queue = deque(s for s, h in hops.items() if h == 0)
    while queue:
        a = queue.popleft()
        for b in nbrs[a]:
            if hops[b] is None:
                hops[b] = hops[a] + 1
                queue.append(b)
    got_hops = {r["segment_id"]: r["hops"] for r in jobs.hops_to_nearest_highway(spark, small_dir).collect()}
    assert got_hops == hops


def test_street_corridors(spark, small_dir):
    t = CityTables(spark, small_dir)
    dim = [r for r in t.dim_street_segments.collect() if r["full_street_name"] is not None]
    touch = _touch_points(dim)
    names = {r["segment_id"]: r["full_street_name"] for r in dim}
    by_key = {}
    for s, pts in touch.items():
        for p in pts:
            by_key.setdefault((names[s], p), []).append(s)
    pairs = [(a, b) for segs in by_key.values() for a in segs for b in segs if a < b]
    roots = _union_find([r["segment_id"] for r in dim], pairs)
    fct = t.fct_crashes_enriched.collect()
    severity = {}
    segment_of = {}
    for r in fct:
        segment_of[r["collision_id"]] = r["segment_id"]
        if r["persons_killed"] is not None and r["persons_injured"] is not None:
            sev = 5 * r["persons_killed"] + r["persons_injured"]
            severity[r["collision_id"]] = max(severity.get(r["collision_id"], sev), sev)
    want = {}
    for s, r in roots.items():
        want.setdefault(r, [0, 0, 0])[0] += 1
    for cid, seg in segment_of.items():
        if seg in roots:
            entry = want[roots[seg]]
            entry[1] += 1
            entry[2] += severity.get(cid, 0)
    got = {r["corridor_id"]: [r["segment_count"], r["crash_count"], r["severity_score"]]
           for r in jobs.street_corridors(spark, small_dir).collect()}
    assert got == want


def test_hotspot_clusters(spark, small_dir):
    fct = CityTables(spark, small_dir).fct_crashes_enriched.collect()
    pts = sorted({(r["crash_point"]["x"], r["crash_point"]["y"]) for r in fct})
    pairs = [(i, j) for i in range(len(pts)) for j in range(i + 1, len(pts))
             if math.hypot(pts[i][0] - pts[j][0], pts[i][1] - pts[j][1]) <= 0.0002]
    roots = _union_find(list(range(len(pts))), pairs)
    index = {p: i for i, p in enumerate(pts)}
    crashes = {}
    for r in fct:
        root = roots[index[(r["crash_point"]["x"], r["crash_point"]["y"])]]
        crashes.setdefault(root, set()).add(r["collision_id"])
    want = {min(ids): len(ids) for ids in crashes.values() if len(ids) >= 10}
    got = {r["cluster_id"]: r["crash_count"] for r in jobs.crash_hotspot_clusters(spark, small_dir).collect()}
    assert got == want


def test_map_tiles_of_one_zoom_level(spark, small_dir):
    tiles = jobs.crash_map_tiles(spark, small_dir)
    level = CityTables(spark, small_dir).store.load_slice("crash_map_tiles", 12)
    assert sorted(level.collect()) == sorted(tiles.where("zoom = 12").collect()) != []
    assert {f.split("_slice=")[1].split("/")[0] for f in level.inputFiles()} == {"12"}
