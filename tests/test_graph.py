"""Graph operators against plain-Python union-find and breadth-first search."""

import random
from collections import deque

from roadlens.operators.graph import _least_neighbour, bfs_hops, connected_components
from tests.shuffles import large_tables, shuffles


def _components(n, edges):
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    n = 300
    # A long path (deep chain), random extra edges, self loops, repeats and isolated nodes.
    edges = [(i, i + 1) for i in range(0, 120)] + [(rng.randrange(150, n), rng.randrange(150, n)) for _ in range(90)]
    edges += [(5, 5), (3, 4), (4, 3)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"),
                               spark.createDataFrame([(i,) for i in range(n)], "id long"))
    assert {r["id"]: r["component"] for r in got.collect()} == _components(n, edges)


def test_bfs_matches_python(spark):
    rng = random.Random(3)
    n = 120
    links = [(i, f"p{i}") for i in range(n)] + [(i + 1, f"p{i}") for i in range(0, 25)]
    links += [(rng.randrange(n), f"q{k}") for k in range(40)] + [(rng.randrange(n), f"q{k}") for k in range(40)]
    sources = [0, 90]
    adj = {}
    for a, via in links:
        adj.setdefault(via, set()).add(a)
    nbrs = {i: set() for i in range(n)}
    for group in adj.values():
        for a in group:
            nbrs[a] |= group - {a}
    want = {i: None for i in range(n)}
    queue = deque(sources)
    for s in sources:
        want[s] = 0
    while queue:
        a = queue.popleft()
        for b in nbrs[a]:
            if want[b] is None:
                want[b] = want[a] + 1
                queue.append(b)
    got = bfs_hops(spark.createDataFrame(links, "id long, via string"),
                   spark.createDataFrame([(i,) for i in range(n)], "id long"),
                   spark.createDataFrame([(s,) for s in sources], "id long"))
    assert {r["id"]: r["hops"] for r in got.collect()} == want


def test_components_around_hubs(spark):
    # two stars with more leaves than a task should get, joined by one leaf, and a pair of their own
    edges = [(5_000, i) for i in range(1_500)] + [(6_000, i) for i in range(1_499, 3_000)] + [(7_000, 7_001)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"),
                               spark.createDataFrame([(v,) for e in edges for v in e], "id long"))
    assert {r["component"]: r["count"] for r in got.groupBy("component").count().collect()} == {0: 3_002, 7_000: 2}


def test_no_node_is_copied_to_find_its_least_neighbour(spark):
    edges = spark.createDataFrame([(2, 1), (3, 2), (1, 2)], "u long, v long")
    with large_tables(spark):
        found = _least_neighbour(edges, 1_000_000)
        assert shuffles(found) <= 2
        assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect())) == [(1, 2, 1), (2, 1, 1), (3, 2, 2)]
