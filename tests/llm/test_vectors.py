"""Vector operators against brute force in Python's whole numbers, on rows made up here."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import hard_negatives as mining
from roadlens.llm.hard_negatives import hard_negatives
from roadlens.llm.top_scores import top_scores
from roadlens.llm.vector_codes import CoverTree, squared_distances, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, query_id int, rank int"


def made_vectors(seed=5, n=400, dims=8):
    """Clusters, many copies of one vector, and rows with nulls, NaN, infinity or few components."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    rows = {}
    for i in range(n):
        centre = draw.choice(centres)
        rows[i * 5] = ([0.5] * dims if i % 4 == 0 else [float(np.float32(c + draw.gauss(0, 0.3))) for c in centre], draw.choice([0, 1, 2, 2, 2]))
    rows |= {5: (None, 1), 10: ([0.1, None] * 4, 1), 15: ([math.nan] + [0.0] * 7, 1), 20: ([math.inf] + [0.0] * 7, 1),
             25: ([1.0, -2.0], 2), 30: ([], 0), 35: (rows[40][0], None), 45: ([-1.0] * 8, None)}
    return rows


@pytest.fixture(scope="module")
def vectors():
    return made_vectors()


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(k, v, label, "clash", "clash", 1, 1) for k, (v, label) in vectors.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def whole(vectors, scale, dims=8):
    """Usable vectors in whole numbers."""
    usable = {k: v for k, (v, _) in vectors.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    return {k: [math.floor(scale * x) for x in v] + [0] * (dims - len(v)) for k, v in usable.items()}


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("k, lists", [(20, 2), (3, 4), (1000, 2)])
def test_top_scores(vectors, table, k, lists):
    rows = whole(vectors, 64)
    want = set()
    for query in (key for key in rows if key % 20 == 0):
        best = sorted((-product(rows[query], v), key) for key, v in rows.items() if key != query)[:k]
        want |= {(query, i, key, -score) for i, (score, key) in enumerate(best, 1)}
    found = top_scores(table, F.col("vec_id") % 20 == 0, k=k, lists=lists).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_top_scores_of_large_numbers(spark):
    made = {i: [float((i * 7919 + j * 104729) % 1000003) for j in range(4)] for i in range(50)}
    rows = spark.createDataFrame([(k, v) for k, v in made.items()], "vec_id long, embedding array<double>")
    found = top_scores(rows, F.col("vec_id") == 7, k=5, scale=64).collect()
    scaled = {k: [int(64 * x) for x in v] for k, v in made.items()}
    want = sorted((-product(scaled[7], v), k) for k, v in scaled.items() if k != 7)[:5]
    assert [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"])] == [(k, -s) for s, k in want]


@pytest.mark.parametrize("leaf", [256, 4])
def test_hard_negatives(vectors, table, leaf, monkeypatch):
    monkeypatch.setattr(mining, "LEAF", leaf)
    monkeypatch.setattr(mining, "CHILDREN", 3 if leaf == 4 else 16)
    rows = {k: v for k, v in whole(vectors, 256).items() if vectors[k][1] is not None}
    label = {k: vectors[k][1] for k in rows}
    want = set()
    for anchor in (key for key in rows if key % 100 == 0):
        scored = sorted((-product(rows[anchor], v), key) for key, v in rows.items() if key != anchor)
        for p, positive in [(s, key) for s, key in scored if label[key] == label[anchor]][:5]:
            negatives = [(-s, key) for s, key in scored if label[key] != label[anchor] and 30 * -p <= 100 * -s <= 90 * -p][:10]
            want |= {(anchor, positive, i, key, -p, s) for i, (s, key) in enumerate(negatives, 1)}
    found = hard_negatives(table, F.col("vec_id") % 100 == 0).collect()
    assert len(want) > 100 and len(found) == len(want) and set(map(tuple, found)) == want


def test_box_tree_leaves_out_what_cannot_win():
    draw = np.random.default_rng(1)
    points = (draw.normal(size=(20, 1, 3)) * 100 + draw.normal(size=(20, 300, 3))).reshape(-1, 3).round()
    search = mining.Search(mining.BoxTree(points), points[0])
    places, scores = search.best(5, np.arange(len(points)), np.ones(len(points), bool))
    assert sorted(scores, reverse=True) == sorted(points @ points[0], reverse=True)[:5] and len(search.scores) < 8


def plain_codes(rows, entries, rounds, parts=4):
    width = len(next(iter(rows.values()))) // parts
    cut = {k: [v[i * width:(i + 1) * width] for i in range(parts)] for k, v in rows.items()}
    books = [[cut[k][i] for k in sorted(rows)[:entries]] for i in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for i, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[i], book)[1], []).append(v[i])
            books[i] = [[sum(c) // len(members[j]) for c in zip(*members[j])] if j in members else entry for j, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = {k: [nearest(v[i], books[i]) for i in range(parts)] for k, v in cut.items()}
    return {k: ("".join(f"{i:02x}" for _, i in c), sum(d for d, _ in c)) for k, c in coded.items()}, digest


@pytest.mark.parametrize("entries, rounds", [(16, 4), (256, 1), (1, 2)])
def test_vector_codes(vectors, table, entries, rounds):
    want, digest = plain_codes(whole(vectors, 1024), entries, rounds)
    by_label = {}
    for key, (_, error) in want.items():
        by_label[vectors[key][1]] = by_label.get(vectors[key][1], 0) + error
    found = vector_codes(table, entries=entries, rounds=rounds).collect()
    assert len(found) == len(want)
    assert {tuple(r) for r in found} == {(k, code, error, by_label[vectors[k][1]], digest) for k, (code, error) in want.items()}


def test_cover_tree_assigns_whole_nodes():
    draw = np.random.default_rng(2)
    centres = draw.integers(-1000, 1000, (12, 4))
    points = np.repeat(centres, 200, axis=0) + draw.integers(-5, 6, (2400, 4))
    tree = CoverTree(points)
    start, end, _ = tree.settled(centres)
    assert len(start) < 60 and (end - start).sum() == len(points)
    codes, errors = tree.nearest(centres)
    distances = squared_distances(points, centres)
    assert (codes == distances.argmin(1)).all() and (errors == distances.min(1)).all()


def test_without_rows(empty, table):
    everything = F.lit(True)
    for nothing in (empty, table.where("embedding is null")):
        assert top_scores(nothing, everything).count() == hard_negatives(nothing, everything).count() == vector_codes(nothing).count() == 0


def test_repeated_rows(spark):
    rows = spark.createDataFrame([(i // 2, [1.0, float(i // 2)], 0) for i in range(8)], "vec_id long, embedding array<double>, label int")
    found = top_scores(rows, F.col("vec_id") == 1, k=4, scale=1).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 4), (1, 2, 3, 4), (1, 3, 2, 3), (1, 4, 2, 3)]
    assert vector_codes(rows, parts=2).count() == 8
