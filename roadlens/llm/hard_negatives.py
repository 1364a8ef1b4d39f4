"""Hard negatives for contrastive training, found with STR-packed R-trees.

A row tile is packed into an R-tree: sorted and cut along one coordinate after another
until every leaf holds a page of neighbours. A node's bounding box limits each coordinate,
and so each term of an inner product; summed up, they give the interval that holds the
scores of all vectors below it. A search visits nodes in order of their highest possible
score. It leaves out boxes whose interval misses the wanted scores, and stops at the first
box strictly below the k-th best found so far, so that equal scores are never lost.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.vectors import exact_type, matrix, meet, tile_counts, whole_vector

#: Vectors in a leaf, and children of an inner node.
LEAF, CHILDREN = 256, 16


def packed(points: np.ndarray, page: int) -> list[np.ndarray]:
    """Sort-tile-recursive: places of the points in pages of neighbours, the most spread coordinates cut first."""
    axes = np.argsort(-np.ptp(points, axis=0), kind="stable") if len(points) else []

    def cut(places: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = ceil(len(places) / page)
        if pages <= 1:
            return [places]
        if depth == len(axes):
            return np.array_split(places, pages)
        slabs = ceil(pages ** (1 / (len(axes) - depth)))
        places = places[np.argsort(points[places, axes[depth]], kind="stable")]
        size = ceil(pages / slabs) * page
        return [leaf for i in range(0, len(places), size) for leaf in cut(places[i:i + size], depth + 1)]

    return cut(np.arange(len(points)), 0)


class BoxTree:
    """An R-tree over the rows of a matrix. Nodes are numbered; leaves come first and the root last."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.members = packed(vectors, LEAF)
        self.leaves = len(self.members)
        low = [vectors[m].min(axis=0) for m in self.members]
        high = [vectors[m].max(axis=0) for m in self.members]
        level = np.arange(self.leaves)
        while len(level) > 1:
            centres = np.array([low[i] + high[i] for i in level])
            above = []
            for group in packed(centres, CHILDREN):
                above.append(len(low))
                self.members.append(level[group])
                low.append(np.min([low[i] for i in level[group]], axis=0))
                high.append(np.max([high[i] for i in level[group]], axis=0))
            level = np.array(above)
        self.low, self.high = np.array(low), np.array(high)


class Search:
    """Best-first searches for one query vector; they share node intervals and leaf scores."""

    def __init__(self, tree: BoxTree, query: np.ndarray):
        self.tree, self.query = tree, query
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        self.most = tree.high @ up + tree.low @ down
        self.least = tree.low @ up + tree.high @ down
        self.scores: dict[int, np.ndarray] = {}

    def best(self, k: int, ids: np.ndarray, wanted: np.ndarray, lowest: float = -np.inf,
             highest: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the k best ``wanted`` vectors with scores in a window; ties by id."""
        tree, most, least = self.tree, self.most, self.least
        root = len(tree.members) - 1
        queue = [(-most[root], root)]
        places, scores, kth = np.empty(0, np.int64), np.empty(0, tree.vectors.dtype), lowest
        while queue and -queue[0][0] >= kth:
            node = heapq.heappop(queue)[1]
            below = tree.members[node]
            if node >= tree.leaves:
                for child in below[(most[below] >= kth) & (least[below] <= highest)]:
                    heapq.heappush(queue, (-most[child], child))
                continue
            if node not in self.scores:
                self.scores[node] = tree.vectors[below] @ self.query
            score = self.scores[node]
            fits = (score >= kth) & (score <= highest) & wanted[below]
            if fits.any():
                places, scores = np.concatenate([places, below[fits]]), np.concatenate([scores, score[fits]])
                order = np.lexsort((ids[places], -scores))[:k]
                places, scores = places[order], scores[order]
                if len(places) == k:
                    kth = scores[-1]
        return places, scores


def _found(columns: list[str], rows: list[tuple]) -> pa.Table:
    """Rows of key values and of equally long arrays, as one flat table."""
    parts = [[np.full(len(row[-1]), v) if np.isscalar(v) else v for v in row] for row in rows]
    return pa.table({c: np.concatenate([p[i] for p in parts] or [[]]).astype(np.int64) for i, c in enumerate(columns)})


def _tree(rows: pa.Table, queries: pa.Table) -> tuple[BoxTree, np.ndarray]:
    width = max(matrix(t["vector"]).shape[1] for t in (rows, queries))
    x, q = matrix(rows["vector"], width), matrix(queries["vector"], width)
    kind = exact_type(x, q)
    return BoxTree(x.astype(kind)), q.astype(kind)


def tile_positives(rows: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    """One tile's k best vectors of every anchor's label."""
    found = []
    if len(rows) and len(anchors):
        tree, vectors = _tree(rows, anchors)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        for anchor, label, vector in zip(anchors["query_id"].to_pylist(), anchors["label"].to_pylist(), vectors):
            places, scores = Search(tree, vector).best(k, ids, (labels == label) & (ids != anchor))
            found.append((anchor, ids[places], scores))
    return _found(["query_id", "positive_id", "positive_score"], found)


def tile_negatives(rows: pa.Table, anchors: pa.Table, k: int, percent: tuple[int, int]) -> pa.Table:
    """One tile's k best vectors of other labels in the score window of every anchor and positive."""
    found = []
    if len(rows) and len(anchors):
        tree, vectors = _tree(rows, anchors)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        for anchor, vector in zip(anchors.select(["query_id", "label", "positives"]).to_pylist(), vectors):
            search, other = Search(tree, vector), labels != anchor["label"]
            for positive in anchor["positives"]:
                score = positive["positive_score"]
                lowest, highest = -(-percent[0] * score // 100), percent[1] * score // 100
                places, scores = search.best(k, ids, other, lowest, highest)
                found.append((anchor["query_id"], positive["positive_id"], score, ids[places], scores))
    return _found(["query_id", "positive_id", "positive_score", "negative_id", "negative_score"], found)


def _first(table: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    return table.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)


def hard_negatives(table: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and positive:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of ``floor(scale * x)``. An anchor's positives are the rows of
    its label that score highest with it. A negative has another label and scores between the
    two given percentages of the positive's score; the highest come first, equal ones by key.
    Where there are fewer than asked for, all are returned; a positive with a negative score
    has an empty window. Labels are whole numbers. Rows without a key, label or vector, or
    with a component that is null or not finite, take no part. Shorter vectors count as
    filled up with zeros. Repeated rows each take a place, but a repeated positive is searched
    for once; of anchors that share a key, the one with the smallest label and vector counts. Other columns are ignored, and an empty
    table gives no rows.
    """
    rows = (table.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                         whole_vector(F.col(vector), scale).alias("vector"), is_anchor.alias("asks"))
            .where("id is not null and label is not null and vector is not null"))
    tiles = tile_counts(rows, F.col("asks"))
    anchors = (rows.where("asks").groupBy(F.col("id").alias("query_id"))
               .agg(F.min(F.struct("label", "vector")).alias("row")).select("query_id", "row.*"))
    rows = rows.select("id", "label", "vector")
    near = _first(meet(rows, anchors, tiles, lambda r, a: tile_positives(r, a, positives),
                       "query_id long, positive_id long, positive_score long"),
                  ["query_id"], [F.desc("positive_score"), "positive_id"], positives)
    asking = anchors.join(near.groupBy("query_id").agg(
        F.collect_set(F.struct("positive_id", "positive_score")).alias("positives")), "query_id")
    found = meet(rows, asking, tiles, lambda r, a: tile_negatives(r, a, negatives, percent),
                 "query_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (_first(found, ["query_id", "positive_id", "positive_score"], [F.desc("negative_score"), "negative_id"], negatives)
            .select(F.col("query_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
