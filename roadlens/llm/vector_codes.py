"""Product quantisation with cover trees.

Vectors are cut into parts, and every part has a codebook that Lloyd's rounds improve. Each
batch of vectors is arranged once in one cover tree for every part: a node's children have
a smaller radius and cover all its members. A tree keeps its members in tree order with
running sums, so the sum of any node is one subtraction. In a round, a node whose centre is
nearer to one codebook entry than to any other by more than twice its radius is assigned
whole, by the triangle inequality. Only the others are opened, down to comparisons of
single vectors. The trees are stored once and read in every round.
"""

from __future__ import annotations

import hashlib
import pickle
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.folders import shared_folder
from roadlens.llm.vectors import matrix, whole_vector

#: Members of a leaf at most, unless they are all equal.
LEAF = 24
#: A node's radius divided by that of its children.
BASE = 1.3


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """From every point to every entry; exact for whole numbers below 2**53."""
    points, entries = points.astype(float), entries.astype(float)
    return (points ** 2).sum(1)[:, None] - 2 * points @ entries.T + (entries ** 2).sum(1)


class CoverTree:
    """A cover tree as arrays; node 0 is the root, and a node's children have consecutive numbers."""

    def __init__(self, points: np.ndarray):
        nodes = []  # centre, start, end, radius, first child, number of children
        values = points.astype(float)
        queue = [(0, np.arange(len(points)), np.sqrt(((values - values[0]) ** 2).sum(1)), 0)]
        order = np.arange(len(points))
        for centre, members, distance, start in queue:
            order[start:start + len(members)] = members
            radius = distance.max()
            node = [centre, start, start + len(members), radius, 0, 0]
            nodes.append(node)
            if len(members) <= LEAF or radius == 0:
                continue
            node[4] = len(queue)
            while len(members):
                inside = distance <= radius / BASE
                queue.append((centre, members[inside], distance[inside], start))
                start += np.count_nonzero(inside)
                members = members[~inside]
                if len(members):
                    centre = members[0]
                    distance = np.sqrt(((values[members] - values[centre]) ** 2).sum(1))
            node[5] = len(queue) - node[4]
        points = points.astype(np.min_scalar_type(-int(np.abs(points).max(initial=1)) - 1))
        self.order, self.points, self.centres = order, points[order], points[[n[0] for n in nodes]]
        self.start, self.end, self.child, self.children = (np.array([n[i] for n in nodes]) for i in (1, 2, 4, 5))
        self.radius = np.array([n[3] for n in nodes])

    def settled(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of the tree order that cover all points, and the entry nearest to each range's points.

        The first of equally near entries counts: a node is assigned whole only if one entry
        is strictly nearest to all its points, or if its points are all equal.
        """
        found, leaves = [], []
        nodes = np.array([0])
        while len(nodes):
            distances = squared_distances(self.centres[nodes], entries)
            nearest, rest = distances.argmin(1), np.inf
            if len(entries) > 1:
                two = np.sqrt(np.partition(distances, 1, axis=1)[:, :2])
                rest = two[:, 1] - two[:, 0]
            whole = (rest > 2 * self.radius[nodes] * (1 + 1e-9) + 1e-6) | (self.radius[nodes] == 0)
            found.append((self.start[nodes[whole]], self.end[nodes[whole]], nearest[whole]))
            nodes = nodes[~whole]
            leaf = self.children[nodes] == 0
            leaves.append(nodes[leaf])
            nodes = _runs(self.child[nodes[~leaf]], self.children[nodes[~leaf]])
        leaves = np.concatenate(leaves)
        single = _runs(self.start[leaves], self.end[leaves] - self.start[leaves])
        found.append((single, single + 1, squared_distances(self.points[single], entries).argmin(1)))
        return tuple(map(np.concatenate, zip(*found)))

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many points are nearest to each entry, and their sums."""
        start, end, entry = self.settled(entries)
        running = np.zeros((len(self.points) + 1, entries.shape[1]), np.int64)
        np.cumsum(self.points, axis=0, dtype=np.int64, out=running[1:])
        counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        np.add.at(counts, entry, end - start)
        np.add.at(sums, entry, running[end] - running[start])
        return counts, sums

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry and squared distance from it, in the order the points were given in."""
        start, end, entry = self.settled(entries)
        by_start = np.argsort(start)
        ordered = np.repeat(entry[by_start], (end - start)[by_start])
        codes, errors = np.empty(len(ordered), np.int64), np.empty(len(ordered), np.int64)
        codes[self.order] = ordered
        errors[self.order] = ((self.points.astype(np.int64) - entries[ordered]) ** 2).sum(1)
        return codes, errors


def _runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one after another."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def _parts(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.split(vectors, parts, axis=1)


def _forest(rows: DataFrame, width: int, parts: int, path: str) -> DataFrame:
    """Stores a cover tree of every part for each batch of vectors, with the batch's keys and labels."""
    kinds = [rows.schema[c].dataType.simpleString() for c in ("id", "label")]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            trees = pickle.dumps([CoverTree(p) for p in _parts(matrix(batch.column(2), width), parts)])
            lists = [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(i)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([trees], pa.binary())], ["ids", "labels", "trees"])

    rows.mapInArrow(plant, f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, trees binary").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _improved(forest: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """One of Lloyd's rounds: every entry becomes the mean, rounded down, of the parts nearest to it."""
    size = codebooks[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = [np.zeros(len(c), np.int64) for c in codebooks], [np.zeros(c.shape, np.int64) for c in codebooks]
        for batch in batches:
            for trees in batch.column(0):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    for total, more in zip((counts[part], sums[part]), tree.totals(codebooks[part])):
                        total += more
        for part, (count, total) in enumerate(zip(counts, sums)):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), part), pa.int32()), pa.array(used, pa.int32()), pa.array(count[used]),
                 pa.array(list(total[used]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    totals = (forest.select("trees").mapInArrow(add_up, "part int, entry int, n bigint, sums array<bigint>")
              .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")))
    improved = [c.copy() for c in codebooks]
    for row in totals.collect():  # one row for each codebook entry at most
        improved[row["part"]][row["entry"]] = np.array(row["sums"], np.int64) // row["n"]
    return improved


def vector_codes(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 4,
                 entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """The code of every vector: ``vec_id, code, error, label_error, codebooks_sha256``.

    Components count as ``floor(scale * x)``, and results are exact while they stay below
    2**24. The codebooks start as the parts of the vectors with the smallest keys. ``code``
    has two hex digits for the nearest entry of each part, the first of equally near ones;
    ``error`` is the squared distance over all parts, and ``label_error`` its sum over all
    rows with an equal label, null being a label too. Vectors that are null or hold null or
    non-finite components are left out. Shorter vectors are filled up with zeros, so that
    all parts are equally long. With fewer vectors than entries, codebooks are smaller.
    Repeated rows each have a code and count as often as they occur. Other columns are
    ignored, and an empty table gives no rows.
    """
    spark = table.sparkSession
    rows = (table.select(F.col(key).alias("id"), F.col(label).alias("label"), whole_vector(F.col(vector), scale).alias("vector"))
            .where("vector is not null"))
    first = rows.orderBy("id", "vector").limit(entries).select("vector").collect()
    width = -(-max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1) // parts) * parts
    codebooks = _parts(matrix(pa.array([r["vector"] for r in first], pa.list_(pa.int64())), width), parts)
    folder = f"{shared_folder(spark)}/vector-codes-{uuid.uuid4().hex}"
    forest = _forest(rows, width, parts, f"{folder}/trees")
    for _ in range(rounds):
        codebooks = _improved(forest, codebooks)
    digest = hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch.column(2)):
                codes, errors = zip(*[tree.nearest(c) for tree, c in zip(pickle.loads(trees.as_py()), codebooks)])
                texts = [bytes(row).hex() for row in np.stack(codes, 1).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[i].values, batch.column(1)[i].values, pa.array(texts, pa.string()),
                                                  pa.array(sum(errors))], ["vec_id", "label", "code", "error"])

    kinds = [rows.schema[c].dataType.simpleString() for c in ("id", "label")]
    forest.mapInArrow(encode, f"vec_id {kinds[0]}, label {kinds[1]}, code string, error bigint").write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(by_label, codes["label"].eqNullSafe(by_label["of"]))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
