"""Exact search for the highest inner products by a three-phase uniform threshold.

The coordinates are cut into lists, and a vector's score is the sum of its entries on all
of them. First, every tile of rows names for each query the vectors that lead its lists and
sends their k best scores; the k-th best of all is a safe cutoff, since k vectors reach it.
Second, the cutoff goes to all tiles with its query. A vector that is below
``cutoff / lists`` on every list can't reach it, so only entries from that threshold on are
collected. Third, the missing entries of the collected vectors are looked up, which gives
exact scores, and of those at or above the cutoff the best k stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.vectors import SCORES, exact_type, matrix, meet, tile_counts, whole_vector

#: Groups of coordinates with a list of their own. Fewer lists give a higher threshold.
LISTS = 2


def _scored(rows: pa.Table, queries: pa.Table, lists: int):
    """For each block of queries: its slice, and every list's entries as a matrix (queries by rows).

    A query's own row gets the lowest entries, which no threshold reaches.
    """
    width = max(matrix(t["vector"]).shape[1] for t in (rows, queries))
    x, q = matrix(rows["vector"], width), matrix(queries["vector"], width)
    kind = exact_type(x, q)
    x, q = x.astype(kind), q.astype(kind)
    if not len(x):
        return
    lowest = -np.inf if kind is not np.int64 else np.iinfo(np.int64).min // (2 * lists)
    ids, query_ids = rows["id"].to_numpy(), queries["query_id"].to_numpy()
    step = max(1, SCORES // max(1, len(ids)))
    for start in range(0, len(q), step):
        part = slice(start, start + step)
        entries = [q[part, i] @ x[:, i].T for i in np.array_split(np.arange(width), lists)]
        own = query_ids[part, None] == ids
        for entry in entries:
            entry[own] = lowest
        yield part, entries, own


def leading_scores(rows: pa.Table, queries: pa.Table, k: int, lists: int) -> pa.Table:
    """First phase in one tile: each query's k best scores among the vectors that lead a list."""
    found, scores = [], []
    for part, entries, own in _scored(rows, queries, lists):
        n = own.shape[1]
        leads = np.zeros(own.shape, bool)
        for entry in entries:
            np.put_along_axis(leads, np.argpartition(entry, max(0, n - k), axis=1)[:, max(0, n - k):], True, axis=1)
        query, row = np.nonzero(leads & ~own)
        score = sum(entry[query, row] for entry in entries).astype(np.int64)
        best = _first_of_each(query, (-score,), k)
        found.append(queries["query_id"].to_numpy()[part][query[best]])
        scores.append(score[best])
    return pa.table({"query_id": np.concatenate(found or [np.empty(0, np.int64)]),
                     "score": np.concatenate(scores or [np.empty(0, np.int64)])})


def scores_from_cutoff(rows: pa.Table, queries: pa.Table, k: int, lists: int) -> pa.Table:
    """Second and third phase in one tile: the k best vectors of each query that reach its cutoff.

    A query without a cutoff has fewer than k vectors to choose from and takes all.
    """
    out = []
    for part, entries, own in _scored(rows, queries, lists):
        cutoff = queries["cutoff"].fill_null(np.iinfo(np.int64).min // 2).to_numpy()[part]
        threshold = -(-cutoff // lists)
        query, row = np.nonzero((np.maximum.reduce(entries) >= threshold[:, None]) & ~own)
        score = sum(entry[query, row] for entry in entries).astype(np.int64)
        reached = score >= cutoff[query]
        query, row, score = query[reached], row[reached], score[reached]
        ids = rows["id"].to_numpy()[row]
        best = _first_of_each(query, (ids, -score), k)
        out.append((queries["query_id"].to_numpy()[part][query[best]], ids[best], score[best]))
    columns = [np.concatenate(c) for c in zip(*out)] or [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "id", "score"), columns)))


def _first_of_each(group: np.ndarray, order: tuple[np.ndarray, ...], k: int) -> np.ndarray:
    """Places of the first k members of every group; the last key in ``order`` counts most."""
    places = np.lexsort((*order, group))
    sorted_groups = group[places]
    return places[np.arange(len(places)) - np.searchsorted(sorted_groups, sorted_groups) < k]


def top_scores(table: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20,
               scale: int = 64, lists: int = LISTS) -> DataFrame:
    """The k vectors with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Components count as ``floor(scale * x)``. Rows that ``is_query`` selects are the queries;
    every row is a candidate, except for queries with its own key. All candidates are returned
    where there are fewer than k. Equal scores are ordered by key. Rows without a key, without
    a vector, or with a component that is null or not finite take no part. A shorter vector
    counts as filled up with zeros. Repeated rows each take a place in the result; of queries
    that share a key, the one with the smallest vector asks. Other columns are ignored, and an
    empty table gives no rows.
    """
    rows = (table.select(F.col(key).cast("long").alias("id"), whole_vector(F.col(vector), scale).alias("vector"),
                         is_query.alias("asks")).where("id is not null and vector is not null"))
    tiles = tile_counts(rows, F.col("asks"))
    queries = rows.where("asks").groupBy(F.col("id").alias("query_id")).agg(F.min("vector").alias("vector"))
    rows = rows.select("id", "vector")
    leading = meet(rows, queries, tiles, lambda r, q: leading_scores(r, q, k, lists), "query_id long, score long")
    falling = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = (leading.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= k)
               .groupBy("query_id").agg(F.min(F.when(F.col("place") == k, F.col("score"))).alias("cutoff")))
    found = meet(rows, queries.join(cutoffs, "query_id", "left"), tiles,
                 lambda r, q: scores_from_cutoff(r, q, k, lists), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
