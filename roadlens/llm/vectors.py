"""Whole-number vectors, and query sets that meet all rows tile by tile.

A query set that grows with the table can be neither broadcast nor gathered. Rows and
queries are dealt into tiles of bounded size instead, and each pair of tiles meets in one
task, which holds two matrices. Rows travel once for each query tile (one for every 65,536
queries) and queries once for each row tile.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows or queries in a tile, on average, at most.
TILE = 65_536
#: Entries of a score matrix that a task holds at once.
SCORES = 4_000_000


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null unless all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as the rows of a matrix of at least ``width`` columns; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    filled = np.zeros((len(column), max(width, lengths.max(initial=0))), np.int64)
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return filled


def exact_type(*matrices: np.ndarray) -> type:
    """The fastest number type in which inner products of the matrices' rows stay exact."""
    most = float(max(m.shape[1] for m in matrices))
    for m in matrices:
        most *= float(np.abs(m).max(initial=1))
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def tile_counts(rows: DataFrame, is_query: Column) -> tuple[int, int]:
    """How many row and query tiles a table needs: a few row tiles for every core, so that all have work, or more."""
    n, asking = rows.agg(F.count("*"), F.count_if(is_query)).first()
    return max(4 * rows.sparkSession.sparkContext.defaultParallelism, -(-n // TILE)), max(1, -(-asking // TILE))


def meet(rows: DataFrame, queries: DataFrame, tiles: tuple[int, int], task: Callable[[pa.Table, pa.Table], pa.Table],
         schema: str) -> DataFrame:
    """``task(rows, queries)`` for every pair of a row tile and a query tile.

    Each row meets each query in exactly one task. Rows are dealt by ``id``, queries by ``query_id``.
    """
    row_tiles, query_tiles = tiles

    def dealt(table: DataFrame, by: str, own: str, tiles: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64(by), F.lit(tiles)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(rows, "id", "_row_tile", row_tiles, "_query_tile", query_tiles)
    right = dealt(queries, "query_id", "_query_tile", query_tiles, "_row_tile", row_tiles)
    pair = ("_row_tile", "_query_tile")
    return left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(task, schema)
