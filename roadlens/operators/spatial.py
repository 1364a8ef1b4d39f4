"""Distance joins between points and polylines, planned as grid equi-joins.

Spark has no spatial join, and a cross join with a distance filter plans as a nested
loop over every pair. Instead, every line edge is covered by the square grid cells
within the search radius of it, each point falls in exactly one cell, and the two meet
in an ordinary equi-join on the cell. The exact point-to-edge distance then filters the
few candidates of each cell.

The cell index is built from the lines only, so its size follows the street network,
not the crash volume. It is broadcast when its row count is below a checked bound; above
it the join shuffles on the cell. A crowded cell (one interchange can hold a large share
of all crashes) is spread over several tasks; only the edges of such cells are repeated.
Pairs are reduced where they arise: only the reduced rows are shuffled or sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geometry import part_edges, point_edge_distance

# Search radius of the crash-to-segment match, in planar degrees.
DEFAULT_RADIUS = 0.001
# Largest cell index, in rows, that is shipped to every executor.
BROADCAST_INDEX_ROWS = 500_000
# Points of one cell that go to one task when the index is shuffled.
POINTS_PER_PART = 100_000
# Edges of the shuffled index that one task gets on average, which bounds its memory.
EDGES_PER_TASK = 20_000
# Columns that say where points and edges meet.
PLACE = ["cx", "cy", "_part"]
EDGE_COLUMNS = ["edge_no", "ax", "ay", "bx", "by"]


def line_edges(lines: DataFrame, id_col: str, geom_col: str = "geom",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per edge of every line: ``id, *keep, edge_no, ax, ay, bx, by``.

    Edges join consecutive vertices within one part. Null lines give no rows.
    """
    exploded = (lines.where(F.col(geom_col).isNotNull())
                .select(id_col, *keep, F.posexplode(part_edges(F.col(geom_col))).alias("edge_no", "e")))
    return exploded.select(id_col, *keep, "edge_no",
                           F.col("e.ax").alias("ax"), F.col("e.ay").alias("ay"),
                           F.col("e.bx").alias("bx"), F.col("e.by").alias("by"))


@dataclass
class CellIndex:
    """Line edges keyed by the grid cells they can reach within the radius."""

    edges: DataFrame
    radius: float
    cell: float
    rows: int

    @property
    def broadcastable(self) -> bool:
        return self.rows <= BROADCAST_INDEX_ROWS


def build_cell_index(edges: DataFrame, radius: float = DEFAULT_RADIUS,
                     cell: float | None = None) -> CellIndex:
    """Cover every edge with the cells its radius-padded extent touches.

    Long edges are cut into pieces no longer than a cell along either axis and each piece
    covers its own padded box, so a long diagonal costs cells in proportion to its length
    rather than its bounding area. The distance is still measured to the whole edge.
    """
    cell = float(cell if cell is not None else 2.0 * radius)
    pad = radius * (1.0 + 1e-6)
    dx = F.col("bx") - F.col("ax")
    dy = F.col("by") - F.col("ay")
    pieces = F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(dx), F.abs(dy)) / F.lit(cell)).cast("int"))
    cut = (edges.withColumn("_n", pieces)
           .withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
           .withColumn("_x0", F.col("ax") + dx * F.col("_k") / F.col("_n"))
           .withColumn("_x1", F.col("ax") + dx * (F.col("_k") + 1) / F.col("_n"))
           .withColumn("_y0", F.col("ay") + dy * F.col("_k") / F.col("_n"))
           .withColumn("_y1", F.col("ay") + dy * (F.col("_k") + 1) / F.col("_n")))

    def cell_of(v: Column) -> Column:
        return F.floor(v / F.lit(cell)).cast("long")

    covered = (cut
               .withColumn("cx", F.explode(F.sequence(
                   cell_of(F.least("_x0", "_x1") - F.lit(pad)), cell_of(F.greatest("_x0", "_x1") + F.lit(pad)))))
               .withColumn("cy", F.explode(F.sequence(
                   cell_of(F.least("_y0", "_y1") - F.lit(pad)), cell_of(F.greatest("_y0", "_y1") + F.lit(pad)))))
               .drop("_n", "_k", "_x0", "_x1", "_y0", "_y1"))
    # Kept in memory: it is counted for the broadcast decision and then shipped; its size
    # follows the street network, not the crash volume.
    index = covered.dropDuplicates([c for c in covered.columns]).cache()
    return CellIndex(index, radius, cell, index.count())


def _point_cells(points: DataFrame, x: str, y: str, cell: float) -> DataFrame:
    return (points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .withColumn("cx", F.floor(F.col(x) / F.lit(cell)).cast("long"))
            .withColumn("cy", F.floor(F.col(y) / F.lit(cell)).cast("long")))


def _tasks(points: DataFrame) -> int:
    return int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _dealt(points: DataFrame, index: CellIndex, x: str, y: str) -> tuple[DataFrame, DataFrame]:
    """Points and index edges, both with the columns of ``PLACE`` on which they meet.

    Equal points have equal places.
    """
    located = _point_cells(points, x, y, index.cell)
    if index.broadcastable:
        return located.withColumn("_part", F.lit(0).cast("long")), F.broadcast(index.edges.withColumn("_part", F.lit(0).cast("long")))
    # at most one row for every POINTS_PER_PART points
    crowded = F.broadcast(located.groupBy("cx", "cy").agg(F.ceil(F.count("*") / POINTS_PER_PART).alias("_parts")).where("_parts > 1"))
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = located.join(crowded, ["cx", "cy"], "left").withColumn("_part", F.pmod(F.xxhash64(*points.columns), parts)).drop("_parts")
    tasks = max(_tasks(points), index.rows // EDGES_PER_TASK)
    return (dealt.repartition(tasks, *PLACE),
            index.edges.join(crowded, ["cx", "cy"], "left")
            .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts"))


def _distance(x: str, y: str) -> Column:
    return point_edge_distance(F.col(x), F.col(y), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))


def _within(points: DataFrame, edges: DataFrame, radius: float, x: str, y: str) -> DataFrame:
    """Pairs of dealt points and edges within the radius, with ``distance``."""
    return (points.join(edges, PLACE).withColumn("distance", _distance(x, y)).where(F.col("distance") <= F.lit(radius))
            .drop(*EDGE_COLUMNS))


def point_edge_candidates(points: DataFrame, index: CellIndex, x: str = "lon", y: str = "lat") -> DataFrame:
    """Every (point row, edge) pair within the radius, with ``distance``.

    Points keep all their columns; edges bring every index column except the cell.
    """
    return _within(*_dealt(points, index, x, y), index.radius, x, y).drop(*PLACE)


def _keyed(points: DataFrame, index: CellIndex, key: str) -> DataFrame:
    """Points hash-partitioned by their key ahead of a broadcast join.

    The broadcast join keeps the streamed side's partitioning, so the per-key aggregation
    after it needs no second exchange, and the shuffle moves points rather than the many
    more candidate pairs. Their number of tasks is fixed, since the few bytes of a point
    say little about the memory that its pairs take.
    """
    return points.repartition(_tasks(points), key) if index.broadcastable else points


def pairs_within_distance(points: DataFrame, index: CellIndex, point_keys: list[str],
                          line_keys: list[str], x: str = "lon", y: str = "lat") -> DataFrame:
    """One row per distinct point and line within the radius, with the smallest edge distance."""
    columns = list(dict.fromkeys(point_keys + [x, y]))
    located, edges = _dealt(_keyed(points.select(*columns), index, point_keys[0]), index, x, y)
    # grouped by place too: equal points have one place, so the pairs stay where they are
    return (_within(located, edges, index.radius, x, y).groupBy(*PLACE, *columns, *line_keys)
            .agg(F.min("distance").alias("distance")).drop(*PLACE))


def closest_edges(points: DataFrame, index: CellIndex, x: str = "lon", y: str = "lat", slack: float = 0.0) -> DataFrame:
    """Each distinct point with the edges within ``slack`` of its smallest distance: mostly one, several where they are equally near.

    The smallest distance is found first and the edges are looked up by it afterwards. So no
    list of all pairs is sorted, as choosing the least pair of distance and line would need.
    """
    located, edges = _dealt(points, index, x, y)
    least = _within(located, edges, index.radius, x, y).groupBy(*PLACE, *points.columns).agg(F.min("distance").alias("distance"))
    return least.join(edges, PLACE).where(_distance(x, y) <= F.col("distance") + slack).drop(*PLACE, *EDGE_COLUMNS)


def nearest_line(points: DataFrame, index: CellIndex, key: str, line_id: str,
                 line_attrs: list[str], x: str = "lon", y: str = "lat") -> DataFrame:
    """The closest line within the radius for every point key (over all rows of the key).

    Returns ``key, x, y, line_id, *line_attrs, distance`` for keys with a candidate; keys
    without one are absent. Equal distances go to the lowest line id, then the lowest point.
    """
    best = closest_edges(_keyed(points.select(key, x, y), index, key), index, x, y).groupBy(key).agg(
        F.min(F.struct("distance", line_id, x, y, *line_attrs)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in [x, y, line_id, *line_attrs, "distance"]])


def nearest_lines(points: DataFrame, index: CellIndex, line_id: str, slack: float = 1e-12, x: str = "lon", y: str = "lat") -> DataFrame:
    """Each distinct point, with all its columns, and ``line_id`` of every line within ``slack`` of its smallest distance."""
    return closest_edges(_keyed(points, index, x), index, x, y, slack).select(*points.columns, line_id).distinct()
