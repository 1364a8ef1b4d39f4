"""Graph algorithms over DataFrames of edges: connected components and breadth-first hops.

Both run as a short loop of joins and aggregations. Each round's result is written with
``DataFrame.checkpoint()`` to the session's checkpoint folder, which cuts the lineage so
that a lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> None:
    """Use the cluster's checkpoint folder; only when none is configured, use ``fallback`` or a folder in the warehouse."""
    if spark.sparkContext.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(
            configured or fallback or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")


#: Nodes with more neighbours than this are hubs: their edges are left where they are.
HUB_NEIGHBOURS = 1_000
#: Bound on the hubs' number, and so on what is broadcast; in larger graphs a hub needs more neighbours.
HUBS = 100_000


def _least_neighbour(edges: DataFrame, count: int) -> DataFrame:
    """``u, v, m`` per row of ``edges``: with the smallest of u and its neighbours.

    Edges are dealt out by ``u`` once. Only the few hubs, whose edges could all land in one
    task, get their minimum by a broadcast. ``count`` is the number of edges, give or take a factor of two.
    """
    def dealt(rows: DataFrame) -> DataFrame:
        return rows.select("u", "v", F.least("u", F.min("v").over(Window.partitionBy("u"))).alias("m"))

    if count <= HUB_NEIGHBOURS:
        return dealt(edges)
    hubs = (edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).where(F.col("n") > max(HUB_NEIGHBOURS, 2 * count // HUBS))
            .select(F.col("u").alias("_u"), F.least("u", "m").alias("m")))
    marked = edges.join(F.broadcast(hubs), edges["u"] == hubs["_u"], "left").select("u", "v", "m")
    return dealt(marked.where(F.col("m").isNull())).union(marked.where(F.col("m").isNotNull()))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, component``: the smallest node id of each node's connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014, "Connected
    Components in MapReduce and Beyond"): each step links nodes to the smallest id in
    their neighbourhood using only a minimum per node, so no node's neighbour
    list is ever gathered. The edge set, held as pairs with ``u > v``, shrinks to one star
    per component, centred on its smallest id, within a logarithmic number of rounds. Each
    round is checkpointed, which also keeps its plan as short as the first one's. The loop
    ends when number and combined hash of the edges stay the same.
    """
    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    current = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where("u > v").distinct().checkpoint()
    now, before = state(current), None
    while now[0] and now != before:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least_neighbour(both, now[0]).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _least_neighbour(large, now[0]).select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        current = small.select("e.u", "e.v").where("u > v").distinct().checkpoint()
        now, before = state(current), now
    centre = current.select(F.col("u").alias("id"), F.col("v").alias("m"))
    return (nodes.select("id").distinct().join(centre, "id", "left")
            .select("id", F.coalesce("m", "id").alias("component")))


def bfs_hops(links: DataFrame, nodes: DataFrame, sources: DataFrame) -> DataFrame:
    """``id, hops``: fewest steps from any source node; unreachable nodes get null.

    ``links`` is a bipartite table ``id, via``: two nodes are one step apart when they share
    a ``via`` value. Each level expands the frontier through its ``via`` values, so no
    node pairs are ever listed. Links go both ways, so a neighbour of one level lies in that
    level or one beside it: leaving out the last two levels finds the new nodes. Every level
    is checkpointed, so plans stay flat however deep the search goes.
    """
    links = links.select("id", "via").distinct().cache()  # read at every level
    frontier = sources.select("id").distinct().withColumn("hops", F.lit(0)).checkpoint()
    levels = [frontier]
    level = 0
    while True:
        level += 1
        visited = _union(levels[-2:]).select("id")
        vias = frontier.join(links, "id").select("via").distinct()
        reached = vias.join(links, "via").select("id").distinct()
        new = reached.join(visited, "id", "left_anti").withColumn("hops", F.lit(level)).checkpoint()
        if new.isEmpty():
            break
        levels.append(new)
        frontier = new
    links.unpersist()
    return nodes.select("id").distinct().join(_union(levels), "id", "left").select(
        "id", F.col("hops").cast("int").alias("hops"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
