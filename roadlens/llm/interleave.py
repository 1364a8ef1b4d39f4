"""Sharding by proportional stratified interleaving.

Each source's rows are put in a seeded random order and get the fractional rank
``(rank + offset) / rows of the source``, where ranks start at 0 and the offset, below 1, is
a hash of the source, so that many small sources don't share one place. Sorting all rows by it spreads every source evenly
over the sequence, so cutting the sequence into equal runs gives shards that all match the
mixture. Row counts of shards differ by one at most.

Ranks are exact but need no global sort and no window over a whole source: random order
makes ranges of the sort value equally full, so rows are numbered inside small ranges and
each range starts where the counts of those before it end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 24
#: Sort values are split into this many ranges; each range is numbered by one task.
RANGES = 4096


def ranked(rows: DataFrame, group: list[str], value: str, ties: list[str], ranges: int = RANGES) -> DataFrame:
    """Adds ``rank``, 0 and up within ``group``, by ``value`` (0 <= value < 1) and then ``ties``."""
    cut = rows.withColumn("_range", F.floor(F.col(value) * ranges).cast("int"))
    counts = cut.groupBy(*group, "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("_range").alias("_start_range"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_range").orderBy(value, *ties)
    match = cut["_range"] == starts["_start_range"]
    for c in group:
        match &= cut[c].eqNullSafe(starts[f"_{c}"])
    return (cut.withColumn("_inside", F.row_number().over(inside)).join(starts, match)
            .withColumn("rank", F.col("_start") + F.col("_inside") - 1)
            .drop("_range", "_start_range", "_start", "_inside", *[f"_{c}" for c in group]))


def unit_hash(*values: Column | str) -> Column:
    """A hash of the values from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(*values), 12) / F.lit(float(1 << 52))


def whole_quotient(a: Column, b: Column) -> Column:
    """``a`` divided by ``b``, both whole and not negative, without the remainder."""
    return ((a - a % b) / b).cast("long")


def interleaved_shards(documents: DataFrame, key: str = "doc_id", stratum: str = "source", text: str = "text",
                       shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """One row per document: its size, text checksum, shard and slot in the shard.

    ``size`` is the UTF-8 length of the text plus 8; a null text has no bytes and checksum
    0. A null stratum is a stratum of its own. The order depends on the keys, texts and
    seed alone, so reruns agree; rows equal in all of them are interchangeable. An empty
    table gives no rows.
    """
    text_col = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(key).alias("doc_id"), F.col(stratum).alias("stratum"), (F.octet_length(text_col) + 8).cast("long").alias("size"),
        F.crc32(text_col.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("draw", unit_hash(F.lit(seed), "doc_id"))
    sizes = documents.groupBy(F.col(stratum).alias("of")).agg(F.count("*").alias("stratum_rows"))
    within = ranked(rows, ["stratum"], "draw", ["doc_id", "text_crc32", "size"])
    placed = (within.join(sizes, within["stratum"].eqNullSafe(sizes["of"])).drop("of")
              .withColumn("fraction", (F.col("rank") + unit_hash(F.lit(seed), "stratum")) / F.col("stratum_rows")).drop("rank", "draw")
              .withColumn("everything", F.lit(0)))
    ordered = ranked(placed, ["everything"], "fraction", ["stratum", "doc_id", "text_crc32", "size"])
    total = documents.agg(F.count("*")).scalar()
    shard = whole_quotient(F.col("rank") * shards, total)
    first = whole_quotient(F.col("shard") * total + shards - 1, F.lit(shards))
    return (ordered.withColumn("shard", shard).withColumn("slot", F.col("rank") - first)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                    "slot", F.lit(None).cast("int").alias("grown_shard"), "stratum"))
