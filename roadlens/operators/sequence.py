"""Previous-row lookups within a key that stay balanced when one key holds most rows.

A window partitioned by the key sends every row of a key to one task. Here the rows are
range-partitioned on (key, order) instead, which splits a crowded key into consecutive
slices of similar size. Each slice finds its rows' predecessors locally; only the first
row of a key in a slice needs the last row of the same key in an earlier slice, and those
boundary rows (at most two per slice) are joined back from a table the size of the
partition count. The slices are stored first: two parts of the plan read them, and Spark
may cut a range anew for each reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.graph import ensure_checkpoint_dir


def with_previous(df: DataFrame, key: str, order: str, values: list[str], partitions: int | None = None,
                  prefix: str = "previous_") -> DataFrame:
    """Add ``previous_<order>`` and ``previous_<value>`` from the preceding row of the same key.

    Rows are ordered by ``order`` within ``key``; ``order`` must be unique within a key.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    cols = [order, *values]
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, key, order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_slice", key).orderBy(order)
    inner = ranged
    for c in cols:
        inner = inner.withColumn(f"{prefix}{c}", F.lag(c).over(local))
    inner = inner.withColumn("_first", F.row_number().over(local) == 1)

    # Last row of each slice's last key, and the first key of each slice.
    ends = ranged.groupBy("_slice").agg(
        F.max(F.struct(key, order, *values)).alias("_last"),
        F.min(F.struct(F.col(key).isNotNull().alias("_nn"), F.col(key).alias("_k")))["_k"].alias("_first_key"))
    # A key that spans slices continues from the last row of the preceding non-empty slice;
    # the ordered pass runs over one summary row per slice.
    by_slice = Window.orderBy("_slice")
    fixes = ends.select("_slice", F.lag("_last").over(by_slice).alias("_carry"), "_first_key").where(
        F.col("_carry").isNotNull() & F.col(f"_carry.{key}").eqNullSafe(F.col("_first_key"))).select("_slice", "_carry")
    joined = inner.join(F.broadcast(fixes), "_slice", "left")
    use_carry = F.col("_first") & F.col("_carry").isNotNull() & F.col(f"_carry.{key}").eqNullSafe(F.col(key))
    out = joined
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(use_carry, F.col(f"_carry.{c}")).otherwise(F.col(f"{prefix}{c}")))
    return out.drop("_slice", "_first", "_carry")
