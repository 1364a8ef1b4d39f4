"""The range-partitioned predecessor lookup equals a per-key window, even for a hot key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlens.operators.sequence import with_previous


def test_previous_matches_window_with_hot_key(spark):
    rng = random.Random(2)
    rows = [("hot", t, float(rng.randint(1, 10))) for t in range(3000)]
    rows += [(f"k{rng.randint(0, 40)}", 10_000 + i, float(rng.randint(1, 10))) for i in range(500)]
    rows += [(None, 5, 1.0), (None, 6, 2.0)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = with_previous(df, "k", "t", ["v"], partitions=7)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", "v", F.lag("t").over(w).alias("previous_t"), F.lag("v").over(w).alias("previous_v"))
    cols = ["k", "t", "v", "previous_t", "previous_v"]
    assert got.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*cols)).count() == 0


def test_previous_whatever_columns_are_read(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 1000)).alias("k"),
        F.col("id").alias("t"), (F.xxhash64("id") % 10).alias("v"), F.repeat(F.lit("x"), 20).alias("other"))
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("t", F.lag("v").over(w).alias("previous_v"))
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = with_previous(df, "k", "t", ["v"], partitions=8).select("t", "previous_v")
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
