"""Mixing sources to target weights.

Each source gets a target number of words. Its repetition rate is the target over the
words it has: every document is emitted floor(rate) times, plus once more with the
fraction as probability, decided by a hash of its key so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.columns import word_count

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: The mix holds this many times the words of the corpus.
TOTAL_SHARE = 1.5
#: No source is repeated more often than this.
MAX_REPEATS = 2.0


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources share the total by weight. A source whose share is above ``max_repeats`` times
    its size stops there and the excess is shared again by weight. That ends with one level
    ``words per weight`` for all sources below their cap: in order of cap per weight, it is
    what the capped sources leave, divided by the weight of the others, at the first source
    that stays below its cap.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(named) - 1) % len(weights) + 1)
    caps = (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_repeats)
            .withColumn("fills_at", F.col("cap") / F.col("weight")))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy()) * total_share
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = caps.withColumn("level", (total - capped) / open_weight)
    first_open = F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "source", "level")))
    level = first_open.over(Window.partitionBy())["level"]
    return levels.withColumn("open_level", level).select(
        "source", "source_size", F.least(F.col("cap"), F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap"))).alias("target"))


def repetitions(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 29,
                **mix: float) -> DataFrame:
    """One row per document: ``row`` (all its columns), ``size``, ``source_size``, ``target``, ``copies``.

    ``size`` is the number of words, 0 for null and empty texts. A null source is a source
    of its own, last in order. The draw hashes key and text, so equal rows share their fate.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(source).alias("of"), word_count(F.col(text)).alias("size"))
    sizes = (documents.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(word_count(F.col(text))), F.lit(0)).alias("source_size")))
    targets = source_targets(sizes, **mix)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 12) / F.lit(float(1 << 52))
    return (rows.join(targets, rows["of"].eqNullSafe(targets["source"]))
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long"))
            .select("row", "key", "size", "source_size", "target", "copies"))


def mix_counts(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **mix: float) -> DataFrame:
    """One row per document with the words the mix takes from it, repeats counted."""
    return repetitions(documents, key, source, text, **mix).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **mix: float) -> DataFrame:
    """The mix itself: every document as often as its source's rate and its draw say."""
    return (repetitions(documents, key, source, text, **mix).where(F.col("copies") > 0)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
