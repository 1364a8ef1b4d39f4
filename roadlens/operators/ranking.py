"""Ranks over a whole table without gathering the table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, score: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + the number of rows with a larger ``score`` (ties share a rank).

    Rows are first counted per distinct score, so only the distinct scores, not the rows,
    meet in the single ordered pass that accumulates the counts.
    """
    per_score = df.groupBy(score).agg(F.count("*").alias("_n"))
    higher_first = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_score.select(score, (F.coalesce(F.sum("_n").over(higher_first), F.lit(0)) + 1)
                             .cast("long").alias(name))
    return df.join(F.broadcast(ranks), score)
