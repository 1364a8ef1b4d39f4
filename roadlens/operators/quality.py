"""Declarative data checks evaluated as Spark aggregations.

Each check returns the offending values or rows as a DataFrame; an empty result is a
pass. ``failure_counts`` evaluates many checks on one table in a single pass per kind, so
the table is scanned once for all of its not-null checks, once per uniqueness check, and
so on, instead of once per check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One declared check on ``model.column``.

    kind is ``not_null``, ``unique``, ``accepted_values`` or ``relationships``; values holds
    the accepted list, and parent names the parent table for a relationship.
    """

    model: str
    column: str
    kind: str
    values: tuple[str, ...] = ()
    parent: str | None = None


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once, with their occurrence count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1))


def unaccepted_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Distinct non-null values outside the accepted list, with their row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count("*").alias("row_count")))


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None) -> DataFrame:
    """Distinct non-null child keys with no parent row, with the child rows holding each.

    Child rows are counted by key before they meet the parents, so that a key that very many
    rows hold takes no more memory than any other.
    """
    parent_keys = parent.select(F.col(parent_column or column).alias(column)).where(
        F.col(column).isNotNull()).distinct()
    return (child.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count("*").alias("child_rows"))
            .join(parent_keys, column, "left_anti"))


def failure_counts(df: DataFrame, model: str, checks: list[Check],
                   tables: dict[str, DataFrame]) -> DataFrame:
    """``model, column_name, check, failures`` for every check on one table."""
    spark = df.sparkSession
    parts: list[DataFrame] = []
    not_null = [c for c in checks if c.kind == "not_null"]
    if not_null:
        counts = df.agg(*[F.count(F.when(F.col(c.column).isNull(), 1)).alias(f"n{i}")
                          for i, c in enumerate(not_null)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c.column).alias("column_name"), F.col(f"n{i}").alias("failures"))
            for i, c in enumerate(not_null)]))
        parts.append(counts.select(stacked.alias("s")).select(
            F.lit(model).alias("model"), "s.column_name", F.lit("not_null").alias("check"),
            F.col("s.failures").cast("long").alias("failures")))
    for c in checks:
        if c.kind == "unique":
            bad = duplicate_values(df, c.column)
        elif c.kind == "accepted_values":
            bad = unaccepted_values(df, c.column, c.values)
        elif c.kind == "relationships":
            bad = orphan_keys(df, c.column, tables[c.parent]).select(F.col("child_rows").alias("_w"))
            parts.append(bad.agg(F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("failures")).select(
                F.lit(model).alias("model"), F.lit(c.column).alias("column_name"),
                F.lit(c.kind).alias("check"), "failures"))
            continue
        else:
            continue
        parts.append(bad.agg(F.count("*").cast("long").alias("failures")).select(
            F.lit(model).alias("model"), F.lit(c.column).alias("column_name"),
            F.lit(c.kind).alias("check"), "failures"))
    if not parts:
        return spark.createDataFrame([], "model string, column_name string, check string, failures bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
