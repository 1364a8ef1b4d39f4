"""Readers for the city tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLLISIONS = "collisions"
STREET_SEGMENTS = "street_segments"
PAVEMENT_RATINGS = "pavement_ratings"
TRAFFIC_COUNTS = "traffic_counts"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet column pruning and filter pushdown apply downstream."""
    return spark.read.parquet(table_path(data_dir, name))


def read_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COLLISIONS)


def read_street_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STREET_SEGMENTS)


def read_pavement_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAVEMENT_RATINGS)


def read_traffic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAFFIC_COUNTS)
