"""Traffic volume counts: cleaning, per-segment exposure and hourly profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.scoring import ratio

COUNT_KEY = ["request_id", "segment_id", "count_ts", "direction"]
COUNT_COLUMNS = ["count_id", "request_id", "segment_id", "count_ts", "direction", "volume", "boro", "street"]
# Fifteen-minute bins in a day.
BINS_PER_DAY = 96
# Days in the data span 2021-01-01 .. 2025-12-31.
SPAN_DAYS = 1826


def dedupe_traffic_counts(counts: DataFrame) -> DataFrame:
    """One row per study, segment, bin and direction; a study loaded twice keeps its first load.

    The surviving row is the one with the lowest count id, so reruns keep the same rows.
    """
    others = [c for c in COUNT_COLUMNS if c not in COUNT_KEY]
    best = counts.groupBy(*COUNT_KEY).agg(F.min(F.struct(*others)).alias("_r"))
    return best.select(*[F.col(c) if c in COUNT_KEY else F.col(f"_r.{c}").alias(c) for c in COUNT_COLUMNS])


def valid_volume() -> Column:
    return F.col("volume").isNotNull() & (F.col("volume") >= 0)


def segment_traffic_volume(clean_counts: DataFrame) -> DataFrame:
    """Average daily volume per counted segment: valid volume over its distinct bins, times 96."""
    valid = clean_counts.where(valid_volume())
    per_segment = valid.groupBy("segment_id").agg(
        F.count_distinct("count_ts").alias("bin_count"),
        F.sum("volume").cast("long").alias("total_volume"))
    return per_segment.withColumn(
        "avg_daily_volume", ratio(F.col("total_volume"), F.col("bin_count")) * F.lit(float(BINS_PER_DAY)))


def exposure_crash_rates(volumes: DataFrame, dim_segments: DataFrame, fct_crashes: DataFrame) -> DataFrame:
    """Crashes per million vehicles on counted driveable segments over the whole data span."""
    counted = volumes.select("segment_id", "avg_daily_volume").join(
        dim_segments.select("segment_id", "roadway_type"), "segment_id")
    crashes = (fct_crashes.select("segment_id", "collision_id")
               .join(counted.select("segment_id"), "segment_id")
               .groupBy("segment_id").agg(F.count_distinct("collision_id").alias("crash_count")))
    out = counted.join(crashes, "segment_id", "left")
    n = F.coalesce(F.col("crash_count"), F.lit(0)).cast("long")
    vehicles_m = F.col("avg_daily_volume") * F.lit(float(SPAN_DAYS)) / F.lit(1_000_000.0)
    return out.select("segment_id", "roadway_type", n.alias("crash_count"), "avg_daily_volume",
                      F.when(F.col("avg_daily_volume") != 0, n / vehicles_m)
                      .alias("crashes_per_million_vehicles"))


def traffic_hourly_profile(clean_counts: DataFrame, dim_segments: DataFrame) -> DataFrame:
    """Mean 15-minute volume per road class and hour of day."""
    rows = clean_counts.where(valid_volume()).join(
        dim_segments.select("segment_id", "roadway_type"), "segment_id")
    return rows.groupBy("roadway_type", F.hour("count_ts").alias("hour")).agg(
        F.count("*").alias("bin_count"), F.avg("volume").alias("mean_volume"))


def approx_traffic_volume_percentiles(clean_counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 85th and 95th percentile of valid 15-minute volume per segment.

    The percentile sketch merges across tasks, so a heavily counted segment is summarised
    in pieces; the rank error is at most n / accuracy.
    """
    q = F.percentile_approx("volume", [0.5, 0.85, 0.95], accuracy)
    per_segment = clean_counts.where(valid_volume()).groupBy("segment_id").agg(q.alias("_p"))
    return per_segment.select("segment_id", F.col("_p")[0].cast("int").alias("p50"),
                              F.col("_p")[1].cast("int").alias("p85"),
                              F.col("_p")[2].cast("int").alias("p95"))
