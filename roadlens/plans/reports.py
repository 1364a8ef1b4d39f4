"""The two headline reports: the most harmful corridors, and crash rates by road attribute.

Both follow these definitions exactly, because downstream readers compare numbers with them:

* severity is summed after the crash-by-factor join, so a crash counts once per distinct
  factor (and once per repeated fact row);
* a crash without a usable factor appears in neither report, and the rate baseline counts
  only crashes that have a factor;
* factor ranks use all crashes of the segment, casualty or not, and ties at rank 3 keep
  every tied factor;
* a null attribute value gets no rate row but its segments stay in the baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.scoring import ratio, round_half_away, severity

TOP_FACTORS = 3


def crash_factor_rows(fct_crashes: DataFrame, fct_factors: DataFrame) -> DataFrame:
    """Fact rows joined to their distinct factors: one row per fact row and factor."""
    return fct_crashes.join(fct_factors, "collision_id")


def dangerous_corridors(fct_crashes: DataFrame, fct_factors: DataFrame, dim_segments: DataFrame,
                        top_k: int = TOP_FACTORS) -> DataFrame:
    """Segments ranked by injury-weighted severity, each with its top cited factors.

    A crash lies on one segment and cites a factor once, so after one row per crash plain
    counts are exact. A casualty crash gives one row for each factor and one for its
    segment's total, so totals and factor counts come from one aggregation. With both facts
    stored by crash id, only that aggregation shuffles.
    """
    factors = fct_factors.groupBy("collision_id").agg(F.collect_list("contributing_factor").alias("factors"))
    harm = severity(F.col("persons_killed"), F.col("persons_injured"))
    crashes = fct_crashes.groupBy("collision_id").agg(
        F.min("segment_id").alias("segment_id"), F.sum(F.when(harm > 0, harm)).alias("severity")).join(factors, "collision_id")
    each = F.transform("factors", lambda f: F.struct(F.lit(False).alias("whole"), f.alias("factor")))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("factor")))
    rows = crashes.select("segment_id", (F.col("severity") * F.size("factors")).alias("score"),
                          F.explode(F.when(F.col("severity") > 0, F.concat(whole, each)).otherwise(each)).alias("of"))
    counts = rows.groupBy("segment_id", F.col("of.whole").alias("whole"), F.col("of.factor").alias("contributing_factor")).agg(
        F.count("*").alias("crashes"), F.sum("score").cast("long").alias("score"))
    # a segment's total comes first, before its factors
    by_count = Window.partitionBy("segment_id").orderBy(F.col("whole").desc(), F.col("crashes").desc())
    total = F.first(F.when(F.col("whole"), F.struct("crashes", "score"))).over(
        by_count.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (counts.withColumn("place", F.rank().over(by_count)).withColumn("total", total)
              .where((F.col("place") <= top_k + 1) & ~F.col("whole") & F.col("total").isNotNull()))
    attrs = dim_segments.select(
        "segment_id", "full_street_name", "roadway_type", "speed_limit", "bike_lane")
    return ranked.join(attrs, "segment_id").select(
        "segment_id", "full_street_name", "roadway_type", "speed_limit", "bike_lane",
        F.col("total.crashes").alias("crash_count"), F.col("total.score").alias("total_severity_score"),
        (F.col("place") - 1).cast("long").alias("factor_rank"), "contributing_factor",
        F.col("crashes").alias("factor_crash_count"))


# Attributes of the rate report: output name and the column expression giving its text.
def _factor_attributes() -> list[tuple[str, Column]]:
    return [
        ("bike_lane", F.col("bike_lane")),
        ("speed_limit", F.col("speed_limit").cast("string")),
        ("road_class", F.col("roadway_type")),
    ]


def _lane_direction_attributes() -> list[tuple[str, Column]]:
    return [
        ("lanes", F.col("number_of_travel_lanes").cast("string")),
        ("one_way", F.when(F.col("one_way"), F.lit("true"))
         .when(~F.col("one_way"), F.lit("false"))),
    ]


def _attribute_long(df: DataFrame, attributes: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    """One row per input row and attribute: ``*keep, attribute_name, attribute_value``."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("attribute_name"), value.alias("attribute_value"))
        for name, value in attributes]))
    return df.select(*keep, stacked.alias("_a")).select(
        *keep, "_a.attribute_name", "_a.attribute_value")


def attribute_rate_ratios(fct_crashes: DataFrame, fct_factors: DataFrame, dim_segments: DataFrame,
                          attributes: list[tuple[str, Column]]) -> DataFrame:
    """Crashes per segment for each attribute value and factor, and its ratio to the baseline."""
    seg_attrs = dim_segments.select("segment_id", *[value.alias(f"_v{i}") for i, (_, value)
                                                    in enumerate(attributes)])
    named = [(name, F.col(f"_v{i}")) for i, (name, _) in enumerate(attributes)]
    # one row per crash and factor, counted by combination of values before they are taken apart
    combined = (fct_crashes.groupBy("collision_id").agg(F.min("segment_id").alias("segment_id")).join(fct_factors, "collision_id")
                .join(seg_attrs, "segment_id").groupBy(*[value for _, value in named], "contributing_factor").agg(F.count("*").alias("crashes")))
    crash_counts = (_attribute_long(combined, named, ["crashes", "contributing_factor"])
                    .where(F.col("attribute_value").isNotNull())
                    .groupBy("attribute_name", "attribute_value", "contributing_factor")
                    .agg(F.sum("crashes").alias("crash_count")))
    segment_counts = (_attribute_long(seg_attrs, named, ["segment_id"])
                      .where(F.col("attribute_value").isNotNull())
                      .groupBy("attribute_name", "attribute_value")
                      .agg(F.count("*").alias("segment_count")))
    # The overall rate is a scalar subquery: computed once and inlined, no join needed.
    cited = fct_crashes.select("collision_id").join(fct_factors, "collision_id", "left_semi")
    baseline = ratio(cited.agg(F.count_distinct("collision_id")).scalar(),
                     dim_segments.agg(F.count_distinct("segment_id")).scalar())
    rates = (crash_counts.join(segment_counts, ["attribute_name", "attribute_value"])
             .withColumn("_baseline", baseline)
             .withColumn("_rate", ratio(F.col("crash_count"), F.col("segment_count"))))
    return rates.select(
        "attribute_name", "attribute_value", "contributing_factor",
        F.col("crash_count").cast("long").alias("crash_count"),
        F.col("segment_count").cast("long").alias("segment_count"),
        round_half_away(F.col("_rate"), 4).alias("crash_rate"),
        round_half_away(F.col("_baseline"), 4).alias("baseline_rate"),
        round_half_away(ratio(F.col("_rate"), F.col("_baseline")), 2).alias("rate_ratio"),
    ).orderBy("attribute_name", F.col("rate_ratio").desc(), "attribute_value", "contributing_factor")


def factor_contributions(fct_crashes: DataFrame, fct_factors: DataFrame,
                         dim_segments: DataFrame) -> DataFrame:
    """Rate ratios for bike lane class, speed limit (as text) and road class."""
    return attribute_rate_ratios(fct_crashes, fct_factors, dim_segments, _factor_attributes())


def lane_and_direction_rate_ratios(fct_crashes: DataFrame, fct_factors: DataFrame,
                                   dim_segments: DataFrame) -> DataFrame:
    """The same rate ratios for travel lane count and one-way direction."""
    return attribute_rate_ratios(fct_crashes, fct_factors, dim_segments, _lane_direction_attributes())
