"""What goes with more or fewer crashes once other explanations are taken out.

Plain rates mislead: protected bike lanes lie on busy streets, and streets are resurfaced
while crash numbers change everywhere. Both reports here compare segments with their like.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.scoring import ratio
from roadlens.plans.analytics import DATA_FIRST_YEAR, DATA_LAST_YEAR

#: Attributes of the adjusted rates and the segment columns that hold them.
ADJUSTED_ATTRIBUTES = {"road_class": "roadway_type", "speed_limit": "speed_limit", "lanes": "number_of_travel_lanes",
                       "one_way": "one_way", "bike_lane": "bike_lane"}
#: Crashes are compared over this many days before and after a street's resurfacing.
COMPARED_DAYS = 365
WORN_TIERS = ["poor", "very_poor"]
SOUND_TIERS = ["good", "excellent"]


def adjusted_attribute_rate_ratios(segment_counts: DataFrame, dim_segments: DataFrame) -> DataFrame:
    """Crashes of each attribute value against those expected from the segments' other attributes.

    A segment is expected to have the mean crashes of all segments that equal it in the four
    other attributes. Null is a value like any other. Segments are counted by combination of
    all five attributes first, so what follows works on one row per combination.
    """
    names = list(ADJUSTED_ATTRIBUTES)
    values = [F.col(column).cast("string").alias(name) for name, column in ADJUSTED_ATTRIBUTES.items()]
    combined = (dim_segments.select("segment_id", *values).join(segment_counts.select("segment_id", "crash_count"), "segment_id")
                .groupBy(*names).agg(F.count("*").alias("segments"), F.sum("crash_count").alias("crashes")))
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("attribute_name"), F.col(name).alias("attribute_value"),
                 F.array(*[F.col(other) for other in names if other != name]).alias("others")) for name in names]))
    alike = Window.partitionBy("attribute_name", "others")
    mean_of_alike = F.sum("crashes").over(alike) / F.sum("segments").over(alike)
    by_value = (combined.select("segments", "crashes", each.alias("of")).select("segments", "crashes", "of.*")
                .withColumn("expected", F.col("segments") * mean_of_alike)
                .groupBy("attribute_name", "attribute_value")
                .agg(F.sum("segments").alias("segment_count"), F.sum("crashes").alias("crash_count"),
                     F.sum("expected").alias("expected_crashes")))
    whole = Window.partitionBy("attribute_name")
    overall = ratio(F.sum("crash_count").over(whole), F.sum("segment_count").over(whole))
    return by_value.select(
        "attribute_name", "attribute_value", "segment_count", "crash_count", "expected_crashes",
        ratio(ratio(F.col("crash_count"), F.col("segment_count")), overall).alias("crude_ratio"),
        ratio(F.col("crash_count"), F.col("expected_crashes")).alias("adjusted_ratio"))


def resurfaced_segments(links: DataFrame, dim_segments: DataFrame) -> DataFrame:
    """``segment_id, roadway_type, worn_on, sound_on``: when each segment's rating first rose from worn to sound.

    The dates are those of the two consecutive inspections. Of several inspections at one
    time the lowest rating counts; those without time or tier are left out.
    """
    per_time = (links.where(F.col("inspection_time").isNotNull() & F.col("rating_tier").isNotNull())
                .groupBy("segment_id", "inspection_time")
                .agg(F.min(F.struct("system_rating", "rating_tier"))["rating_tier"].alias("tier")))
    in_order = Window.partitionBy("segment_id").orderBy("inspection_time")
    rises = (per_time.withColumns({"tier_before": F.lag("tier").over(in_order), "time_before": F.lag("inspection_time").over(in_order)})
             .where(F.col("tier_before").isin(WORN_TIERS) & F.col("tier").isin(SOUND_TIERS))
             .groupBy("segment_id").agg(F.min(F.struct("inspection_time", "time_before")).alias("first")))
    return rises.join(dim_segments.select("segment_id", "roadway_type"), "segment_id").select(
        "segment_id", "roadway_type", F.to_date("first.time_before").alias("worn_on"), F.to_date("first.inspection_time").alias("sound_on"))


def resurfacing_crash_effect(links: DataFrame, dim_segments: DataFrame, fct_crashes: DataFrame,
                             first_day: dt.date = dt.date(DATA_FIRST_YEAR, 1, 1),
                             last_day: dt.date = dt.date(DATA_LAST_YEAR, 12, 31)) -> DataFrame:
    """Crashes after resurfacing against what the trend on streets of the same class would give.

    Each resurfaced segment is followed for a year before the first inspection and a year
    after the second; both must lie within the days that the crash data cover. Expected are
    its crashes before, times the change on segments of its class that were never
    resurfaced. That change is read off running daily totals, one row per class and day,
    so no segment meets the crashes of its peers.
    """
    resurfaced = resurfaced_segments(links, dim_segments)
    per_crash = fct_crashes.groupBy("collision_id").agg(F.min("segment_id").alias("segment_id"), F.min("crash_date").alias("day"))
    daily = per_crash.groupBy("segment_id", "day").agg(F.count("*").alias("crashes"))

    peers = dim_segments.select("segment_id", "roadway_type").join(resurfaced.select("segment_id"), "segment_id", "left_anti")
    peer_days = daily.join(peers, "segment_id").groupBy("roadway_type", "day").agg(F.sum("crashes").alias("crashes"))
    calendar = dim_segments.select("roadway_type").distinct().withColumn(
        "day", F.explode(F.sequence(F.lit(first_day - dt.timedelta(days=1)), F.lit(last_day))))
    running = Window.partitionBy("roadway_type").orderBy("day")
    totals = calendar.join(peer_days, ["roadway_type", "day"], "left").select(
        "roadway_type", "day", F.coalesce(F.sum("crashes").over(running), F.lit(0)).alias("so_far"))

    followed = resurfaced.where((F.date_sub("worn_on", COMPARED_DAYS) >= F.lit(first_day)) & (F.date_add("sound_on", COMPARED_DAYS) <= F.lit(last_day)))
    in_days = {"before": (F.date_sub("worn_on", COMPARED_DAYS + 1), F.date_sub("worn_on", 1)),
               "after": (F.col("sound_on"), F.date_add("sound_on", COMPARED_DAYS))}

    def within(day: Column, part: str) -> Column:
        start, end = in_days[part]
        return (day > start) & (day <= end)

    own = followed.join(daily, "segment_id", "left").groupBy(*followed.columns).agg(*[
        F.coalesce(F.sum(F.when(within(F.col("day"), part), F.col("crashes"))), F.lit(0)).alias(part) for part in in_days])
    edges = F.explode(F.array(*[F.struct(day.alias("day"), F.lit(sign).alias("sign"), F.lit(part).alias("part"))
                                for part, days in in_days.items() for day, sign in zip(days, (-1, 1), strict=True)]))
    peer_sums = (followed.select("segment_id", "roadway_type", edges.alias("edge")).select("segment_id", "roadway_type", "edge.*")
                 .join(totals, ["roadway_type", "day"]).groupBy("segment_id")
                 .agg(*[F.sum(F.when(F.col("part") == part, F.col("sign") * F.col("so_far"))).alias(f"peers_{part}") for part in in_days]))
    compared = own.join(peer_sums, "segment_id").where(F.col("peers_before") > 0)
    sums = compared.groupBy("roadway_type").agg(
        F.count("*").alias("segment_count"), F.sum("before").alias("crashes_before"), F.sum("after").alias("crashes_after"),
        F.sum(F.col("before") * F.col("peers_after") / F.col("peers_before")).alias("expected_after"))
    return sums.withColumn("effect", ratio(F.col("crashes_after"), F.col("expected_after")))
