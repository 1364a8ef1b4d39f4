"""Pavement condition: linking inspections to segments and tracking ratings over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.scoring import ratio
from roadlens.operators.sequence import with_previous
from roadlens.operators.spatial import (
    DEFAULT_RADIUS, build_cell_index, line_edges, point_edge_candidates,
)

RATING_COLUMNS = ["oft_code", "inspection_time", "system_rating", "rating_tier"]


def _canonical_part(part: Column) -> Column:
    """A vertex sequence and its reverse compare equal under this key (the smaller of the two)."""
    return F.least(part, F.reverse(part))


def _exact_part_links(rating_rows: DataFrame, staged_segments: DataFrame) -> DataFrame:
    """``_row, segment_id`` for every rating row (keyed by ``_row``) and segment sharing a part."""
    seg_parts = (staged_segments.where(F.col("geom").isNotNull())
                 .select("segment_id", F.explode("geom").alias("part"))
                 .where(F.size("part") > 0)
                 .select("segment_id", _canonical_part(F.col("part")).alias("seg_key"))
                 .distinct()
                 .withColumn("h", F.xxhash64("seg_key")))
    rating_parts = (rating_rows.where(F.size("geom") > 0)
                    .select("_row", F.explode("geom").alias("part"))
                    .where(F.size("part") > 0)
                    .select("_row", _canonical_part(F.col("part")).alias("r_key"))
                    .withColumn("h", F.xxhash64("r_key")))
    linked = rating_parts.join(seg_parts, "h").where(F.col("r_key") == F.col("seg_key"))
    return linked.select("_row", "segment_id").distinct()


def link_pavement_to_segments(staged_ratings: DataFrame, staged_segments: DataFrame) -> DataFrame:
    """Inspections linked to the segments whose line repeats one of their parts exactly.

    Parts are compared as whole vertex sequences, forwards or backwards, with exactly
    equal coordinates. The join runs on a hash of the orientation-free sequence and then
    checks the sequences themselves. A rating row links once per matching segment; repeated
    rating rows repeat their links.
    """
    rows = staged_ratings.select(*RATING_COLUMNS, "geom").withColumn("_row", F.monotonically_increasing_id())
    links = _exact_part_links(rows, staged_segments)
    return rows.join(links, "_row").select(*RATING_COLUMNS, "segment_id")


def _latest_rating_key() -> Column:
    """Orders ratings latest first, then lowest rating, nulls last (the largest key wins)."""
    return F.struct(F.col("inspection_time").alias("t"),
                    F.coalesce(-F.col("system_rating"), F.lit(float("-inf"))).alias("r"),
                    F.col("system_rating"), F.col("rating_tier"))


def latest_pavement_rating_per_block(staged_ratings: DataFrame) -> DataFrame:
    """Each block's most recent inspection and how many distinct inspections it had."""
    timed = staged_ratings.where(F.col("inspection_time").isNotNull())
    per_block = timed.groupBy("oft_code").agg(
        F.max(_latest_rating_key()).alias("_k"),
        F.count_distinct("inspection_time").alias("inspection_count"))
    return per_block.select("oft_code", F.col("_k.t").alias("latest_inspection_time"),
                            F.col("_k.system_rating").alias("system_rating"),
                            F.col("_k.rating_tier").alias("rating_tier"), "inspection_count")


def pavement_rating_changes(staged_ratings: DataFrame) -> DataFrame:
    """The change in rating between consecutive inspections of each block.

    The predecessor lookup is range-partitioned, so a block with very many inspections is
    split across tasks instead of landing in one window partition.
    """
    per_time = (staged_ratings.where(F.col("inspection_time").isNotNull() & F.col("system_rating").isNotNull())
                .groupBy("oft_code", "inspection_time").agg(F.min("system_rating").alias("system_rating")))
    with_prev = with_previous(per_time, "oft_code", "inspection_time", ["system_rating"]).withColumnRenamed(
        "previous_inspection_time", "previous_time").withColumnRenamed("previous_system_rating", "previous_rating")
    return with_prev.where(F.col("previous_time").isNotNull()).select(
        "oft_code", "inspection_time", "system_rating", "previous_time", "previous_rating",
        (F.col("system_rating") - F.col("previous_rating")).alias("rating_change"))


def normalized_borough(text: Column) -> Column:
    """Borough text without leading or trailing white space, lower-cased, so spellings agree."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def pavement_tier_summary_by_borough(staged_ratings: DataFrame) -> DataFrame:
    """Inspection counts and mean rating per normalized borough and rating tier."""
    return (staged_ratings.groupBy(normalized_borough(F.col("borough")).alias("borough"), "rating_tier")
            .agg(F.count("*").alias("inspection_count"), F.avg("system_rating").alias("mean_rating")))


def latest_link_per_segment(links: DataFrame) -> DataFrame:
    """Each linked segment's latest timed rating (lowest rating among ties, nulls last)."""
    return (links.where(F.col("inspection_time").isNotNull())
            .groupBy("segment_id").agg(F.max(_latest_rating_key()).alias("_k"))
            .select("segment_id", F.col("_k.rating_tier").alias("rating_tier")))


def pavement_condition_crash_rates(links: DataFrame, dim_segments: DataFrame,
                                   fct_crashes: DataFrame) -> DataFrame:
    """Crashes per segment for each pavement tier, from each segment's latest rating."""
    tiers = latest_link_per_segment(links).join(dim_segments.select("segment_id"), "segment_id")
    crashes = fct_crashes.select("segment_id", "collision_id").distinct().join(
        tiers, "segment_id")
    crash_counts = crashes.groupBy("rating_tier").agg(F.count_distinct("collision_id").alias("crash_count"))
    seg_counts = tiers.groupBy("rating_tier").agg(F.count("*").alias("segment_count"))
    out = seg_counts.join(crash_counts, seg_counts["rating_tier"].eqNullSafe(crash_counts["rating_tier"]), "left")
    n = F.coalesce(F.col("crash_count"), F.lit(0)).cast("long")
    return out.select(seg_counts["rating_tier"], F.col("segment_count"), n.alias("crash_count"),
                      ratio(n, F.col("segment_count")).alias("crashes_per_segment"))


def ratings_on_days(links: DataFrame, days: DataFrame) -> DataFrame:
    """``segment_id, day, inspection_time, system_rating, rating_tier``: the rating in force on given days.

    ``days`` holds distinct ``segment_id, day`` pairs. Each takes the latest inspection on or
    before it (lowest rating among inspections at the same latest time, nulls last); days
    without one are absent. Inspections are reduced to one a day first, so a segment has at
    most two rows for each calendar day, whatever the number of inspections or crashes.
    """
    daily = (links.where(F.col("inspection_time").isNotNull())
             .groupBy("segment_id", F.to_date("inspection_time").alias("day"))
             .agg(F.max(_latest_rating_key()).alias("_k")))
    marks = days.select("segment_id", "day", F.lit(True).alias("_asked")).unionByName(daily, allowMissingColumns=True)
    up_to_day = Window.partitionBy("segment_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (marks.withColumn("_k", F.last("_k", ignorenulls=True).over(up_to_day))
            .where(F.col("_asked") & F.col("_k").isNotNull())
            .select("segment_id", "day", F.col("_k.t").alias("inspection_time"),
                    F.col("_k.system_rating").alias("system_rating"), F.col("_k.rating_tier").alias("rating_tier")))


def crash_pavement_asof(fct_crashes: DataFrame, links: DataFrame) -> DataFrame:
    """Each matched crash with the latest rating its segment had on or before the crash day.

    Ratings are looked up once for each segment and day with a crash. Crashes meet them on
    (segment, day), so a segment with many crashes is spread over its days.
    """
    crashes = fct_crashes.select("collision_id", "crash_date", "segment_id").distinct()
    days = crashes.select("segment_id", F.col("crash_date").alias("day")).distinct()
    ratings = ratings_on_days(links, days).withColumnRenamed("day", "crash_date")
    return crashes.join(ratings, ["segment_id", "crash_date"]).select(
        "collision_id", "crash_date", "segment_id", "inspection_time", "system_rating", "rating_tier",
        F.datediff("crash_date", F.to_date("inspection_time")).alias("days_since_inspection"))


def _street_key(name: Column) -> Column:
    """Street names compared without case or repeated spaces."""
    return F.upper(F.regexp_replace(F.trim(name), r"\s+", " "))


def _borough_key(name: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(name)), r"\s+", "_")


def name_based_pavement_link(staged_ratings: DataFrame, staged_segments: DataFrame,
                             radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Link the inspections that no segment repeats exactly, by street name, borough and place.

    A rating whose geometry matches no segment part (for example because its coordinates
    were rounded) is linked to the nearest segment, within the search radius of any vertex of
    any of its parts, that carries the same street name (ignoring case and spacing) in the same
    borough. Ratings with no position, or no such segment nearby, stay unlinked.
    """
    rated = staged_ratings.withColumn("_row", F.monotonically_increasing_id())
    open_rows = rated.join(_exact_part_links(rated, staged_segments).select("_row"), "_row", "left_anti")
    points = (open_rows.withColumn("_vertex", F.explode(F.array_distinct(F.flatten("geom"))))
              .select("_row", *RATING_COLUMNS,
                      _street_key(F.col("on_street_name")).alias("street_key"),
                      _borough_key(F.col("borough")).alias("borough_key"),
                      F.col("_vertex.x").alias("lon"), F.col("_vertex.y").alias("lat"))
              .where(F.col("street_key").isNotNull()))
    segments = staged_segments.select(
        "segment_id", "geom", _street_key(F.col("full_street_name")).alias("street_key"),
        F.col("borough").alias("borough_key"))
    index = build_cell_index(line_edges(segments, "segment_id", "geom", keep=("street_key", "borough_key")),
                             radius)
    # Candidates are restricted to the same street and borough before taking the nearest.
    cand = (point_edge_candidates(points.withColumnRenamed("street_key", "_s")
                                  .withColumnRenamed("borough_key", "_b"), index)
            .where((F.col("_s") == F.col("street_key")) & (F.col("_b") == F.col("borough_key"))))
    best = cand.groupBy("_row").agg(
        F.min(F.struct("distance", "segment_id", *RATING_COLUMNS)).alias("_m"))
    return best.select(*[F.col(f"_m.{c}").alias(c) for c in RATING_COLUMNS],
                       F.col("_m.segment_id").alias("segment_id"),
                       F.col("_m.distance").alias("distance"))



def segment_rating_coverage(links: DataFrame, dim_segments: DataFrame) -> DataFrame:
    """Share of driveable segments with at least one timed, linked rating, per borough and
    road class (null is a group of its own), to show where condition data is missing."""
    rated = links.where(F.col("inspection_time").isNotNull()).select("segment_id").distinct() \
        .withColumn("_rated", F.lit(1))
    seg = dim_segments.select("segment_id", "borough", "roadway_type").join(rated, "segment_id", "left")
    out = seg.groupBy("borough", "roadway_type").agg(
        F.count("*").alias("segment_count"),
        F.count("_rated").alias("rated_segment_count"))
    return out.withColumn("coverage", ratio(F.col("rated_segment_count"), F.col("segment_count")))


def rating_before_after_hotspots(links: DataFrame, dim_segments: DataFrame, inside: DataFrame) -> DataFrame:
    """Mean change in the ratings of segments inside and outside crash hot spots, year by year.

    ``inside`` holds ``year, segment_id`` of the segments in that year's hot spots. A
    segment's rating after is that of its latest inspection in the year, the one before
    that of its latest in earlier years; of several at one time the lowest counts.
    """
    usable = links.where(F.col("inspection_time").isNotNull() & F.col("system_rating").isNotNull())
    latest = (usable.groupBy("segment_id", F.year("inspection_time").alias("year"))
              .agg(F.max(F.struct("inspection_time", (-F.col("system_rating")).alias("lowest"))).alias("last"))
              .select("segment_id", "year", (-F.col("last.lowest")).alias("after")))
    earlier = F.lag("after").over(Window.partitionBy("segment_id").orderBy("year"))
    both = (latest.withColumn("before", earlier).where(F.col("before").isNotNull())
            .join(dim_segments.select("segment_id"), "segment_id", "left_semi"))
    marked = both.join(inside.select("year", "segment_id").distinct().withColumn("in_hotspot", F.lit(True)), ["year", "segment_id"], "left")
    return (marked.groupBy("year", F.coalesce("in_hotspot", F.lit(False)).alias("in_hotspot"))
            .agg(F.count("*").alias("segment_count"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"))
            .withColumn("mean_change", F.col("mean_after") - F.col("mean_before")))
