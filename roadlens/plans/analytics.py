"""Analyses over the crash fact, the factor junction and the segment dimension.

Crash ids can repeat in the fact (a corrected report adds a row). Unless stated, a crash
is counted once per id: its casualty counts are the largest non-null values over its
rows, and its severity is the largest ``5 * killed + injured`` over rows where both counts
are present. All heavy steps are hash aggregations keyed by the crash id first, so a
street holding a large share of the crashes is pre-aggregated on every task before any
grouping by segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.geometry import line_length_miles, start_point, end_point
from roadlens.functions.scoring import ratio, severity

DATA_FIRST_YEAR = 2021
DATA_LAST_YEAR = 2025
# Days in the data span 2021-01-01 .. 2025-12-31, for exposure over the whole period.
DATA_SPAN_DAYS = 1826


def _row_severity() -> Column:
    return severity(F.col("persons_killed"), F.col("persons_injured"))


def crash_outcomes(fct_crashes: DataFrame) -> DataFrame:
    """One row per matched crash id: segment, largest injured/killed, largest severity."""
    return fct_crashes.groupBy("collision_id").agg(
        F.min("segment_id").alias("segment_id"),
        F.max("persons_injured").alias("persons_injured"),
        F.max("persons_killed").alias("persons_killed"),
        F.max(_row_severity()).alias("severity"),
    )


def _injury_flag(injured: Column, killed: Column) -> Column:
    return (F.coalesce(injured, F.lit(0)) + F.coalesce(killed, F.lit(0))) > 0


def borough_crash_summary(fct_crashes: DataFrame, dim_segments: DataFrame) -> DataFrame:
    """Crash, injury and death totals per borough of the matched segment (null is a group)."""
    per_crash = crash_outcomes(fct_crashes).join(
        dim_segments.select("segment_id", "borough"), "segment_id")
    return per_crash.groupBy("borough").agg(
        F.count("*").alias("crash_count"),
        F.sum("persons_injured").cast("long").alias("persons_injured"),
        F.sum("persons_killed").cast("long").alias("persons_killed"),
        F.count(F.when(_injury_flag(F.col("persons_injured"), F.col("persons_killed")), 1))
        .alias("injury_crash_count"),
    )


def segment_crash_counts(fct_crashes: DataFrame, dim_segments: DataFrame) -> DataFrame:
    """Crash and casualty totals for every driveable segment, zero-crash segments included."""
    per_segment = crash_outcomes(fct_crashes).groupBy("segment_id").agg(
        F.count("*").alias("crash_count"),
        F.count(F.when(_injury_flag(F.col("persons_injured"), F.col("persons_killed")), 1))
        .alias("injury_crash_count"),
        F.sum("persons_injured").alias("persons_injured"),
        F.sum("persons_killed").alias("persons_killed"),
    )
    out = dim_segments.select("segment_id", "roadway_type").join(per_segment, "segment_id", "left")
    return out.select(
        "segment_id", "roadway_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["crash_count", "injury_crash_count", "persons_injured", "persons_killed"]])


def factor_citation_totals(fct_factors: DataFrame, fct_crashes: DataFrame) -> DataFrame:
    """Crashes citing each factor, over all staged crashes and over matched ones."""
    matched = fct_crashes.select("collision_id").distinct().withColumn("_m", F.lit(1))
    cited = fct_factors.join(matched, "collision_id", "left")
    totals = cited.groupBy("contributing_factor").agg(
        F.count_distinct("collision_id").alias("crash_count"),
        F.count_distinct(F.when(F.col("_m") == 1, F.col("collision_id"))).alias("matched_crash_count"))
    all_ids = fct_factors.agg(F.count_distinct("collision_id")).scalar()
    return totals.select("contributing_factor", "crash_count", "matched_crash_count",
                         ratio(F.col("crash_count"), all_ids).alias("share"))


def factor_cooccurrence(fct_factors: DataFrame) -> DataFrame:
    """Unordered pairs of different factors cited in one crash, with the crashes citing both.

    Each crash's factors are gathered once (at most five per report, so the list is
    small) and its pairs are generated from the list; no self-join is needed.
    """
    per_crash = fct_factors.groupBy("collision_id").agg(
        F.array_sort(F.collect_set("contributing_factor")).alias("fs"))
    n = F.size("fs")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
        lambda i: F.transform(
            F.slice(F.col("fs"), i + 2, F.greatest(n - i - 1, F.lit(1))),
            lambda b: F.struct(F.col("fs")[i].alias("a"), b.alias("b")))))
    exploded = per_crash.where(n >= 2).select("collision_id", F.explode(pairs).alias("p"))
    return (exploded.groupBy(F.col("p.a").alias("factor_a"), F.col("p.b").alias("factor_b"))
            .agg(F.count("*").alias("crash_count")))


def factor_severity_profile(fct_factors: DataFrame, fct_crashes: DataFrame) -> DataFrame:
    """Per factor among matched crashes: injury and fatal crash counts and mean severity."""
    outcomes = crash_outcomes(fct_crashes)
    joined = fct_factors.join(outcomes, "collision_id")
    return joined.groupBy("contributing_factor").agg(
        F.count("*").alias("crash_count"),
        F.count(F.when(F.col("severity") > 0, 1)).alias("injury_crash_count"),
        F.count(F.when(F.col("persons_killed") > 0, 1)).alias("fatal_crash_count"),
        F.avg("severity").alias("mean_severity"),
    )


def crash_hour(crash_time: Column) -> Column:
    """Hour of day from ``H:mm`` text."""
    return F.split(crash_time, ":").getItem(0).cast("int")


def crashes_by_hour_and_road_class(fct_crashes: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Matched crashes by hour of day and road class, with the share that injure or kill."""
    rows = fct_crashes.join(geocoded.select("collision_id", "roadway_type"), "collision_id").select(
        "collision_id", crash_hour(F.col("crash_time")).alias("hour"),
        F.col("roadway_type").alias("road_class"),
        ((F.col("persons_injured") + F.col("persons_killed")) > 0).alias("_hurt"))
    per_crash = rows.groupBy("hour", "road_class", "collision_id").agg(
        F.max(F.coalesce(F.col("_hurt").cast("int"), F.lit(0))).alias("_hurt"))
    out = per_crash.groupBy("hour", "road_class").agg(
        F.count("*").alias("crash_count"), F.sum("_hurt").cast("long").alias("injury_crash_count"))
    return out.withColumn("injury_share", ratio(F.col("injury_crash_count"), F.col("crash_count")))


def monthly_crash_trend(fct_crashes: DataFrame, dim_segments: DataFrame) -> DataFrame:
    """Monthly matched-crash counts and casualties per segment borough."""
    rows = fct_crashes.join(dim_segments.select("segment_id", "borough"), "segment_id")
    per_crash = rows.groupBy(F.trunc("crash_date", "month").alias("month"), "borough", "collision_id").agg(
        F.max("persons_injured").alias("inj"), F.max("persons_killed").alias("kil"))
    return per_crash.groupBy("month", "borough").agg(
        F.count("*").alias("crash_count"),
        F.sum("inj").cast("long").alias("persons_injured"),
        F.sum("kil").cast("long").alias("persons_killed"))


def corridor_year_over_year(fct_crashes: DataFrame,
                            first_year: int = DATA_FIRST_YEAR, last_year: int = DATA_LAST_YEAR) -> DataFrame:
    """Per segment and year: crashes, severity and the change from the year before."""
    sev = crash_outcomes(fct_crashes).select(
        "collision_id", F.coalesce("severity", F.lit(0)).alias("severity"))
    years = fct_crashes.select("collision_id", "segment_id", F.year("crash_date").alias("year")).distinct()
    per_year = (years.join(sev, "collision_id")
                .groupBy("segment_id", "year")
                .agg(F.count("*").alias("crash_count"), F.sum("severity").alias("severity_score")))
    grid = (fct_crashes.select("segment_id").distinct()
            .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))))
    full = grid.join(per_year, ["segment_id", "year"], "left").select(
        "segment_id", "year",
        F.coalesce("crash_count", F.lit(0)).cast("long").alias("crash_count"),
        F.coalesce("severity_score", F.lit(0)).cast("long").alias("severity_score"))
    prev = Window.partitionBy("segment_id").orderBy("year")
    return full.withColumn("severity_change",
                           (F.col("severity_score") - F.lag("severity_score").over(prev)).cast("long"))


def segment_severity(fct_crashes: DataFrame) -> DataFrame:
    """Per segment: distinct matched crashes and the sum of their severities (0 if none)."""
    return crash_outcomes(fct_crashes).groupBy("segment_id").agg(
        F.count("*").alias("crash_count"),
        F.sum(F.coalesce("severity", F.lit(0))).cast("long").alias("severity_score"))


def top_corridors_per_borough(fct_crashes: DataFrame, dim_segments: DataFrame, top_n: int = 10) -> DataFrame:
    """The most harmful segments of each borough; ties at the cut are kept.

    The rank filter lets Spark keep only each task's local top rows per borough before
    the shuffle, so no borough's segments are gathered into one task.
    """
    scored = segment_severity(fct_crashes).join(
        dim_segments.select("segment_id", "borough", "full_street_name"), "segment_id")
    by_score = Window.partitionBy("borough").orderBy(F.col("severity_score").desc())
    ranked = (scored.where(F.col("borough").isNotNull())
              .withColumn("severity_rank", F.rank().over(by_score).cast("long"))
              .where((F.col("severity_rank") <= top_n) & (F.col("severity_score") > 0)))
    return ranked.select("borough", "segment_id", "full_street_name", "severity_score",
                         F.col("crash_count").cast("long").alias("crash_count"), "severity_rank")


def speed_limit_severity_profile(dim_segments: DataFrame, fct_crashes: DataFrame) -> DataFrame:
    """Per posted speed limit: segments, matched crashes, crashes per segment, mean severity."""
    seg_counts = dim_segments.groupBy("speed_limit").agg(F.count("*").alias("segment_count"))
    crashes = crash_outcomes(fct_crashes).join(
        dim_segments.select("segment_id", "speed_limit"), "segment_id")
    crash_stats = crashes.groupBy("speed_limit").agg(
        F.count("*").alias("crash_count"), F.avg("severity").alias("mean_severity"))
    out = seg_counts.join(crash_stats, seg_counts["speed_limit"].eqNullSafe(crash_stats["speed_limit"]), "left")
    return out.select(
        seg_counts["speed_limit"], F.col("segment_count"),
        F.coalesce(F.col("crash_count"), F.lit(0)).cast("long").alias("crash_count"),
        ratio(F.coalesce(F.col("crash_count"), F.lit(0)), F.col("segment_count")).alias("crashes_per_segment"),
        F.col("mean_severity"))


def factor_trend_by_year(staged_collisions: DataFrame, fct_factors: DataFrame) -> DataFrame:
    """Yearly crashes citing each factor, and their share of that year's crashes with a factor."""
    id_years = staged_collisions.select("collision_id", F.year("crash_date").alias("year")).distinct()
    cited = fct_factors.join(id_years, "collision_id")
    per_factor = cited.groupBy("contributing_factor", "year").agg(
        F.count_distinct("collision_id").alias("crash_count"))
    per_year = cited.groupBy("year").agg(F.count_distinct("collision_id").alias("_year_ids"))
    return per_factor.join(F.broadcast(per_year), "year").select(
        "contributing_factor", F.col("year").cast("int").alias("year"), "crash_count",
        ratio(F.col("crash_count"), F.col("_year_ids")).alias("share"))


def corrected_report_audit(collisions: DataFrame) -> DataFrame:
    """Crash ids exported more than once with different values, naming the changed columns.

    Only ids that occur on more than one row are examined, so the per-column comparison
    touches a small fraction of the table.
    """
    cols = [c for c in collisions.columns if c != "collision_id"]
    repeated = (collisions.groupBy("collision_id").agg(F.count("*").alias("report_rows"))
                .where(F.col("report_rows") > 1))
    rows = collisions.join(repeated, "collision_id", "left_semi")
    aggs = [F.size(F.collect_set(F.struct(*cols))).alias("version_count"),
            F.count("*").alias("report_rows")]
    for c in cols:
        aggs.append((F.size(F.collect_set(c)) + F.max(F.col(c).isNull().cast("int"))).alias(f"_n_{c}"))
    per_id = rows.groupBy("collision_id").agg(*aggs).where(F.col("version_count") >= 2)
    changed = F.array_sort(F.filter(
        F.array(*[F.when(F.col(f"_n_{c}") > 1, F.lit(c)) for c in cols]), lambda x: x.isNotNull()))
    return per_id.select("collision_id", F.col("version_count").cast("long"),
                         F.col("report_rows").cast("long"), changed.alias("changed_columns"))


def match_distance_histogram(geocoded: DataFrame, pairs: DataFrame, width: float = 0.0001,
                             buckets: int = 10) -> DataFrame:
    """Distribution of nearest-segment match distances in fixed-width buckets (all shown)."""
    nearest = pairs.groupBy("collision_id").agg(F.min("distance").alias("d")).join(
        geocoded.select("collision_id"), "collision_id", "left_semi")
    counts = nearest.groupBy(
        F.least(F.floor(F.col("d") / F.lit(width)), F.lit(buckets - 1)).cast("int").alias("bucket")).agg(
        F.count("*").alias("crash_count"))
    spark = geocoded.sparkSession
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    full = all_buckets.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", (F.col("bucket") * F.lit(width)).alias("lower_bound"),
        F.coalesce("crash_count", F.lit(0)).cast("long").alias("crash_count"))
    upto = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    return full.withColumn("cumulative_share", ratio(F.sum("crash_count").over(upto),
                                                     F.sum("crash_count").over(everything)))


def unmatched_crashes(collisions: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Crash ids that never reach the fact, with the reason each was lost."""
    per_id = collisions.groupBy("collision_id").agg(
        F.max((F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("int")).alias("_has"))
    lost = per_id.join(geocoded.select("collision_id"), "collision_id", "left_anti")
    return lost.select("collision_id", F.when(F.col("_has") == 1, F.lit("no_segment_in_radius"))
                       .otherwise(F.lit("missing_coordinate")).alias("reason"))


def segment_endpoints(dim_segments: DataFrame) -> DataFrame:
    """Start and end point of every driveable one-part segment."""
    ends = dim_segments.select("segment_id", F.explode(F.array(
        F.struct(F.lit("start").alias("endpoint"), start_point(F.col("geom")).alias("p")),
        F.struct(F.lit("end").alias("endpoint"), end_point(F.col("geom")).alias("p")))).alias("e"))
    return ends.where(F.col("e.p").isNotNull()).select(
        "segment_id", F.col("e.endpoint").alias("endpoint"),
        F.col("e.p.x").alias("lon"), F.col("e.p.y").alias("lat"))


def street_only_corridors(corridors: DataFrame) -> DataFrame:
    """The corridor ranking restricted to city streets; ranks are per segment and kept."""
    return corridors.where(F.col("roadway_type") == F.lit("street"))


def corridor_crashes_per_mile(corridors: DataFrame, dim_segments: DataFrame) -> DataFrame:
    """Casualty crashes and severity per mile of segment for each ranked segment."""
    ranked = corridors.select("segment_id", "crash_count", "total_severity_score").distinct()
    lengths = dim_segments.select("segment_id", line_length_miles(F.col("geom")).alias("length_miles"))
    out = ranked.join(lengths, "segment_id")
    def per_mile(c: str) -> Column:
        return F.when(F.col("length_miles") > 0, F.col(c) / F.col("length_miles"))
    return out.select("segment_id", "length_miles", "crash_count", "total_severity_score",
                      per_mile("crash_count").alias("crashes_per_mile"),
                      per_mile("total_severity_score").alias("severity_per_mile"))


def combined_attribute_rate_ratios(fct_crashes: DataFrame, fct_factors: DataFrame,
                                   dim_segments: DataFrame) -> DataFrame:
    """Rate ratios at the combined grain of speed limit, bike lane, road class and factor.

    Null is a value of its own here and matches null.
    """
    keys = ["speed_limit", "bike_lane", "road_class"]
    attrs = dim_segments.select("segment_id", "speed_limit", "bike_lane",
                                F.col("roadway_type").alias("road_class"))
    j = (fct_crashes.select("collision_id", "segment_id").join(fct_factors, "collision_id")
         .join(attrs, "segment_id"))
    crash_counts = j.groupBy(*keys, "contributing_factor").agg(
        F.count_distinct("collision_id").alias("crash_count"))
    seg_counts = attrs.groupBy(*keys).agg(F.count("*").alias("segment_count"))
    baseline = ratio(j.agg(F.count_distinct("collision_id")).scalar(),
                     dim_segments.agg(F.count_distinct("segment_id")).scalar())
    cond = [crash_counts[k].eqNullSafe(seg_counts[k]) for k in keys]
    out = crash_counts.join(F.broadcast(seg_counts), cond).withColumn("_baseline", baseline)
    rate = ratio(F.col("crash_count"), F.col("segment_count"))
    return out.select(*[crash_counts[k] for k in keys], "contributing_factor",
                      F.col("crash_count").cast("long"), F.col("segment_count").cast("long"),
                      rate.alias("crash_rate"), ratio(rate, F.col("_baseline")).alias("rate_ratio"))



def approx_distinct_crashes_by_segment(fct_crashes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct crashes per segment from HyperLogLog sketches.

    A sketch takes kilobytes, most segments have few crashes: so the ids are brought together
    by segment first, and each segment has one sketch in one task.
    """
    ids = fct_crashes.select("segment_id", "collision_id").repartition("segment_id")
    return ids.groupBy("segment_id").agg(
        F.approx_count_distinct("collision_id", rsd).cast("double").alias("approx_crash_count"))


def approx_severity_quantiles(corridors: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-segment severity among ranked corridors."""
    scores = corridors.select("segment_id", "total_severity_score").distinct()
    q = scores.agg(F.percentile_approx("total_severity_score", list(quantiles), accuracy).alias("v"))
    return q.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(x) for x in quantiles]).alias("quantile"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.quantile").cast("double").alias("quantile"), F.col("z.value").cast("long").alias("value"))


def approx_top_factors_by_borough(collisions: DataFrame, fct_factors: DataFrame, share: float = 0.05,
                                  rsd: float = 0.01) -> DataFrame:
    """Factors cited in at least ``share`` of a reported borough's crashes, from sketches.

    Distinct counts come from HyperLogLog sketches merged across tasks, so a borough that
    holds most of the reports needs no exact distinct shuffle.
    """
    reported = collisions.select("borough", "collision_id")
    totals = reported.groupBy("borough").agg(F.approx_count_distinct("collision_id", rsd).alias("_n"))
    pairs = reported.distinct().join(fct_factors, "collision_id")
    per_factor = pairs.groupBy("borough", "contributing_factor").agg(
        F.approx_count_distinct("collision_id", rsd).alias("approx_crash_count"))
    out = per_factor.join(F.broadcast(totals), totals["borough"].eqNullSafe(per_factor["borough"]))
    return out.where(F.col("approx_crash_count") >= F.lit(share) * F.col("_n")).select(
        per_factor["borough"], "contributing_factor",
        F.col("approx_crash_count").cast("double").alias("approx_crash_count"))
