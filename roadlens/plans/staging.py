"""Staging: select the project's columns by name, cast, decode codes. No business rules.

Staging keeps bad rows (repeated reports, (0, 0) positions, null counts) so that the data
checks can report them; only rows that cannot be used at all are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.codes import (
    BIKE_LANES, BOROUGHS, ROADWAY_TYPES, band_rating, decode, decode_one_way, null_if_unrated,
)
from roadlens.functions.geometry import parse_wkt_lines

# Crash dates are exported as month/day/year; single-digit months and days also parse.
CRASH_DATE_FORMAT = "M/d/yyyy"

STAGED_COLLISION_COLUMNS = [
    "collision_id", "crash_date", "crash_time", "lat", "lon", "borough",
    "factor_1", "factor_2", "factor_3", "factor_4", "factor_5",
    "persons_injured", "persons_killed",
]
FACTOR_COLUMNS = [f"factor_{i}" for i in range(1, 6)]


def stage_collisions(raw: DataFrame) -> DataFrame:
    """One row per crash report that has both coordinates; every other row is kept as is."""
    c = F.col
    return (raw.where(c("latitude").isNotNull() & c("longitude").isNotNull())
            .select(
                c("collision_id").cast("long").alias("collision_id"),
                F.try_to_date(c("crash_date"), CRASH_DATE_FORMAT).alias("crash_date"),
                c("crash_time").cast("string").alias("crash_time"),
                c("latitude").cast("double").alias("lat"),
                c("longitude").cast("double").alias("lon"),
                c("borough").cast("string").alias("borough"),
                *[c(f"contributing_factor_vehicle_{i}").cast("string").alias(f"factor_{i}")
                  for i in range(1, 6)],
                c("number_of_persons_injured").cast("int").alias("persons_injured"),
                c("number_of_persons_killed").cast("int").alias("persons_killed"),
            ))


def stage_street_segments(raw: DataFrame) -> DataFrame:
    """Decode the centerline and keep one row per segment id.

    Rows without an id are dropped. A duplicated id keeps its lowest-numbered record, so
    the choice is repeatable; this happens before any road-type filter. The choice is a
    grouped minimum, pre-aggregated on every task, so a much-repeated id stays cheap.
    """
    c = F.col
    others = [x for x in raw.columns if x not in ("physicalid", "record_no")]
    first = (raw.where(c("physicalid").isNotNull())
             .groupBy("physicalid")
             .agg(F.min(F.struct(F.coalesce(c("record_no"), F.lit(2**62)).alias("_rec"), *others)).alias("_r")))
    deduped = first.select("physicalid", *[c(f"_r.{x}").alias(x) for x in others])
    return deduped.select(
        c("physicalid").cast("long").alias("segment_id"),
        c("geom"),
        decode(c("rw_type"), ROADWAY_TYPES).alias("roadway_type"),
        c("number_tra").cast("int").alias("number_of_travel_lanes"),
        c("posted_spe").cast("int").alias("speed_limit"),
        decode_one_way(c("trafdir")).alias("one_way"),
        c("full_stree").cast("string").alias("full_street_name"),
        decode(c("boroughcod"), BOROUGHS).alias("borough"),
        decode(c("bike_lane"), BIKE_LANES).alias("bike_lane"),
    )


def stage_pavement_ratings(raw: DataFrame) -> DataFrame:
    """Parse the WKT geometry, null zero ratings and band ratings into tiers; keep every row."""
    c = F.col
    return raw.select(
        parse_wkt_lines(c("the_geom")).alias("geom"),
        c("oft_code").cast("string").alias("oft_code"),
        null_if_unrated(c("system_rating").cast("double")).alias("system_rating"),
        band_rating(c("system_rating").cast("double")).alias("rating_tier"),
        c("non_rating_reason").cast("string").alias("non_rating_reason"),
        c("borough_name").cast("string").alias("borough"),
        c("on_street_name").cast("string").alias("on_street_name"),
        c("road_type").cast("string").alias("road_type"),
        c("inspection_time").cast("timestamp_ntz").alias("inspection_time"),
    )
