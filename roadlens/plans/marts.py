"""Intermediate and mart tables: the nearest-segment match, the crash fact, the crash-by-factor
junction, and the segment and intersection dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.codes import DRIVEABLE_TYPES, UNSPECIFIED_FACTOR
from roadlens.functions.geometry import end_point, make_point, point_key, start_point
from roadlens.operators.spatial import (
    DEFAULT_RADIUS, CellIndex, build_cell_index, line_edges, nearest_line, pairs_within_distance,
)
from roadlens.plans.staging import FACTOR_COLUMNS

DIM_SEGMENT_COLUMNS = [
    "segment_id", "roadway_type", "geom", "number_of_travel_lanes", "speed_limit",
    "one_way", "full_street_name", "borough", "bike_lane",
]


def driveable(df: DataFrame, types: list[str] = DRIVEABLE_TYPES) -> DataFrame:
    """Rows whose roadway_type is one of the driveable types; a null type is dropped."""
    return df.where(F.col("roadway_type").isin(*types))


def dim_street_segments(staged_segments: DataFrame) -> DataFrame:
    """Staged segments of the driveable road types, after the one-row-per-id choice."""
    return driveable(staged_segments).select(*DIM_SEGMENT_COLUMNS)


def segment_cell_index(segments: DataFrame, radius: float = DEFAULT_RADIUS) -> CellIndex:
    """Grid index of the edges of the given segments, carrying their road type."""
    edges = line_edges(segments, "segment_id", "geom", keep=("roadway_type",))
    return build_cell_index(edges, radius)


def geocode_collisions(staged_collisions: DataFrame, index: CellIndex) -> DataFrame:
    """Each crash id's nearest driveable segment within the radius, over all its staged rows.

    Distance is planar in degrees to the closest place on any edge. Ids without a segment
    in range are dropped. ``crash_point`` is the position of the row that won the match.
    """
    best = nearest_line(staged_collisions, index, "collision_id", "segment_id", ["roadway_type"])
    return best.select("collision_id", make_point(F.col("lon"), F.col("lat")).alias("crash_point"),
                       "segment_id", "roadway_type")


def crash_segment_pairs(staged_collisions: DataFrame, index: CellIndex) -> DataFrame:
    """Every distinct staged crash position and segment within the radius, with the distance."""
    return pairs_within_distance(staged_collisions, index, ["collision_id"], ["segment_id"]) \
        .select("collision_id", "lon", "lat", "segment_id", "distance")


def crash_factors_unpivoted(staged_collisions: DataFrame) -> DataFrame:
    """One row per staged report and cited factor; nulls and the exact placeholder are dropped.

    Repeats are kept: a factor cited for two vehicles gives two rows.
    """
    long = staged_collisions.select("collision_id", *FACTOR_COLUMNS).unpivot(
        "collision_id", FACTOR_COLUMNS, "vehicle", "contributing_factor")
    return (long.where(F.col("contributing_factor").isNotNull()
                       & (F.col("contributing_factor") != F.lit(UNSPECIFIED_FACTOR)))
            .select("collision_id", "contributing_factor"))


def fct_crash_factors(unpivoted: DataFrame) -> DataFrame:
    """One row per crash and distinct cited factor, matched or not.

    Dealt out by crash id, as the table is stored, so that repeats are dropped without another shuffle.
    """
    return unpivoted.repartition("collision_id").distinct()


def fct_crashes_enriched(staged_collisions: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Staged rows of matched ids, each carrying its id's single match; borough is left out."""
    return staged_collisions.join(geocoded.select("collision_id", "crash_point", "segment_id"),
                                  "collision_id").select(
        "collision_id", "crash_date", "crash_time", "crash_point", "segment_id",
        "persons_injured", "persons_killed")


def dim_intersections(dim_segments: DataFrame) -> DataFrame:
    """Segment endpoints shared by at least two distinct street names, with a hash key.

    Only one-part lines contribute endpoints. ``street_names`` is sorted and ends with one
    null when any endpoint in the group has no name; ``borough`` is the smallest non-null.
    """
    ends = dim_segments.select(
        F.explode(F.array(start_point(F.col("geom")), end_point(F.col("geom")))).alias("p"),
        "full_street_name", "borough",
    ).where(F.col("p").isNotNull())
    groups = (ends.groupBy(F.col("p.x").alias("lon"), F.col("p.y").alias("lat"))
              .agg(F.array_sort(F.collect_set("full_street_name")).alias("_names"),
                   F.max(F.col("full_street_name").isNull().cast("int")).alias("_has_null"),
                   F.min("borough").alias("borough"))
              .where(F.size("_names") >= 2))
    names = F.when(F.col("_has_null") == 1,
                   F.concat(F.col("_names"), F.array(F.lit(None).cast("string")))).otherwise(F.col("_names"))
    return groups.select(point_key(F.col("lon"), F.col("lat")).alias("intersection_id"),
                         "lon", "lat", "borough", names.alias("street_names"))
