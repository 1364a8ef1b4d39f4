"""The declared data checks of the eleven built tables, and reports built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.codes import BIKE_LANES, BOROUGHS, DRIVEABLE_TYPES, ROADWAY_TYPES
from roadlens.operators.quality import Check, duplicate_values, failure_counts, orphan_keys, unaccepted_values

# Attribute names the factor rate report may hold.
REPORT_ATTRIBUTES = ("bike_lane", "speed_limit", "road_class")


def _nn(model: str, *cols: str) -> list[Check]:
    return [Check(model, c, "not_null") for c in cols]


# The 61 declared checks, table by table.
DECLARED_CHECKS: list[Check] = [
    *_nn("stage_collisions", "collision_id", "crash_date", "crash_time", "lat", "lon",
         "persons_injured", "persons_killed"),
    Check("stage_collisions", "collision_id", "unique"),
    *_nn("stage_street_segments", "segment_id"),
    Check("stage_street_segments", "segment_id", "unique"),
    Check("stage_street_segments", "roadway_type", "accepted_values", tuple(ROADWAY_TYPES)),
    Check("stage_street_segments", "borough", "accepted_values", tuple(BOROUGHS)),
    Check("stage_street_segments", "bike_lane", "accepted_values", tuple(BIKE_LANES)),
    *_nn("geocode_collisions", "collision_id", "crash_point", "segment_id"),
    Check("geocode_collisions", "collision_id", "unique"),
    Check("geocode_collisions", "collision_id", "relationships", parent="stage_collisions"),
    Check("geocode_collisions", "segment_id", "relationships", parent="stage_street_segments"),
    *_nn("crash_factors_unpivoted", "collision_id", "contributing_factor"),
    Check("crash_factors_unpivoted", "collision_id", "relationships", parent="stage_collisions"),
    *_nn("dim_street_segments", "segment_id", "roadway_type", "full_street_name"),
    Check("dim_street_segments", "segment_id", "unique"),
    Check("dim_street_segments", "roadway_type", "accepted_values", tuple(DRIVEABLE_TYPES)),
    *_nn("dim_intersections", "intersection_id", "lon", "lat", "street_names"),
    Check("dim_intersections", "intersection_id", "unique"),
    *_nn("fct_crashes_enriched", "collision_id", "crash_date", "crash_time", "crash_point",
         "segment_id", "persons_injured", "persons_killed"),
    Check("fct_crashes_enriched", "collision_id", "unique"),
    Check("fct_crashes_enriched", "segment_id", "relationships", parent="dim_street_segments"),
    *_nn("fct_crash_factors", "collision_id", "contributing_factor"),
    Check("fct_crash_factors", "collision_id", "relationships", parent="stage_collisions"),
    *_nn("dangerous_corridors", "segment_id", "full_street_name", "crash_count", "total_severity_score",
         "factor_rank", "contributing_factor", "factor_crash_count"),
    Check("dangerous_corridors", "segment_id", "relationships", parent="dim_street_segments"),
    *_nn("factor_contributions", "attribute_name", "attribute_value", "contributing_factor",
         "crash_count", "segment_count", "crash_rate", "baseline_rate", "rate_ratio"),
    Check("factor_contributions", "attribute_name", "accepted_values", REPORT_ATTRIBUTES),
]


def data_quality_report(tables: dict[str, DataFrame], checks: list[Check] = DECLARED_CHECKS) -> DataFrame:
    """Failure count of every declared check, over tables that are already built."""
    out = None
    for model in dict.fromkeys(c.model for c in checks):
        part = failure_counts(tables[model], model, [c for c in checks if c.model == model], tables)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_key_report(tables: dict[str, DataFrame], checks: list[Check] = DECLARED_CHECKS) -> DataFrame:
    """Every repeated value of a column declared unique, with its occurrences."""
    parts = [duplicate_values(tables[c.model], c.column).select(
        F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
        F.col(c.column).cast("string").alias("value"), F.col("occurrences").cast("long"))
        for c in checks if c.kind == "unique"]
    return _union(parts)


def unaccepted_values_report(tables: dict[str, DataFrame], checks: list[Check] = DECLARED_CHECKS) -> DataFrame:
    """Every value outside a column's accepted list, with its row count."""
    parts = [unaccepted_values(tables[c.model], c.column, c.values).select(
        F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
        F.col(c.column).cast("string").alias("value"), F.col("row_count").cast("long"))
        for c in checks if c.kind == "accepted_values"]
    return _union(parts)


def orphan_keys_report(tables: dict[str, DataFrame], checks: list[Check] = DECLARED_CHECKS) -> DataFrame:
    """Child keys without a parent row, for every declared relationship."""
    parts = [orphan_keys(tables[c.model], c.column, tables[c.parent]).select(
        F.lit(c.model).alias("child_model"), F.lit(c.column).alias("column_name"),
        F.lit(c.parent).alias("parent_model"), F.col(c.column).cast("long").alias("key_value"),
        F.col("child_rows").cast("long"))
        for c in checks if c.kind == "relationships"]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
