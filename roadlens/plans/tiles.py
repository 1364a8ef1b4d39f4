"""Crash totals by map tile, so that a web map draws any view without reading single crashes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.plans.analytics import crash_outcomes

FIRST_ZOOM = 10
LAST_ZOOM = 18


def crash_map_tiles(geocoded: DataFrame, fct_crashes: DataFrame, first: int = FIRST_ZOOM, last: int = LAST_ZOOM) -> DataFrame:
    """Crashes and severity of each Web Mercator tile that has any, for every zoom level from ``first`` to ``last``.

    Crashes are counted on the finest tiles; a tile of another level has the numbers of one
    of those without their last bits, so its totals are sums of theirs.
    """
    side = float(1 << last)
    lon, lat = F.radians("crash_point.x"), F.radians("crash_point.y")
    finest = (geocoded.select("collision_id",
                              F.floor(side * (lon + math.pi) / (2 * math.pi)).cast("int").alias("x"),
                              F.floor(side * (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2).cast("int").alias("y"))
              .join(crash_outcomes(fct_crashes).select("collision_id", "severity"), "collision_id")
              .groupBy("x", "y").agg(F.count("*").alias("crashes"), F.coalesce(F.sum("severity"), F.lit(0)).alias("severity")))
    levels = F.explode(F.array(*[
        F.struct(F.lit(zoom).alias("zoom"), F.shiftright("x", last - zoom).alias("tile_x"), F.shiftright("y", last - zoom).alias("tile_y"))
        for zoom in range(first, last + 1)]))
    return (finest.select("crashes", "severity", levels.alias("tile")).groupBy("tile.zoom", "tile.tile_x", "tile.tile_y")
            .agg(F.sum("crashes").alias("crash_count"), F.sum("severity").cast("long").alias("severity_score")))
