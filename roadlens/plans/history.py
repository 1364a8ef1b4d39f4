"""Past attributes of street segments, kept as new centerline releases arrive.

The history holds one row per segment and period with unchanged attributes: from the release
that first had them until the one that changed them or dropped the segment. Crashes can
then be counted under the speed limit and lanes that were in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.plans.store import StaleTable, TableStore

ATTRIBUTES = ["speed_limit", "number_of_travel_lanes", "one_way", "bike_lane"]


def _in_force(release: DataFrame, released: dt.date) -> DataFrame:
    return release.select("segment_id", F.lit(released).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), *ATTRIBUTES)


def start_history(store: TableStore, name: str, release: DataFrame, released: dt.date) -> DataFrame:
    """Store a new history that begins with one release of the centerline; ``segment_id`` must be unique in it."""
    return store.save(name, _in_force(release, released))


def apply_release(store: TableStore, name: str, release: DataFrame, released: dt.date) -> DataFrame:
    """Bring a stored history up to date with the next release, and return it.

    Periods of changed and missing segments end; changed, new and returning ones begin.
    Nulls are equal to each other. A release that changes nothing, such as one applied
    before, leaves the stored table alone; one that does must be newer than all others, or
    ``ValueError`` is raised.
    """
    while True:
        version = store.version(name)
        stored = store.load(name, version)
        columns = stored.columns
        now = stored.where(F.col("valid_to").isNull()).select("segment_id", F.struct(*columns).alias("old"))
        both = now.join(_in_force(release, released).select("segment_id", F.struct(*columns).alias("new")), "segment_id", "full")
        same = F.col("old").isNotNull() & F.col("new").isNotNull()
        for attribute in ATTRIBUTES:
            same &= F.col(f"old.{attribute}").eqNullSafe(F.col(f"new.{attribute}"))
        both = both.withColumn("same", same)
        if both.where(~F.col("same")).isEmpty():
            return stored
        newest = stored.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        if newest is not None and released <= newest:
            raise ValueError(f"a release of {released} can't follow one of {newest}")
        ended = F.when(F.col("same"), F.col("old")).when(F.col("old").isNotNull(), F.col("old").withField("valid_to", F.lit(released)))
        begun = F.when(~F.col("same"), F.col("new"))
        periods = both.select(F.explode(F.array_compact(F.array(ended, begun))).alias("period")).select("period.*")
        try:
            return store.save(name, stored.where(F.col("valid_to").isNotNull()).unionByName(periods), based_on=version)
        except StaleTable:  # another job changed the history meanwhile
            continue


def crashes_by_period(history: DataFrame, fct_crashes: DataFrame) -> DataFrame:
    """The history with the crashes that each segment had in each period, periods without any included."""
    crashes = fct_crashes.select("collision_id", "segment_id", "crash_date").join(
        history.select("segment_id", "valid_from", "valid_to"), "segment_id").where(
        (F.col("crash_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("crash_date") < F.col("valid_to"))))
    counts = (crashes.select("collision_id", "segment_id", "valid_from").distinct()
              .groupBy("segment_id", "valid_from").agg(F.count("*").alias("crash_count")))
    return history.join(counts, ["segment_id", "valid_from"], "left").select(
        "segment_id", "valid_from", "valid_to", *ATTRIBUTES, F.coalesce("crash_count", F.lit(0)).alias("crash_count"))
