"""The city's tables as one object: lazy staging, stored marts, the spatial match done once.

``CityTables(spark, data_dir)`` reads the four source tables from ``data_dir``. Each built
table is computed at most once per object. Tables that several consumers read (the
segment dimension, the geocoded crashes and both facts) are written to the table store
when first asked for, which both shares them and cuts their lineage. They carry a
fingerprint of the code and of the source files they read; a later job whose fingerprint matches reads
the stored table instead of building it again, so the spatial match runs once per input
version. Everything else stays a lazy DataFrame until a job stores it under its own name.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators.spatial import DEFAULT_RADIUS, CellIndex
from roadlens.plans import marts, reports, staging
from roadlens.plans.store import TableStore, input_fingerprint
from roadlens.sources import tables


# Segment indexes already built in this process, by session, store and input fingerprint.
_SEGMENT_INDEXES: dict[tuple, CellIndex] = {}


class CityTables:
    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore | None = None,
                 radius: float = DEFAULT_RADIUS):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store or TableStore.for_inputs(spark, data_dir)
        self.radius = radius
        self._fingerprints: dict[str, str] = {}

    # Sources -----------------------------------------------------------------------
    @cached_property
    def raw_collisions(self) -> DataFrame:
        return tables.read_collisions(self.spark, self.data_dir)

    @cached_property
    def raw_street_segments(self) -> DataFrame:
        return tables.read_street_segments(self.spark, self.data_dir)

    @cached_property
    def raw_pavement_ratings(self) -> DataFrame:
        return tables.read_pavement_ratings(self.spark, self.data_dir)

    @cached_property
    def raw_traffic_counts(self) -> DataFrame:
        return tables.read_traffic_counts(self.spark, self.data_dir)

    # Staging (lazy) ------------------------------------------------------------------
    @cached_property
    def stage_collisions(self) -> DataFrame:
        return staging.stage_collisions(self.raw_collisions)

    @cached_property
    def stage_street_segments(self) -> DataFrame:
        return staging.stage_street_segments(self.raw_street_segments)

    @cached_property
    def stage_pavement_ratings(self) -> DataFrame:
        return staging.stage_pavement_ratings(self.raw_pavement_ratings)

    @cached_property
    def crash_factors_unpivoted(self) -> DataFrame:
        return marts.crash_factors_unpivoted(self.stage_collisions)

    # Shared, stored tables --------------------------------------------------------------
    def fingerprint(self, *sources: str) -> str:
        """What a shared table is built from: the files of its source tables and this code."""
        for name in sources:
            if name not in self._fingerprints:
                self._fingerprints[name] = input_fingerprint(self.spark, [tables.table_path(self.data_dir, name)])
        return "-".join([str(self.radius), *(self._fingerprints[name] for name in sources)])

    def shared(self, name: str, build: Callable[[], DataFrame], *sources: str, key: str | None = None) -> DataFrame:
        """A table read by several jobs: reused from the store when it was built from the
        same files of ``sources`` and code, otherwise built (by calling ``build``) and stored,
        in buckets of ``key`` if that is given."""
        fingerprint = self.fingerprint(*sources)
        stored = self.store.reusable(name, fingerprint)
        return stored if stored is not None else self.store.save(name, build(), fingerprint, key=key)

    @cached_property
    def dim_street_segments(self) -> DataFrame:
        return self.shared("dim_street_segments",
                           lambda: marts.dim_street_segments(self.stage_street_segments), tables.STREET_SEGMENTS)

    @cached_property
    def segment_index(self) -> CellIndex:
        """The grid index of the driveable segments, built once per session and input version
        (it is held in memory, so jobs on the same inputs share one copy)."""
        key = (self.spark.sparkContext.applicationId, self.store.root, self.fingerprint(tables.STREET_SEGMENTS))
        if key not in _SEGMENT_INDEXES:
            _SEGMENT_INDEXES[key] = marts.segment_cell_index(self.dim_street_segments, self.radius)
        return _SEGMENT_INDEXES[key]

    @cached_property
    def geocode_collisions(self) -> DataFrame:
        return self.shared("geocode_collisions",
                           lambda: marts.geocode_collisions(self.stage_collisions, self.segment_index),
                           tables.COLLISIONS, tables.STREET_SEGMENTS, key="collision_id")

    @cached_property
    def fct_crashes_enriched(self) -> DataFrame:
        return self.shared("fct_crashes_enriched",
                           lambda: marts.fct_crashes_enriched(self.stage_collisions, self.geocode_collisions),
                           tables.COLLISIONS, tables.STREET_SEGMENTS, key="collision_id")

    @cached_property
    def fct_crash_factors(self) -> DataFrame:
        return self.shared("fct_crash_factors",
                           lambda: marts.fct_crash_factors(self.crash_factors_unpivoted), tables.COLLISIONS, key="collision_id")

    @cached_property
    def dim_intersections(self) -> DataFrame:
        return marts.dim_intersections(self.dim_street_segments)

    @cached_property
    def crash_segment_pairs(self) -> DataFrame:
        return marts.crash_segment_pairs(self.stage_collisions, self.segment_index)

    # Built tables --------------------------------------------------------------------------
    def built(self, *names: str) -> dict[str, DataFrame]:
        """Stored copies of the named tables; those whose source files are unchanged are not built again."""
        crashes, streets, pavement = (tables.COLLISIONS,), (tables.STREET_SEGMENTS,), (tables.PAVEMENT_RATINGS,)
        stored_when_read = {"geocode_collisions", "dim_street_segments", "fct_crashes_enriched", "fct_crash_factors"}
        lazy = {
            "stage_collisions": (lambda: self.stage_collisions, crashes),
            "stage_street_segments": (lambda: self.stage_street_segments, streets),
            "stage_pavement_ratings": (lambda: self.stage_pavement_ratings, pavement),
            "crash_factors_unpivoted": (lambda: self.crash_factors_unpivoted, crashes),
            "dim_intersections": (lambda: self.dim_intersections, streets),
            "dangerous_corridors": (lambda: reports.dangerous_corridors(
                self.fct_crashes_enriched, self.fct_crash_factors, self.dim_street_segments), crashes + streets),
            "factor_contributions": (lambda: reports.factor_contributions(
                self.fct_crashes_enriched, self.fct_crash_factors, self.dim_street_segments), crashes + streets),
        }
        return {name: getattr(self, name) if name in stored_when_read else self.shared(name, lazy[name][0], *lazy[name][1])
                for name in names}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Store a table under its name and return the stored copy."""
        return self.store.save(name, df)
