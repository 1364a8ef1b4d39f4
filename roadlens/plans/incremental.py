"""Incremental maintenance of stored tables: merging a newer export and appending new crashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.spatial import CellIndex
from roadlens.plans import marts
from roadlens.plans.store import StaleTable, TableStore

#: Consecutive ids in a slice. Ids grow as reports arrive, so corrections touch the newest slices.
IDS_PER_SLICE = 1_000_000


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key value: the smallest row, so repeated runs choose the same row."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min(F.struct(*others)).alias("_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in others])


def id_slice(key: str) -> Column:
    """Which slice of a stored table a whole-number key belongs to; neighbouring ids share one."""
    return F.coalesce(F.floor(F.col(key) / IDS_PER_SLICE), F.lit(-1))


def new_or_different(fresh: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Rows of ``fresh`` that ``current`` does not hold.

    All columns but the key are compared inside a function, which makes them no join keys:
    rows grouped by the key stay where they are.
    """
    new = F.struct(*[fresh[c] for c in fresh.columns])
    same = F.exists(F.array(F.struct(*[current[c] for c in fresh.columns])), lambda old: old.eqNullSafe(new))
    return fresh.join(current, (current[key] == fresh[key]) & same, "left_anti")


def upsert_by_key(store: TableStore, name: str, snapshot: DataFrame, key: str) -> DataFrame:
    """Merge a snapshot into a stored table by key: update present keys, insert new ones.

    Keys only in the store stay. Rows that are stored already are left out first, so only
    slices with new or different rows are written again. The merged table is committed in
    one step: a stopped merge leaves the previous version, and merging the same snapshot
    again changes no file.
    """
    fresh = one_row_per_key(snapshot, key)
    if store.exists(name):
        fresh = new_or_different(fresh, store.load(name), key)
    return store.merge_slices(name, fresh, id_slice(key),
                              lambda old, new: old.join(new.select(key), key, "left_anti").unionByName(new))


def append_new_crashes(store: TableStore, fact_name: str, staged_collisions: DataFrame,
                       index: CellIndex) -> DataFrame:
    """Geocode only the crash ids the stored fact does not hold yet, and append their rows.

    Ids already stored keep their rows and gain none from later reports. The new rows are
    committed as one appended part, so a rerun finds nothing new and a stopped run adds
    nothing.
    """
    while True:
        version = store.version(fact_name)
        stored = store.load(fact_name, version)
        new_rows = staged_collisions.join(stored.select("collision_id").distinct(), "collision_id", "left_anti")
        geocoded = marts.geocode_collisions(new_rows, index)
        new_fact = marts.fct_crashes_enriched(new_rows, geocoded)
        try:
            return store.append(fact_name, new_fact.select(*stored.columns), based_on=version)
        except StaleTable:  # another job appended meanwhile: look again which ids are new
            continue
