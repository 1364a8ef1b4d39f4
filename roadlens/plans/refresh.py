"""Keeping the crash fact and the corridor ranking up to date with newer exports.

A newer export repeats most reports unchanged. A digest of each crash id's staged rows
tells which ids are new, changed or withdrawn; only those are matched to segments again,
and only the segments they leave or join are ranked again. Fact, ranking and digests are
published together, so a run that stops half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.spatial import CellIndex
from roadlens.plans import marts, reports
from roadlens.plans.store import Build, StaleTable, TableStore

#: The tables kept up to date, and the name under which they are published together.
FACT, RANKING, DIGESTS = "fct_crashes_enriched", "dangerous_corridors", "report_digests"
PUBLISHED = "corridor_ranking"


def report_digests(staged_collisions: DataFrame) -> DataFrame:
    """``collision_id, n, high, low``: equal for two exports if the id has the same bag of staged rows in both.

    Nulls are hashed as such, so a value that moves to a neighbouring empty column counts as a change.
    """
    row = F.xxhash64(*[c for name in staged_collisions.columns for c in (F.col(name), F.col(name).isNull())])
    return (staged_collisions.select("collision_id", row.alias("row")).groupBy("collision_id")
            .agg(F.count("*").alias("n"), F.sum(F.shiftright("row", 32)).alias("high"),
                 F.sum(F.col("row").bitwiseAND(0xFFFFFFFF)).alias("low")))


def changed_reports(before: DataFrame, now: DataFrame) -> DataFrame:
    """``collision_id, withdrawn`` for every id whose digest is new, different or gone."""
    old = before.select(F.col("collision_id").alias("old_id"), F.struct("n", "high", "low").alias("old"))
    new = now.select("collision_id", F.struct("n", "high", "low").alias("new"))
    return (new.join(old, F.col("collision_id") == F.col("old_id"), "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(F.coalesce("collision_id", "old_id").alias("collision_id"), F.col("new").isNull().alias("withdrawn")))


def _fact(staged: DataFrame, index: CellIndex) -> DataFrame:
    return marts.fct_crashes_enriched(staged, marts.geocode_collisions(staged, index))


def _ranking(fact: DataFrame, staged: DataFrame, dim_segments: DataFrame) -> DataFrame:
    factors = marts.fct_crash_factors(marts.crash_factors_unpivoted(staged))
    return reports.dangerous_corridors(fact, factors, dim_segments)


def store_ranking(store: TableStore, staged: DataFrame, index: CellIndex, dim_segments: DataFrame) -> Build:
    """Build fact and ranking from a whole export, as the state that later exports are compared with."""
    store.save(DIGESTS, report_digests(staged))
    fact = store.save(FACT, _fact(staged, index))
    store.save(RANKING, _ranking(fact, staged, dim_segments))
    return store.publish(PUBLISHED, [FACT, RANKING, DIGESTS])


def refresh_ranking(store: TableStore, staged: DataFrame, index: CellIndex, dim_segments: DataFrame) -> DataFrame:
    """Bring the stored fact and ranking to what a whole build over ``staged`` gives; return the segments that moved.

    The centerline must be the one that the stored state was matched with. What changed is
    stored as ``changed_reports``. If another run publishes meanwhile, this one starts again
    from what that left. The same export applied again changes nothing and returns no rows.
    """
    while True:
        before = store.newest_build(PUBLISHED)
        changed = store.save("changed_reports", changed_reports(before.table(DIGESTS), store.save(DIGESTS, report_digests(staged))))
        old_fact = before.table(FACT)
        matched = _fact(staged.join(changed, "collision_id", "left_semi"), index)
        fact = store.save(FACT, old_fact.join(changed, "collision_id", "left_anti").unionByName(matched))
        touched = (old_fact.select("collision_id", "segment_id").union(fact.select("collision_id", "segment_id"))
                   .join(changed, "collision_id", "left_semi").select("segment_id").distinct())
        on_touched = fact.join(touched, "segment_id", "left_semi")
        again = _ranking(on_touched, staged.join(on_touched, "collision_id", "left_semi"), dim_segments)
        ranking = store.save(RANKING, before.table(RANKING).join(touched, "segment_id", "left_anti").unionByName(again))
        try:
            store.publish(PUBLISHED, [FACT, RANKING, DIGESTS], based_on=before)
        except StaleTable:
            continue
        return moved_segments(before.table(RANKING), ranking)


def _places(ranking: DataFrame, which: str) -> DataFrame:
    """``segment_id, <which>_score, <which>_rank``: one more than the number of segments with a larger score.

    The ordered pass runs over distinct scores, not over segments.
    """
    scores = ranking.select("segment_id", F.col("total_severity_score").alias("score")).distinct()
    larger = Window.orderBy(F.desc("of")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = scores.groupBy(F.col("score").alias("of")).agg(F.count("*").alias("n")).select(
        "of", (F.coalesce(F.sum("n").over(larger), F.lit(0)) + 1).alias("rank"))
    return scores.join(ranks, F.col("score") == F.col("of")).select(
        "segment_id", F.col("score").alias(f"{which}_score"), F.col("rank").alias(f"{which}_rank"))


def moved_segments(old: DataFrame, new: DataFrame) -> DataFrame:
    """``segment_id, old_score, new_score, old_rank, new_rank`` where the score differs; null where a segment isn't ranked."""
    return (_places(old, "old").join(_places(new, "new"), "segment_id", "full")
            .where(~F.col("old_score").eqNullSafe(F.col("new_score")))
            .select("segment_id", "old_score", "new_score", "old_rank", "new_rank"))
