"""Approximate queries stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from roadlens import jobs
from roadlens.plans import analytics
from roadlens.plans.city import CityTables


def test_distinct_crashes_by_segment(spark, medium_dir):
    fct = CityTables(spark, medium_dir).fct_crashes_enriched
    exact = {r[0]: r[1] for r in fct.groupBy("segment_id").agg(F.count_distinct("collision_id")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_distinct_crashes_by_segment(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[s] - exact[s]) / exact[s] for s in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_sketches_stay_in_their_task(spark, small_dir):
    fct = CityTables(spark, small_dir).fct_crashes_enriched
    plan = analytics.approx_distinct_crashes_by_segment(fct)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") > plan.rindex("approx_count_distinct")


def _rank_ok(values, q, v):
    """True when v takes an ascending rank within 0.01 n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_severity_quantiles(spark, medium_dir):
    corridors = jobs.dangerous_corridors(spark, medium_dir)
    scores = [r[1] for r in corridors.select("segment_id", "total_severity_score").distinct().collect()]
    for r in jobs.approx_severity_quantiles(spark, medium_dir).collect():
        assert _rank_ok(scores, r["quantile"], r["value"])


def test_volume_percentiles(spark, medium_dir):
    clean = jobs.dedupe_traffic_counts(spark, medium_dir).where(F.col("volume") >= 0)
    volumes = {}
    for r in clean.select("segment_id", "volume").collect():
        volumes.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_traffic_volume_percentiles(spark, medium_dir).collect():
        vs = volumes[r["segment_id"]]
        assert r["p50"] <= r["p85"] <= r["p95"]
        assert _rank_ok(vs, 0.5, r["p50"]) and _rank_ok(vs, 0.85, r["p85"]) and _rank_ok(vs, 0.95, r["p95"])


def test_top_factors_by_borough(spark, medium_dir):
    t = CityTables(spark, medium_dir)
    reported = t.raw_collisions.select("borough", "collision_id").distinct()
    totals = {r[0]: r[1] for r in reported.groupBy("borough").count().collect()}
    pairs = reported.join(t.fct_crash_factors, "collision_id")
    exact = {(r[0], r[1]): r[2] for r in pairs.groupBy("borough", "contributing_factor")
             .agg(F.count_distinct("collision_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_top_factors_by_borough(spark, medium_dir).collect()}
    for (b, f), c in exact.items():
        n = totals[b]
        if c >= 0.06 * n:
            assert (b, f) in got
        if c < 0.04 * n:
            assert (b, f) not in got
    for (b, f), est in got.items():
        assert abs(est - exact[(b, f)]) <= 0.01 * totals[b]
