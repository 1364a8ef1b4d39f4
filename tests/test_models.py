"""Held-out quality of the two models on the medium tables."""

import math

from pyspark.sql import functions as F

from roadlens import jobs
from roadlens.plans.city import CityTables


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    ranked = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2.0
        rank_sum += avg_rank * sum(1 for k in range(i, j) if ranked[k][1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2.0) / (len(pos) * len(neg))


def test_injury_model_beats_chance(spark, medium_dir):
    scored = jobs.injury_risk_model(spark, medium_dir)
    fct = CityTables(spark, medium_dir).fct_crashes_enriched
    labels = fct.groupBy("collision_id").agg(
        F.max(((F.col("persons_injured") + F.col("persons_killed")) > 0).cast("int")).alias("y"))
    rows = scored.join(labels, "collision_id").where(F.col("y").isNotNull()).collect()
    probs = [r["injury_probability"] for r in rows]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert _auc([(r["injury_probability"], r["y"]) for r in rows]) >= 0.60


def test_frequency_model_beats_constant(spark, medium_dir):
    t = CityTables(spark, medium_dir)
    pred = {r["segment_id"]: r["predicted_crashes"]
            for r in jobs.segment_crash_frequency_model(spark, medium_dir).collect()}
    yearly = (t.fct_crashes_enriched.select("segment_id", "collision_id", F.year("crash_date").alias("year"))
              .distinct().groupBy("segment_id", "year").count().collect())
    counts = {}
    for r in yearly:
        counts[(r["segment_id"], r["year"])] = r["count"]
    segments = [r["segment_id"] for r in t.dim_street_segments.select("segment_id").collect()]
    assert set(pred) == set(segments)
    history = [counts.get((s, y), 0) for s in segments for y in range(2021, 2025)]
    constant = sum(history) / len(history)

    def deviance(mu, y):
        mu = max(mu, 1e-12)
        return 2 * ((y * math.log(y / mu) if y > 0 else 0.0) - (y - mu))
    actual = {s: counts.get((s, 2025), 0) for s in segments}
    model_dev = sum(deviance(pred[s], actual[s]) for s in segments) / len(segments)
    const_dev = sum(deviance(constant, actual[s]) for s in segments) / len(segments)
    assert model_dev < const_dev
