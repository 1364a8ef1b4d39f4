"""Street rankings and street-name positions against plain Python on small tables."""

import pytest

from roadlens import jobs


def test_high_injury_network_shares(spark, small_dir):
    rows = [r.asDict() for r in jobs.high_injury_network(spark, small_dir).collect()]
    harm, miles = sum(r["severity_score"] for r in rows), sum(r["length_miles"] for r in rows)
    assert rows and harm > 0
    for r in rows:
        least = r["severity_per_mile"] * (1 - 1e-9)
        upto = [o for o in rows if o["severity_per_mile"] >= least]
        assert r["severity_per_mile"] == pytest.approx(r["severity_score"] / r["length_miles"])
        assert r["harm_share"] == pytest.approx(sum(o["severity_score"] for o in upto) / harm)
        assert r["length_share"] == pytest.approx(sum(o["length_miles"] for o in upto) / miles)
    assert max(r["harm_share"] for r in rows) == max(r["length_share"] for r in rows) == 1.0


def test_excess_crashes(spark, small_dir):
    rows = jobs.screen_segments_for_excess_crashes(spark, small_dir).collect()
    assert len(rows) == jobs.dim_street_segments(spark, small_dir).count()
    peers = {}
    for r in rows:
        peers.setdefault(r["roadway_type"], []).append(r["crash_count"])
    excess = {}
    for r in rows:
        counts = peers[r["roadway_type"]]
        mean = sum(counts) / len(counts)
        spread = sum((c - mean) ** 2 for c in counts) / len(counts)
        excess[r["segment_id"]] = (1 - mean / spread) * (r["crash_count"] - mean) if spread > mean else 0.0
        assert r["excess_crashes"] == pytest.approx(excess[r["segment_id"]], abs=1e-9)
        assert r["expected_crashes"] == pytest.approx(mean + excess[r["segment_id"]])
    for r in rows:
        assert r["excess_rank"] == 1 + sum(e > excess[r["segment_id"]] + 1e-8 for e in excess.values())


def test_exposure_ranking_orders_counted_corridors(spark, small_dir):
    rows = jobs.corridor_exposure_ranking(spark, small_dir).collect()
    rates = {r["segment_id"]: r["crashes_per_million_vehicles"] for r in jobs.exposure_crash_rates(spark, small_dir).collect()}
    corridors = jobs.dangerous_corridors(spark, small_dir).collect()
    assert {(r["segment_id"], r["contributing_factor"], r["factor_rank"]) for r in rows} == {
        (r["segment_id"], r["contributing_factor"], r["factor_rank"]) for r in corridors if r["segment_id"] in rates}
    shown = {r["segment_id"] for r in rows}
    for r in rows:
        own = rates[r["segment_id"]]
        want = None if own is None else 1 + sum(1 for s in shown if rates[s] is not None and rates[s] > own * (1 + 1e-9))
        assert r["exposure_rank"] == want
    order = [(r["exposure_rank"] is None, r["exposure_rank"] or 0, r["segment_id"], r["factor_rank"]) for r in rows]
    assert order == sorted(order)
