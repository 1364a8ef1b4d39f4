"""The hand-worked city: every built table has the row count and values worked out on paper."""

import tempfile

import pytest

from roadlens import jobs

from handworked import write_city


@pytest.fixture(scope="module")
def city():
    return write_city(tempfile.mkdtemp(prefix="roadlens-city-"))


@pytest.mark.parametrize("name,rows", [
    ("stage_collisions", 9), ("stage_street_segments", 5), ("geocode_collisions", 7),
    ("crash_factors_unpivoted", 11), ("dim_street_segments", 4), ("dim_intersections", 2),
    ("fct_crashes_enriched", 7), ("fct_crash_factors", 10), ("dangerous_corridors", 6),
    ("factor_contributions", 16),
])
def test_row_counts(spark, city, name, rows):
    assert getattr(jobs, name)(spark, city).count() == rows


def test_matches(spark, city):
    got = {r["collision_id"]: r["segment_id"] for r in jobs.geocode_collisions(spark, city).collect()}
    # Crash 109 lies on the shared endpoint of segments 2 and 5; the lower id wins the tie.
    assert got == {101: 1, 102: 1, 103: 1, 104: 3, 105: 2, 109: 2, 110: 5}


def test_corridors(spark, city):
    rows = [(r["segment_id"], r["crash_count"], r["total_severity_score"], r["factor_rank"],
             r["contributing_factor"], r["factor_crash_count"])
            for r in jobs.dangerous_corridors(spark, city).collect()]
    assert rows == [
        (1, 1, 14, 1, "Speed", 2), (1, 1, 14, 2, "Alcohol", 1), (1, 1, 14, 2, "Glare", 1),
        (1, 1, 14, 2, "Phone", 1), (3, 1, 1, 1, "Speed", 1), (5, 1, 1, 1, "Phone", 1),
    ]


def test_factor_contributions(spark, city):
    rows = {(r["attribute_name"], r["attribute_value"], r["contributing_factor"]):
            (r["crash_count"], r["segment_count"], r["crash_rate"], r["baseline_rate"], r["rate_ratio"])
            for r in jobs.factor_contributions(spark, city).collect()}
    assert rows[("bike_lane", "protected", "Speed")] == (2, 1, 2.0, 1.25, 1.6)
    assert rows[("road_class", "street", "Alcohol")] == (1, 2, 0.5, 1.25, 0.4)
    assert rows[("speed_limit", "50", "Speed")] == (1, 1, 1.0, 1.25, 0.8)
    assert not any(k[0] == "speed_limit" and k[1] is None for k in rows)


def test_intersections(spark, city):
    rows = {r["intersection_id"]: (r["lon"], r["lat"], list(r["street_names"]))
            for r in jobs.dim_intersections(spark, city).collect()}
    assert rows == {
        "1c3806012a51a8618941c262896b3307": (-73.99, 40.7, ["A ST", "B HWY"]),
        "8fedcdbe6f56905ea131142fb0ecde3b": (-73.98, 40.7, ["A ST", "D ALY"]),
    }


def test_declared_checks(spark, city):
    failing = {(r["model"], r["column_name"], r["check"]): r["failures"]
               for r in jobs.data_quality_report(spark, city).collect() if r["failures"] > 0}
    assert len(jobs.data_quality_report(spark, city).collect()) == 61
    assert failing == {("stage_collisions", "persons_injured", "not_null"): 1,
                       ("fct_crashes_enriched", "persons_injured", "not_null"): 1}


def test_pavement_links(spark, city):
    exact = {(r["oft_code"], r["segment_id"]) for r in jobs.link_pavement_to_segments(spark, city).collect()}
    assert exact == {("000000000000000001", 1)}
    by_name = {(r["oft_code"], r["segment_id"]) for r in jobs.name_based_pavement_link(spark, city).collect()}
    assert by_name == {("000000000000000002", 2)}
