"""Each job with a plain-SQL statement returns exactly the statement's rows."""

import pytest

from roadlens import jobs
from roadlens.plans.reference_sql import available, reference_sql

from compare import diff, duckdb_rows, rows_of_spark


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, medium_dir, name):
    got = rows_of_spark(getattr(jobs, name)(spark, medium_dir))
    want = duckdb_rows(medium_dir, reference_sql(name))
    only_spark, only_sql = diff(got, want)
    assert sum(got.values()) == sum(want.values()) and not only_spark, (only_spark, only_sql)


ODD_CHECKED = ["stage_collisions", "stage_street_segments", "geocode_collisions", "fct_crashes_enriched",
               "fct_crash_factors", "dim_intersections", "dangerous_corridors", "factor_contributions",
               "stage_pavement_ratings", "dedupe_traffic_counts", "corridor_year_over_year",
               "segment_crash_counts", "unmatched_crashes", "data_quality_report", "corrected_report_audit",
               "link_pavement_to_segments", "crash_pavement_asof", "crash_segment_pairs_within_radius",
               "factor_cooccurrence", "borough_crash_summary", "monthly_crash_trend", "top_corridors_per_borough",
               "segment_endpoints", "dangerous_intersections", "stream_geocode_collisions",
               "latest_pavement_rating_per_block", "pavement_rating_changes", "segment_traffic_volume",
               "combined_attribute_rate_ratios", "factor_trend_by_year", "adjusted_attribute_rate_ratios",
               "crash_map_tiles", "resurfacing_crash_effect"]


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = rows_of_spark(getattr(jobs, name)(spark, odd_dir))
    want = duckdb_rows(odd_dir, reference_sql(name))
    only_spark, only_sql = diff(got, want)
    assert sum(got.values()) == sum(want.values()) and not only_spark, (only_spark, only_sql)
