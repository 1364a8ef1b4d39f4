-- Failure count of each of the 61 declared checks over the built tables.
SELECT 'stage_collisions' AS model, 'collision_id' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE collision_id IS NULL) AS BIGINT) AS failures FROM stage_collisions
UNION ALL
SELECT 'stage_collisions' AS model, 'crash_date' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE crash_date IS NULL) AS BIGINT) AS failures FROM stage_collisions
UNION ALL
SELECT 'stage_collisions' AS model, 'crash_time' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE crash_time IS NULL) AS BIGINT) AS failures FROM stage_collisions
UNION ALL
SELECT 'stage_collisions' AS model, 'lat' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE lat IS NULL) AS BIGINT) AS failures FROM stage_collisions
UNION ALL
SELECT 'stage_collisions' AS model, 'lon' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE lon IS NULL) AS BIGINT) AS failures FROM stage_collisions
UNION ALL
SELECT 'stage_collisions' AS model, 'persons_injured' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE persons_injured IS NULL) AS BIGINT) AS failures FROM stage_collisions
UNION ALL
SELECT 'stage_collisions' AS model, 'persons_killed' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE persons_killed IS NULL) AS BIGINT) AS failures FROM stage_collisions
UNION ALL
SELECT 'stage_collisions' AS model, 'collision_id' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT collision_id FROM stage_collisions WHERE collision_id IS NOT NULL GROUP BY collision_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_street_segments' AS model, 'segment_id' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE segment_id IS NULL) AS BIGINT) AS failures FROM stage_street_segments
UNION ALL
SELECT 'stage_street_segments' AS model, 'segment_id' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT segment_id FROM stage_street_segments WHERE segment_id IS NOT NULL GROUP BY segment_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_street_segments' AS model, 'roadway_type' AS column_name, 'accepted_values' AS "check", CAST(count(DISTINCT roadway_type) FILTER (WHERE roadway_type NOT IN ('street', 'highway', 'bridge', 'tunnel', 'boardwalk', 'path_trail', 'step_street', 'driveway', 'ramp', 'alley', 'unknown', 'non_physical', 'u_turn', 'ferry_route')) AS BIGINT) AS failures FROM stage_street_segments
UNION ALL
SELECT 'stage_street_segments' AS model, 'borough' AS column_name, 'accepted_values' AS "check", CAST(count(DISTINCT borough) FILTER (WHERE borough NOT IN ('manhattan', 'bronx', 'brooklyn', 'queens', 'staten_island')) AS BIGINT) AS failures FROM stage_street_segments
UNION ALL
SELECT 'stage_street_segments' AS model, 'bike_lane' AS column_name, 'accepted_values' AS "check", CAST(count(DISTINCT bike_lane) FILTER (WHERE bike_lane NOT IN ('protected', 'painted', 'sharrow', 'link', 'protected_and_painted', 'painted_and_sharrow', 'stairs', 'protected_and_sharrow', 'painted_and_protected', 'sharrow_and_protected', 'sharrow_and_painted')) AS BIGINT) AS failures FROM stage_street_segments
UNION ALL
SELECT 'geocode_collisions' AS model, 'collision_id' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE collision_id IS NULL) AS BIGINT) AS failures FROM geocode_collisions
UNION ALL
SELECT 'geocode_collisions' AS model, 'crash_point' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE crash_point IS NULL) AS BIGINT) AS failures FROM geocode_collisions
UNION ALL
SELECT 'geocode_collisions' AS model, 'segment_id' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE segment_id IS NULL) AS BIGINT) AS failures FROM geocode_collisions
UNION ALL
SELECT 'geocode_collisions' AS model, 'collision_id' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT collision_id FROM geocode_collisions WHERE collision_id IS NOT NULL GROUP BY collision_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'geocode_collisions' AS model, 'collision_id' AS column_name, 'relationships' AS "check", CAST(count(*) FILTER (WHERE collision_id IS NOT NULL AND collision_id NOT IN (SELECT collision_id FROM stage_collisions WHERE collision_id IS NOT NULL)) AS BIGINT) AS failures FROM geocode_collisions
UNION ALL
SELECT 'geocode_collisions' AS model, 'segment_id' AS column_name, 'relationships' AS "check", CAST(count(*) FILTER (WHERE segment_id IS NOT NULL AND segment_id NOT IN (SELECT segment_id FROM stage_street_segments WHERE segment_id IS NOT NULL)) AS BIGINT) AS failures FROM geocode_collisions
UNION ALL
SELECT 'crash_factors_unpivoted' AS model, 'collision_id' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE collision_id IS NULL) AS BIGINT) AS failures FROM crash_factors_unpivoted
UNION ALL
SELECT 'crash_factors_unpivoted' AS model, 'contributing_factor' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE contributing_factor IS NULL) AS BIGINT) AS failures FROM crash_factors_unpivoted
UNION ALL
SELECT 'crash_factors_unpivoted' AS model, 'collision_id' AS column_name, 'relationships' AS "check", CAST(count(*) FILTER (WHERE collision_id IS NOT NULL AND collision_id NOT IN (SELECT collision_id FROM stage_collisions WHERE collision_id IS NOT NULL)) AS BIGINT) AS failures FROM crash_factors_unpivoted
UNION ALL
SELECT 'dim_street_segments' AS model, 'segment_id' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE segment_id IS NULL) AS BIGINT) AS failures FROM dim_street_segments
UNION ALL
SELECT 'dim_street_segments' AS model, 'roadway_type' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE roadway_type IS NULL) AS BIGINT) AS failures FROM dim_street_segments
UNION ALL
SELECT 'dim_street_segments' AS model, 'full_street_name' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE full_street_name IS NULL) AS BIGINT) AS failures FROM dim_street_segments
UNION ALL
SELECT 'dim_street_segments' AS model, 'segment_id' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT segment_id FROM dim_street_segments WHERE segment_id IS NOT NULL GROUP BY segment_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_street_segments' AS model, 'roadway_type' AS column_name, 'accepted_values' AS "check", CAST(count(DISTINCT roadway_type) FILTER (WHERE roadway_type NOT IN ('street', 'highway', 'ramp', 'alley', 'driveway')) AS BIGINT) AS failures FROM dim_street_segments
UNION ALL
SELECT 'dim_intersections' AS model, 'intersection_id' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE intersection_id IS NULL) AS BIGINT) AS failures FROM dim_intersections
UNION ALL
SELECT 'dim_intersections' AS model, 'lon' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE lon IS NULL) AS BIGINT) AS failures FROM dim_intersections
UNION ALL
SELECT 'dim_intersections' AS model, 'lat' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE lat IS NULL) AS BIGINT) AS failures FROM dim_intersections
UNION ALL
SELECT 'dim_intersections' AS model, 'street_names' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE street_names IS NULL) AS BIGINT) AS failures FROM dim_intersections
UNION ALL
SELECT 'dim_intersections' AS model, 'intersection_id' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT intersection_id FROM dim_intersections WHERE intersection_id IS NOT NULL GROUP BY intersection_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_crashes_enriched' AS model, 'collision_id' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE collision_id IS NULL) AS BIGINT) AS failures FROM fct_crashes_enriched
UNION ALL
SELECT 'fct_crashes_enriched' AS model, 'crash_date' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE crash_date IS NULL) AS BIGINT) AS failures FROM fct_crashes_enriched
UNION ALL
SELECT 'fct_crashes_enriched' AS model, 'crash_time' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE crash_time IS NULL) AS BIGINT) AS failures FROM fct_crashes_enriched
UNION ALL
SELECT 'fct_crashes_enriched' AS model, 'crash_point' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE crash_point IS NULL) AS BIGINT) AS failures FROM fct_crashes_enriched
UNION ALL
SELECT 'fct_crashes_enriched' AS model, 'segment_id' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE segment_id IS NULL) AS BIGINT) AS failures FROM fct_crashes_enriched
UNION ALL
SELECT 'fct_crashes_enriched' AS model, 'persons_injured' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE persons_injured IS NULL) AS BIGINT) AS failures FROM fct_crashes_enriched
UNION ALL
SELECT 'fct_crashes_enriched' AS model, 'persons_killed' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE persons_killed IS NULL) AS BIGINT) AS failures FROM fct_crashes_enriched
UNION ALL
SELECT 'fct_crashes_enriched' AS model, 'collision_id' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT collision_id FROM fct_crashes_enriched WHERE collision_id IS NOT NULL GROUP BY collision_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_crashes_enriched' AS model, 'segment_id' AS column_name, 'relationships' AS "check", CAST(count(*) FILTER (WHERE segment_id IS NOT NULL AND segment_id NOT IN (SELECT segment_id FROM dim_street_segments WHERE segment_id IS NOT NULL)) AS BIGINT) AS failures FROM fct_crashes_enriched
UNION ALL
SELECT 'fct_crash_factors' AS model, 'collision_id' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE collision_id IS NULL) AS BIGINT) AS failures FROM fct_crash_factors
UNION ALL
SELECT 'fct_crash_factors' AS model, 'contributing_factor' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE contributing_factor IS NULL) AS BIGINT) AS failures FROM fct_crash_factors
UNION ALL
SELECT 'fct_crash_factors' AS model, 'collision_id' AS column_name, 'relationships' AS "check", CAST(count(*) FILTER (WHERE collision_id IS NOT NULL AND collision_id NOT IN (SELECT collision_id FROM stage_collisions WHERE collision_id IS NOT NULL)) AS BIGINT) AS failures FROM fct_crash_factors
UNION ALL
SELECT 'dangerous_corridors' AS model, 'segment_id' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE segment_id IS NULL) AS BIGINT) AS failures FROM dangerous_corridors
UNION ALL
SELECT 'dangerous_corridors' AS model, 'full_street_name' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE full_street_name IS NULL) AS BIGINT) AS failures FROM dangerous_corridors
UNION ALL
SELECT 'dangerous_corridors' AS model, 'crash_count' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE crash_count IS NULL) AS BIGINT) AS failures FROM dangerous_corridors
UNION ALL
SELECT 'dangerous_corridors' AS model, 'total_severity_score' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE total_severity_score IS NULL) AS BIGINT) AS failures FROM dangerous_corridors
UNION ALL
SELECT 'dangerous_corridors' AS model, 'factor_rank' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE factor_rank IS NULL) AS BIGINT) AS failures FROM dangerous_corridors
UNION ALL
SELECT 'dangerous_corridors' AS model, 'contributing_factor' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE contributing_factor IS NULL) AS BIGINT) AS failures FROM dangerous_corridors
UNION ALL
SELECT 'dangerous_corridors' AS model, 'factor_crash_count' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE factor_crash_count IS NULL) AS BIGINT) AS failures FROM dangerous_corridors
UNION ALL
SELECT 'dangerous_corridors' AS model, 'segment_id' AS column_name, 'relationships' AS "check", CAST(count(*) FILTER (WHERE segment_id IS NOT NULL AND segment_id NOT IN (SELECT segment_id FROM dim_street_segments WHERE segment_id IS NOT NULL)) AS BIGINT) AS failures FROM dangerous_corridors
UNION ALL
SELECT 'factor_contributions' AS model, 'attribute_name' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE attribute_name IS NULL) AS BIGINT) AS failures FROM factor_contributions
UNION ALL
SELECT 'factor_contributions' AS model, 'attribute_value' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE attribute_value IS NULL) AS BIGINT) AS failures FROM factor_contributions
UNION ALL
SELECT 'factor_contributions' AS model, 'contributing_factor' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE contributing_factor IS NULL) AS BIGINT) AS failures FROM factor_contributions
UNION ALL
SELECT 'factor_contributions' AS model, 'crash_count' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE crash_count IS NULL) AS BIGINT) AS failures FROM factor_contributions
UNION ALL
SELECT 'factor_contributions' AS model, 'segment_count' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE segment_count IS NULL) AS BIGINT) AS failures FROM factor_contributions
UNION ALL
SELECT 'factor_contributions' AS model, 'crash_rate' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE crash_rate IS NULL) AS BIGINT) AS failures FROM factor_contributions
UNION ALL
SELECT 'factor_contributions' AS model, 'baseline_rate' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE baseline_rate IS NULL) AS BIGINT) AS failures FROM factor_contributions
UNION ALL
SELECT 'factor_contributions' AS model, 'rate_ratio' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE rate_ratio IS NULL) AS BIGINT) AS failures FROM factor_contributions
UNION ALL
SELECT 'factor_contributions' AS model, 'attribute_name' AS column_name, 'accepted_values' AS "check", CAST(count(DISTINCT attribute_name) FILTER (WHERE attribute_name NOT IN ('bike_lane', 'speed_limit', 'road_class')) AS BIGINT) AS failures FROM factor_contributions
