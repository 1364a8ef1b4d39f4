-- Row counts of the eleven built tables.
SELECT 'stage_collisions' AS table_name, count(*) AS row_count FROM stage_collisions
UNION ALL SELECT 'stage_street_segments', count(*) FROM stage_street_segments
UNION ALL SELECT 'stage_pavement_ratings', count(*) FROM stage_pavement_ratings
UNION ALL SELECT 'geocode_collisions', count(*) FROM geocode_collisions
UNION ALL SELECT 'crash_factors_unpivoted', count(*) FROM crash_factors_unpivoted
UNION ALL SELECT 'dim_street_segments', count(*) FROM dim_street_segments
UNION ALL SELECT 'dim_intersections', count(*) FROM dim_intersections
UNION ALL SELECT 'fct_crashes_enriched', count(*) FROM fct_crashes_enriched
UNION ALL SELECT 'fct_crash_factors', count(*) FROM fct_crash_factors
UNION ALL SELECT 'dangerous_corridors', count(*) FROM dangerous_corridors
UNION ALL SELECT 'factor_contributions', count(*) FROM factor_contributions
