-- Every repeated value of a column declared unique.
, keyed AS (
    SELECT 'stage_collisions' AS model, 'collision_id' AS column_name, CAST(collision_id AS VARCHAR) AS value
    FROM stage_collisions
    UNION ALL SELECT 'stage_street_segments', 'segment_id', CAST(segment_id AS VARCHAR) FROM stage_street_segments
    UNION ALL SELECT 'geocode_collisions', 'collision_id', CAST(collision_id AS VARCHAR) FROM geocode_collisions
    UNION ALL SELECT 'dim_street_segments', 'segment_id', CAST(segment_id AS VARCHAR) FROM dim_street_segments
    UNION ALL SELECT 'dim_intersections', 'intersection_id', intersection_id FROM dim_intersections
    UNION ALL SELECT 'fct_crashes_enriched', 'collision_id', CAST(collision_id AS VARCHAR) FROM fct_crashes_enriched
)
SELECT model, column_name, value, count(*) AS occurrences
FROM keyed WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
