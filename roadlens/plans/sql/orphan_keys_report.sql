-- Child keys with no parent row, for each declared relationship.
, children AS (
    SELECT 'geocode_collisions' AS child_model, 'collision_id' AS column_name, 'stage_collisions' AS parent_model,
           collision_id AS key_value FROM geocode_collisions
    UNION ALL SELECT 'geocode_collisions', 'segment_id', 'stage_street_segments', segment_id FROM geocode_collisions
    UNION ALL SELECT 'crash_factors_unpivoted', 'collision_id', 'stage_collisions', collision_id
    FROM crash_factors_unpivoted
    UNION ALL SELECT 'fct_crashes_enriched', 'segment_id', 'dim_street_segments', segment_id FROM fct_crashes_enriched
    UNION ALL SELECT 'fct_crash_factors', 'collision_id', 'stage_collisions', collision_id FROM fct_crash_factors
), parents AS (
    SELECT 'stage_collisions' AS parent_model, collision_id AS key_value FROM stage_collisions
    UNION ALL SELECT 'stage_street_segments', segment_id FROM stage_street_segments
    UNION ALL SELECT 'dim_street_segments', segment_id FROM dim_street_segments
)
SELECT c.child_model, c.column_name, c.parent_model, c.key_value, count(*) AS child_rows
FROM children c
WHERE c.key_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent_model = c.parent_model AND p.key_value = c.key_value)
GROUP BY ALL
