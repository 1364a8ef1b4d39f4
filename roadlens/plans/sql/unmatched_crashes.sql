-- Crash ids that never reach the fact, with the reason.
, per_id AS (
    SELECT collision_id,
           max(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1 ELSE 0 END) AS has_point
    FROM collisions GROUP BY collision_id
)
SELECT collision_id,
       CASE WHEN has_point = 1 THEN 'no_segment_in_radius' ELSE 'missing_coordinate' END AS reason
FROM per_id WHERE collision_id NOT IN (SELECT collision_id FROM geocode_collisions)
