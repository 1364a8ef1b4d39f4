-- Each matched crash with its segment's latest rating on or before the crash day.
, crashes AS (SELECT DISTINCT collision_id, crash_date, segment_id FROM fct_crashes_enriched)
, candidates AS (
    SELECT c.collision_id, c.crash_date, c.segment_id, l.inspection_time, l.system_rating, l.rating_tier,
           row_number() OVER (PARTITION BY c.collision_id, c.crash_date, c.segment_id
                              ORDER BY l.inspection_time DESC, l.system_rating ASC NULLS LAST) AS rn
    FROM crashes c JOIN link_pavement_to_segments l ON c.segment_id = l.segment_id
    WHERE l.inspection_time IS NOT NULL AND l.inspection_time < CAST(c.crash_date + 1 AS TIMESTAMP)
)
SELECT collision_id, crash_date, segment_id, inspection_time, system_rating, rating_tier,
       CAST(crash_date - CAST(inspection_time AS DATE) AS INTEGER) AS days_since_inspection
FROM candidates WHERE rn = 1
