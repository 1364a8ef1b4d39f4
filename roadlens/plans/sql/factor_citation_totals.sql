-- Crashes citing each factor, over all staged crashes and over matched ones.
, matched AS (SELECT DISTINCT collision_id FROM fct_crashes_enriched)
SELECT f.contributing_factor, count(DISTINCT f.collision_id) AS crash_count,
       count(DISTINCT m.collision_id) AS matched_crash_count,
       count(DISTINCT f.collision_id) / (SELECT count(DISTINCT collision_id) FROM fct_crash_factors) AS share
FROM fct_crash_factors f LEFT JOIN matched m ON f.collision_id = m.collision_id
GROUP BY f.contributing_factor
