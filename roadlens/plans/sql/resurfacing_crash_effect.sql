-- Crashes in the years around resurfacing, against the change on streets of the same class.
, inspections AS (
    SELECT segment_id, inspection_time, arg_min(rating_tier, system_rating) AS tier
    FROM link_pavement_to_segments
    WHERE inspection_time IS NOT NULL AND rating_tier IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT segment_id, tier, inspection_time AS t1, lag(tier) OVER w AS tier0, lag(inspection_time) OVER w AS t0
    FROM inspections WINDOW w AS (PARTITION BY segment_id ORDER BY inspection_time)
), resurfaced AS (
    SELECT d.segment_id, d.roadway_type, CAST(arg_min(t0, t1) AS DATE) AS d0, CAST(min(t1) AS DATE) AS d1
    FROM pairs JOIN dim_street_segments d USING (segment_id)
    WHERE tier0 IN ('poor', 'very_poor') AND tier IN ('good', 'excellent') GROUP BY ALL
), crashes AS (
    SELECT collision_id, min(segment_id) AS segment_id, min(crash_date) AS day FROM fct_crashes_enriched GROUP BY collision_id
), peer_crashes AS (
    SELECT d.roadway_type, c.day FROM crashes c JOIN dim_street_segments d USING (segment_id)
    WHERE c.segment_id NOT IN (SELECT segment_id FROM resurfaced)
), compared AS (
    SELECT roadway_type,
           (SELECT count(*) FROM crashes c WHERE c.segment_id = r.segment_id AND c.day BETWEEN d0 - 365 AND d0 - 1) AS before,
           (SELECT count(*) FROM crashes c WHERE c.segment_id = r.segment_id AND c.day BETWEEN d1 + 1 AND d1 + 365) AS after,
           (SELECT count(*) FROM peer_crashes p WHERE p.roadway_type = r.roadway_type AND p.day BETWEEN d0 - 365 AND d0 - 1) AS peers_before,
           (SELECT count(*) FROM peer_crashes p WHERE p.roadway_type = r.roadway_type AND p.day BETWEEN d1 + 1 AND d1 + 365) AS peers_after
    FROM resurfaced r WHERE d0 - 365 >= DATE '2021-01-01' AND d1 + 365 <= DATE '2025-12-31'
)
SELECT roadway_type, count(*) AS segment_count, CAST(sum(before) AS BIGINT) AS crashes_before,
       CAST(sum(after) AS BIGINT) AS crashes_after, sum(before * peers_after / peers_before) AS expected_after,
       sum(after) / nullif(sum(before * peers_after / peers_before), 0) AS effect
FROM compared WHERE peers_before > 0 GROUP BY roadway_type
