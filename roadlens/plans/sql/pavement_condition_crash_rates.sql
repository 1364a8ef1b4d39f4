-- Crashes per segment for each pavement tier, from each driveable segment's latest rating.
, latest AS (
    SELECT segment_id, rating_tier,
           row_number() OVER (PARTITION BY segment_id
                              ORDER BY inspection_time DESC, system_rating ASC NULLS LAST) AS rn
    FROM link_pavement_to_segments WHERE inspection_time IS NOT NULL
), tiers AS (
    SELECT l.segment_id, l.rating_tier FROM latest l JOIN dim_street_segments d ON l.segment_id = d.segment_id
    WHERE l.rn = 1
), seg AS (SELECT rating_tier, count(*) AS segment_count FROM tiers GROUP BY rating_tier)
, crashes AS (
    SELECT t.rating_tier, count(DISTINCT f.collision_id) AS crash_count
    FROM fct_crashes_enriched f JOIN tiers t ON f.segment_id = t.segment_id GROUP BY t.rating_tier
)
SELECT s.rating_tier, s.segment_count, CAST(coalesce(c.crash_count, 0) AS BIGINT) AS crash_count,
       coalesce(c.crash_count, 0) / s.segment_count AS crashes_per_segment
FROM seg s LEFT JOIN crashes c ON s.rating_tier IS NOT DISTINCT FROM c.rating_tier
