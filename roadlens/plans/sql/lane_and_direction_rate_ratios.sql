-- Crash rate per segment by travel lanes and one-way direction, against the overall rate.
, j AS (
    SELECT f.collision_id, cf.contributing_factor,
           CAST(d.number_of_travel_lanes AS VARCHAR) AS lanes_text,
           CASE WHEN d.one_way THEN 'true' WHEN NOT d.one_way THEN 'false' END AS one_way_text
    FROM fct_crashes_enriched f
    JOIN fct_crash_factors cf ON f.collision_id = cf.collision_id
    JOIN dim_street_segments d ON f.segment_id = d.segment_id
), j_long AS (
    SELECT collision_id, contributing_factor, 'lanes' AS attribute_name, lanes_text AS attribute_value FROM j
    UNION ALL SELECT collision_id, contributing_factor, 'one_way', one_way_text FROM j
), seg_long AS (
    SELECT 'lanes' AS attribute_name, CAST(number_of_travel_lanes AS VARCHAR) AS attribute_value
    FROM dim_street_segments
    UNION ALL SELECT 'one_way', CASE WHEN one_way THEN 'true' WHEN NOT one_way THEN 'false' END
    FROM dim_street_segments
), crash_counts AS (
    SELECT attribute_name, attribute_value, contributing_factor, count(DISTINCT collision_id) AS crash_count
    FROM j_long WHERE attribute_value IS NOT NULL GROUP BY ALL
), segment_counts AS (
    SELECT attribute_name, attribute_value, count(*) AS segment_count
    FROM seg_long WHERE attribute_value IS NOT NULL GROUP BY ALL
), base AS (
    SELECT CAST((SELECT count(DISTINCT collision_id) FROM j) AS DOUBLE)
           / (SELECT count(DISTINCT segment_id) FROM dim_street_segments) AS baseline
), rates AS (
    SELECT c.*, s.segment_count, CAST(c.crash_count AS DOUBLE) / s.segment_count AS rate, b.baseline
    FROM crash_counts c JOIN segment_counts s USING (attribute_name, attribute_value), base b
)
SELECT attribute_name, attribute_value, contributing_factor,
       CAST(crash_count AS BIGINT) AS crash_count, CAST(segment_count AS BIGINT) AS segment_count,
       sign(rate * 10000.0) * floor(abs(rate * 10000.0) + 0.5) / 10000.0 AS crash_rate,
       sign(baseline * 10000.0) * floor(abs(baseline * 10000.0) + 0.5) / 10000.0 AS baseline_rate,
       sign(rate / baseline * 100.0) * floor(abs(rate / baseline * 100.0) + 0.5) / 100.0 AS rate_ratio
FROM rates
