-- Rate ratios at the combined grain of speed limit, bike lane, road class and factor.
, j AS (
    SELECT f.collision_id, cf.contributing_factor, d.speed_limit, d.bike_lane, d.roadway_type AS road_class
    FROM fct_crashes_enriched f
    JOIN fct_crash_factors cf ON f.collision_id = cf.collision_id
    JOIN dim_street_segments d ON f.segment_id = d.segment_id
), crash_counts AS (
    SELECT speed_limit, bike_lane, road_class, contributing_factor, count(DISTINCT collision_id) AS crash_count
    FROM j GROUP BY ALL
), segment_counts AS (
    SELECT speed_limit, bike_lane, roadway_type AS road_class, count(*) AS segment_count
    FROM dim_street_segments GROUP BY ALL
), base AS (
    SELECT CAST((SELECT count(DISTINCT collision_id) FROM j) AS DOUBLE)
           / (SELECT count(DISTINCT segment_id) FROM dim_street_segments) AS baseline
)
SELECT c.speed_limit, c.bike_lane, c.road_class, c.contributing_factor,
       CAST(c.crash_count AS BIGINT) AS crash_count, CAST(s.segment_count AS BIGINT) AS segment_count,
       CAST(c.crash_count AS DOUBLE) / s.segment_count AS crash_rate,
       (CAST(c.crash_count AS DOUBLE) / s.segment_count) / b.baseline AS rate_ratio
FROM crash_counts c JOIN segment_counts s
  ON c.speed_limit IS NOT DISTINCT FROM s.speed_limit AND c.bike_lane IS NOT DISTINCT FROM s.bike_lane
 AND c.road_class IS NOT DISTINCT FROM s.road_class, base b
