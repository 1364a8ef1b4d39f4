-- Crashes by attribute value against the mean of segments that are alike otherwise.
, counted AS (
    SELECT d.segment_id, d.roadway_type AS road_class, CAST(d.speed_limit AS VARCHAR) AS speed_limit,
           CAST(d.number_of_travel_lanes AS VARCHAR) AS lanes, CAST(d.one_way AS VARCHAR) AS one_way, d.bike_lane,
           count(DISTINCT f.collision_id) AS crashes
    FROM dim_street_segments d LEFT JOIN fct_crashes_enriched f ON f.segment_id = d.segment_id
    GROUP BY ALL
), each AS (
    SELECT 'road_class' AS attribute_name, road_class AS attribute_value, crashes,
           avg(crashes) OVER (PARTITION BY speed_limit, lanes, one_way, bike_lane) AS expected FROM counted
    UNION ALL SELECT 'speed_limit', speed_limit, crashes,
           avg(crashes) OVER (PARTITION BY road_class, lanes, one_way, bike_lane) FROM counted
    UNION ALL SELECT 'lanes', lanes, crashes,
           avg(crashes) OVER (PARTITION BY road_class, speed_limit, one_way, bike_lane) FROM counted
    UNION ALL SELECT 'one_way', one_way, crashes,
           avg(crashes) OVER (PARTITION BY road_class, speed_limit, lanes, bike_lane) FROM counted
    UNION ALL SELECT 'bike_lane', bike_lane, crashes,
           avg(crashes) OVER (PARTITION BY road_class, speed_limit, lanes, one_way) FROM counted
)
SELECT attribute_name, attribute_value, count(*) AS segment_count, CAST(sum(crashes) AS BIGINT) AS crash_count,
       sum(expected) AS expected_crashes,
       avg(crashes) / nullif((SELECT avg(crashes) FROM counted), 0) AS crude_ratio,
       sum(crashes) / nullif(sum(expected), 0) AS adjusted_ratio
FROM each GROUP BY attribute_name, attribute_value
