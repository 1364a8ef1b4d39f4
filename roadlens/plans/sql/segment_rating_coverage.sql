-- Share of driveable segments with a timed linked rating, per borough and road class.
, rated AS (SELECT DISTINCT segment_id FROM link_pavement_to_segments WHERE inspection_time IS NOT NULL)
SELECT d.borough, d.roadway_type, count(*) AS segment_count, count(r.segment_id) AS rated_segment_count,
       count(r.segment_id) / count(*) AS coverage
FROM dim_street_segments d LEFT JOIN rated r ON d.segment_id = r.segment_id
GROUP BY d.borough, d.roadway_type
