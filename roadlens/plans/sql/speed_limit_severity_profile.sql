-- Segments, crashes, crashes per segment and mean severity per posted speed limit.
, seg AS (SELECT speed_limit, count(*) AS segment_count FROM dim_street_segments GROUP BY speed_limit)
, crashes AS (
    SELECT d.speed_limit, count(*) AS crash_count, avg(c.severity) AS mean_severity
    FROM crash_severity c JOIN dim_street_segments d ON c.segment_id = d.segment_id GROUP BY d.speed_limit
)
SELECT s.speed_limit, s.segment_count, coalesce(c.crash_count, 0) AS crash_count,
       coalesce(c.crash_count, 0) / s.segment_count AS crashes_per_segment, c.mean_severity
FROM seg s LEFT JOIN crashes c ON s.speed_limit IS NOT DISTINCT FROM c.speed_limit
