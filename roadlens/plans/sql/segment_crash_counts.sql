-- Crash and casualty totals for every driveable segment.
, per_segment AS (
    SELECT segment_id, count(*) AS crash_count,
           count(*) FILTER (WHERE coalesce(persons_injured, 0) + coalesce(persons_killed, 0) > 0)
               AS injury_crash_count,
           sum(persons_injured) AS inj, sum(persons_killed) AS kil
    FROM crash_severity GROUP BY segment_id
)
SELECT d.segment_id, d.roadway_type, CAST(coalesce(p.crash_count, 0) AS BIGINT) AS crash_count,
       CAST(coalesce(p.injury_crash_count, 0) AS BIGINT) AS injury_crash_count,
       CAST(coalesce(p.inj, 0) AS BIGINT) AS persons_injured,
       CAST(coalesce(p.kil, 0) AS BIGINT) AS persons_killed
FROM dim_street_segments d LEFT JOIN per_segment p ON d.segment_id = p.segment_id
