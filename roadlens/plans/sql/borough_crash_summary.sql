-- Crash, injury and death totals per borough of the matched segment.
SELECT d.borough, count(*) AS crash_count,
       CAST(sum(c.persons_injured) AS BIGINT) AS persons_injured,
       CAST(sum(c.persons_killed) AS BIGINT) AS persons_killed,
       count(*) FILTER (WHERE coalesce(c.persons_injured, 0) + coalesce(c.persons_killed, 0) > 0)
           AS injury_crash_count
FROM crash_severity c JOIN dim_street_segments d ON c.segment_id = d.segment_id
GROUP BY d.borough
