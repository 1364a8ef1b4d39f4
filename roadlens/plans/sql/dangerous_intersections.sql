-- Intersections ranked by the severity of crashes within 0.001 degrees of their point.
, per_crash AS (
    SELECT collision_id, any_value(crash_point) AS p, max(5 * persons_killed + persons_injured) AS severity
    FROM fct_crashes_enriched GROUP BY collision_id
), near AS (
    SELECT DISTINCT i.intersection_id, c.collision_id, c.severity
    FROM per_crash c JOIN dim_intersections i
      ON abs(c.p.x - i.lon) <= 0.0011 AND abs(c.p.y - i.lat) <= 0.0011
    WHERE sqrt((c.p.x - i.lon) * (c.p.x - i.lon) + (c.p.y - i.lat) * (c.p.y - i.lat)) <= CAST(0.001 AS DOUBLE)
), totals AS (
    SELECT intersection_id, count(*) AS crash_count, coalesce(sum(severity), 0) AS total_severity_score
    FROM near GROUP BY intersection_id
)
SELECT intersection_id, crash_count, CAST(total_severity_score AS BIGINT) AS total_severity_score,
       CAST(rank() OVER (ORDER BY total_severity_score DESC) AS BIGINT) AS severity_rank
FROM totals
