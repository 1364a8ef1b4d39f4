-- Casualty crashes and severity per mile of great-circle length for each ranked segment.
, ranked AS (SELECT DISTINCT segment_id, crash_count, total_severity_score FROM dangerous_corridors)
, edges AS (
    SELECT segment_id, x0, y0, x1, y1 FROM seg_edges
), lengths AS (
    SELECT d.segment_id,
           coalesce(sum(2.0 * 3958.8 * asin(sqrt(least(1.0,
               pow(sin(radians(e.y1 - e.y0) / 2), 2)
               + cos(radians(e.y0)) * cos(radians(e.y1)) * pow(sin(radians(e.x1 - e.x0) / 2), 2))))), 0.0)
               AS length_miles
    FROM dim_street_segments d LEFT JOIN edges e ON d.segment_id = e.segment_id
    GROUP BY d.segment_id
)
SELECT r.segment_id, l.length_miles, r.crash_count, r.total_severity_score,
       CASE WHEN l.length_miles > 0 THEN r.crash_count / l.length_miles END AS crashes_per_mile,
       CASE WHEN l.length_miles > 0 THEN r.total_severity_score / l.length_miles END AS severity_per_mile
FROM ranked r JOIN lengths l ON r.segment_id = l.segment_id
