-- The ten most harmful segments of each borough, ties at the cut kept.
, per_segment AS (
    SELECT segment_id, count(*) AS crash_count, sum(coalesce(severity, 0)) AS severity_score
    FROM crash_severity GROUP BY segment_id
), ranked AS (
    SELECT d.borough, p.segment_id, d.full_street_name, p.severity_score, p.crash_count,
           rank() OVER (PARTITION BY d.borough ORDER BY p.severity_score DESC) AS severity_rank
    FROM per_segment p JOIN dim_street_segments d ON p.segment_id = d.segment_id
    WHERE d.borough IS NOT NULL
)
SELECT borough, segment_id, full_street_name, CAST(severity_score AS BIGINT) AS severity_score,
       CAST(crash_count AS BIGINT) AS crash_count, CAST(severity_rank AS BIGINT) AS severity_rank
FROM ranked WHERE severity_rank <= 10 AND severity_score > 0
