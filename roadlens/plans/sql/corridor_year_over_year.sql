-- Per segment and year: crashes, severity and the change from the year before.
, id_years AS (SELECT DISTINCT collision_id, segment_id, year(crash_date) AS year FROM fct_crashes_enriched)
, per_year AS (
    SELECT y.segment_id, y.year, count(*) AS crash_count, sum(coalesce(c.severity, 0)) AS severity_score
    FROM id_years y JOIN crash_severity c ON y.collision_id = c.collision_id GROUP BY ALL
), grid AS (
    SELECT s.segment_id, y.year
    FROM (SELECT DISTINCT segment_id FROM fct_crashes_enriched) s
    CROSS JOIN (VALUES (2021), (2022), (2023), (2024), (2025)) AS y(year)
), filled AS (
    SELECT g.segment_id, g.year, coalesce(p.crash_count, 0) AS crash_count,
           coalesce(p.severity_score, 0) AS severity_score
    FROM grid g LEFT JOIN per_year p ON g.segment_id = p.segment_id AND g.year = p.year
)
SELECT segment_id, CAST(year AS INTEGER) AS year, CAST(crash_count AS BIGINT) AS crash_count,
       CAST(severity_score AS BIGINT) AS severity_score,
       CAST(severity_score - lag(severity_score) OVER (PARTITION BY segment_id ORDER BY year) AS BIGINT)
           AS severity_change
FROM filled
