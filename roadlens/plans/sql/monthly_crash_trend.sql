-- Monthly matched crashes and casualties per segment borough.
, per_crash AS (
    SELECT CAST(date_trunc('month', f.crash_date) AS DATE) AS month, d.borough, f.collision_id,
           max(f.persons_injured) AS inj, max(f.persons_killed) AS kil
    FROM fct_crashes_enriched f JOIN dim_street_segments d ON f.segment_id = d.segment_id
    GROUP BY ALL
)
SELECT month, borough, count(*) AS crash_count, CAST(sum(inj) AS BIGINT) AS persons_injured,
       CAST(sum(kil) AS BIGINT) AS persons_killed
FROM per_crash GROUP BY month, borough
