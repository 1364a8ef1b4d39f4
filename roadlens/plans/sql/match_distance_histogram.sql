-- Nearest-match distances in ten buckets of 0.0001 degrees, every bucket shown.
, nearest AS (SELECT collision_id, min(distance) AS d FROM crash_segment_pairs_within_radius GROUP BY collision_id)
, counted AS (
    SELECT CAST(least(floor(d / CAST(0.0001 AS DOUBLE)), 9) AS INTEGER) AS bucket, count(*) AS n
    FROM nearest GROUP BY 1
), buckets AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(10))
SELECT b.bucket, b.bucket * CAST(0.0001 AS DOUBLE) AS lower_bound, coalesce(c.n, 0) AS crash_count,
       sum(coalesce(c.n, 0)) OVER (ORDER BY b.bucket) / sum(coalesce(c.n, 0)) OVER () AS cumulative_share
FROM buckets b LEFT JOIN counted c ON b.bucket = c.bucket
