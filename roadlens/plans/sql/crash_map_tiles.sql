-- Crashes and severity by Web Mercator tile, each zoom level computed from the points.
, located AS (
    SELECT radians(g.crash_point.x) AS lon, radians(g.crash_point.y) AS lat, coalesce(s.severity, 0) AS severity
    FROM geocode_collisions g JOIN crash_severity s USING (collision_id)
)
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor(2 ** z * (lon + pi()) / (2 * pi())) AS INTEGER) AS tile_x,
       CAST(floor(2 ** z * (1 - ln(tan(lat) + 1 / cos(lat)) / pi()) / 2) AS INTEGER) AS tile_y,
       count(*) AS crash_count, CAST(sum(severity) AS BIGINT) AS severity_score
FROM located, range(10, 19) AS levels(z) GROUP BY ALL
