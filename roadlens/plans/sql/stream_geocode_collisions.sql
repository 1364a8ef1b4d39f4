-- Every report row with both coordinates, matched on its own point to its nearest segment.
, report_rows AS (SELECT row_number() OVER () AS rid, * FROM stage_collisions)
, row_near AS (
    SELECT r.rid, e.segment_id, r.lon, r.lat, e.x0, e.y0, e.x1, e.y1, e.x1 - e.x0 AS dx, e.y1 - e.y0 AS dy
    FROM report_rows r JOIN seg_edges e
      ON r.lon BETWEEN least(e.x0, e.x1) - 0.0011 AND greatest(e.x0, e.x1) + 0.0011
     AND r.lat BETWEEN least(e.y0, e.y1) - 0.0011 AND greatest(e.y0, e.y1) + 0.0011
), row_t AS (
    SELECT *, dx * dx + dy * dy AS len2,
           CASE WHEN dx * dx + dy * dy = 0 THEN NULL
                ELSE ((lon - x0) * dx + (lat - y0) * dy) / (dx * dx + dy * dy) END AS t
    FROM row_near
), row_dist AS (
    SELECT rid, segment_id,
           CASE WHEN len2 = 0 OR t <= 0 THEN sqrt((lon - x0) * (lon - x0) + (lat - y0) * (lat - y0))
                WHEN t >= 1 THEN sqrt((lon - x1) * (lon - x1) + (lat - y1) * (lat - y1))
                ELSE sqrt((lon - (x0 + t * dx)) * (lon - (x0 + t * dx))
                          + (lat - (y0 + t * dy)) * (lat - (y0 + t * dy)))
           END AS distance
    FROM row_t
), row_best AS (
    SELECT rid, segment_id FROM (
        SELECT rid, segment_id,
               row_number() OVER (PARTITION BY rid ORDER BY distance, segment_id) AS rn
        FROM row_dist WHERE distance <= CAST(0.001 AS DOUBLE))
    WHERE rn = 1
)
SELECT r.collision_id, r.crash_date, r.crash_time, {'x': r.lon, 'y': r.lat} AS crash_point, b.segment_id,
       r.persons_injured, r.persons_killed
FROM report_rows r JOIN row_best b ON r.rid = b.rid
