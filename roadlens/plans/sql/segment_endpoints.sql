-- Start and end point of every driveable one-part segment.
SELECT segment_id, 'start' AS endpoint, geom[1][1].x AS lon, geom[1][1].y AS lat
FROM dim_street_segments WHERE len(geom) = 1 AND len(geom[1]) >= 1
UNION ALL
SELECT segment_id, 'end' AS endpoint, geom[1][-1].x AS lon, geom[1][-1].y AS lat
FROM dim_street_segments WHERE len(geom) = 1 AND len(geom[1]) >= 1
