-- The city tables in plain SQL over the four source tables, as an independent statement of
-- what the Spark jobs compute. Distances are measured by brute force over every edge, with
-- no grid, so that these results also check the grid join. Equal distances go to the
-- lowest segment id, then the lowest point, as in the Spark jobs.
stage_collisions AS (
    SELECT CAST(collision_id AS BIGINT) AS collision_id,
           CAST(strptime(crash_date, '%m/%d/%Y') AS DATE) AS crash_date,
           crash_time,
           CAST(latitude AS DOUBLE) AS lat,
           CAST(longitude AS DOUBLE) AS lon,
           borough,
           contributing_factor_vehicle_1 AS factor_1,
           contributing_factor_vehicle_2 AS factor_2,
           contributing_factor_vehicle_3 AS factor_3,
           contributing_factor_vehicle_4 AS factor_4,
           contributing_factor_vehicle_5 AS factor_5,
           CAST(number_of_persons_injured AS INTEGER) AS persons_injured,
           CAST(number_of_persons_killed AS INTEGER) AS persons_killed
    FROM collisions
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
stage_street_segments AS (
    SELECT CAST(physicalid AS BIGINT) AS segment_id,
           geom,
           CASE WHEN rw_type BETWEEN 1 AND 14 THEN
               (['street', 'highway', 'bridge', 'tunnel', 'boardwalk', 'path_trail', 'step_street',
                 'driveway', 'ramp', 'alley', 'unknown', 'non_physical', 'u_turn', 'ferry_route'])[rw_type]
           END AS roadway_type,
           CAST(number_tra AS INTEGER) AS number_of_travel_lanes,
           CAST(posted_spe AS INTEGER) AS speed_limit,
           CASE WHEN trafdir IN ('FT', 'TF') THEN TRUE WHEN trafdir = 'TW' THEN FALSE END AS one_way,
           full_stree AS full_street_name,
           CASE WHEN boroughcod BETWEEN 1 AND 5 THEN
               (['manhattan', 'bronx', 'brooklyn', 'queens', 'staten_island'])[boroughcod]
           END AS borough,
           CASE WHEN bike_lane BETWEEN 1 AND 11 THEN
               (['protected', 'painted', 'sharrow', 'link', 'protected_and_painted',
                 'painted_and_sharrow', 'stairs', 'protected_and_sharrow', 'painted_and_protected',
                 'sharrow_and_protected', 'sharrow_and_painted'])[bike_lane]
           END AS bike_lane
    FROM (SELECT *, row_number() OVER (PARTITION BY physicalid ORDER BY record_no) AS rn
          FROM street_segments WHERE physicalid IS NOT NULL)
    WHERE rn = 1
),
dim_street_segments AS (
    SELECT segment_id, roadway_type, geom, number_of_travel_lanes, speed_limit, one_way,
           full_street_name, borough, bike_lane
    FROM stage_street_segments
    WHERE roadway_type IN ('street', 'highway', 'ramp', 'alley', 'driveway')
),
seg_parts AS (
    SELECT segment_id, roadway_type, unnest(geom) AS part
    FROM dim_street_segments WHERE geom IS NOT NULL
),
seg_edges AS (
    SELECT segment_id, roadway_type,
           part[i].x AS x0, part[i].y AS y0,
           part[least(i + 1, len(part))].x AS x1, part[least(i + 1, len(part))].y AS y1
    FROM seg_parts, range(1, greatest(len(part), 2)) AS r(i)
    WHERE len(part) > 0
),
cand_near AS (
    SELECT c.collision_id, c.lon, c.lat, e.segment_id, e.roadway_type,
           e.x0, e.y0, e.x1, e.y1, e.x1 - e.x0 AS dx, e.y1 - e.y0 AS dy
    FROM stage_collisions c JOIN seg_edges e
      ON c.lon BETWEEN least(e.x0, e.x1) - 0.0011 AND greatest(e.x0, e.x1) + 0.0011
     AND c.lat BETWEEN least(e.y0, e.y1) - 0.0011 AND greatest(e.y0, e.y1) + 0.0011
),
cand_len AS (SELECT *, dx * dx + dy * dy AS len2 FROM cand_near),
cand_t AS (
    SELECT *, CASE WHEN len2 = 0 THEN NULL
                   ELSE ((lon - x0) * dx + (lat - y0) * dy) / len2 END AS t
    FROM cand_len
),
cand AS (
    SELECT collision_id, lon, lat, segment_id, roadway_type,
           CASE WHEN len2 = 0 OR t <= 0 THEN sqrt((lon - x0) * (lon - x0) + (lat - y0) * (lat - y0))
                WHEN t >= 1 THEN sqrt((lon - x1) * (lon - x1) + (lat - y1) * (lat - y1))
                ELSE sqrt((lon - (x0 + t * dx)) * (lon - (x0 + t * dx))
                          + (lat - (y0 + t * dy)) * (lat - (y0 + t * dy)))
           END AS distance
    FROM cand_t
),
crash_segment_pairs_within_radius AS (
    SELECT collision_id, lon, lat, segment_id, min(distance) AS distance
    FROM cand WHERE distance <= CAST(0.001 AS DOUBLE)
    GROUP BY collision_id, lon, lat, segment_id
),
geocode_collisions AS (
    SELECT collision_id, {'x': lon, 'y': lat} AS crash_point, segment_id, roadway_type
    FROM (SELECT *, row_number() OVER (PARTITION BY collision_id
                                       ORDER BY distance, segment_id, lon, lat) AS rn
          FROM cand WHERE distance <= CAST(0.001 AS DOUBLE))
    WHERE rn = 1
),
crash_factors_unpivoted AS (
    SELECT collision_id, contributing_factor
    FROM (UNPIVOT (SELECT collision_id, COLUMNS('^factor_[1-5]$') FROM stage_collisions)
          ON COLUMNS('^factor_') INTO NAME vehicle VALUE contributing_factor)
    WHERE contributing_factor <> 'Unspecified'
),
fct_crash_factors AS (
    SELECT DISTINCT collision_id, contributing_factor FROM crash_factors_unpivoted
),
fct_crashes_enriched AS (
    SELECT s.collision_id, s.crash_date, s.crash_time, g.crash_point, g.segment_id,
           s.persons_injured, s.persons_killed
    FROM stage_collisions s JOIN geocode_collisions g ON s.collision_id = g.collision_id
),
crash_severity AS (
    -- Per matched crash id: largest severity and casualty counts over its fact rows.
    SELECT collision_id, any_value(segment_id) AS segment_id,
           max(5 * persons_killed + persons_injured) AS severity,
           max(persons_injured) AS persons_injured,
           max(persons_killed) AS persons_killed
    FROM fct_crashes_enriched GROUP BY collision_id
),
stage_pavement_ratings AS (
    SELECT list_transform(regexp_extract_all(the_geom, '\(([^()]*)\)', 1),
               lambda p: list_transform(string_split_regex(trim(p), '\s*,\s*'),
                   lambda v: {'x': CAST(string_split_regex(trim(v), '\s+')[1] AS DOUBLE),
                         'y': CAST(string_split_regex(trim(v), '\s+')[2] AS DOUBLE)})) AS geom,
           oft_code,
           CASE WHEN system_rating = 0 THEN NULL ELSE system_rating END AS system_rating,
           CASE WHEN system_rating >= 9 THEN 'excellent' WHEN system_rating >= 7 THEN 'good'
                WHEN system_rating >= 5 THEN 'fair' WHEN system_rating >= 3 THEN 'poor'
                WHEN system_rating > 0 THEN 'very_poor' END AS rating_tier,
           non_rating_reason, borough_name AS borough, on_street_name, road_type,
           CAST(inspection_time AS TIMESTAMP) AS inspection_time
    FROM pavement_ratings
),
dedupe_traffic_counts AS (
    SELECT count_id, request_id, segment_id, count_ts, direction, volume, boro, street
    FROM (SELECT *, row_number() OVER (PARTITION BY request_id, segment_id, count_ts, direction
                                       ORDER BY count_id, volume, boro, street) AS rn
          FROM traffic_counts)
    WHERE rn = 1
),
dim_intersections AS (
    SELECT md5(CAST(lon AS VARCHAR) || '|' || CAST(lat AS VARCHAR)) AS intersection_id, lon, lat, borough,
           CASE WHEN has_null THEN list_append(names, NULL) ELSE names END AS street_names
    FROM (SELECT p.x AS lon, p.y AS lat, min(borough) AS borough,
                 list_sort(list_distinct(list(full_street_name))) AS names,
                 bool_or(full_street_name IS NULL) AS has_null
          FROM (SELECT geom[1][1] AS p, full_street_name, borough FROM dim_street_segments
                WHERE len(geom) = 1 AND len(geom[1]) >= 1
                UNION ALL
                SELECT geom[1][-1] AS p, full_street_name, borough FROM dim_street_segments
                WHERE len(geom) = 1 AND len(geom[1]) >= 1)
          GROUP BY p.x, p.y
          HAVING count(DISTINCT full_street_name) >= 2)
),
link_pavement_to_segments AS (
    -- Rating parts equal to a segment part read forwards or backwards.
    SELECT r.oft_code, r.inspection_time, r.system_rating, r.rating_tier, s.segment_id
    FROM (SELECT row_number() OVER () AS rid, * FROM stage_pavement_ratings) r,
         (SELECT DISTINCT s.segment_id, part FROM stage_street_segments s, unnest(s.geom) AS u(part)
          WHERE len(part) > 0) s
    WHERE len(r.geom) > 0
      AND (list_contains(r.geom, s.part) OR list_contains(r.geom, list_reverse(s.part)))
    GROUP BY r.rid, r.oft_code, r.inspection_time, r.system_rating, r.rating_tier, s.segment_id
),
corridor_rows AS (
    SELECT f.collision_id, f.segment_id, 5 * f.persons_killed + f.persons_injured AS severity,
           cf.contributing_factor
    FROM fct_crashes_enriched f JOIN fct_crash_factors cf ON f.collision_id = cf.collision_id
),
dangerous_corridors AS (
    SELECT t.segment_id, d.full_street_name, d.roadway_type, d.speed_limit, d.bike_lane,
           CAST(t.crash_count AS BIGINT) AS crash_count,
           CAST(t.total_severity_score AS BIGINT) AS total_severity_score,
           CAST(r.factor_rank AS BIGINT) AS factor_rank, r.contributing_factor,
           CAST(r.factor_crash_count AS BIGINT) AS factor_crash_count
    FROM (SELECT segment_id, count(DISTINCT collision_id) AS crash_count, sum(severity) AS total_severity_score
          FROM corridor_rows WHERE severity > 0 GROUP BY segment_id) t
    JOIN (SELECT segment_id, contributing_factor, factor_crash_count,
                 rank() OVER (PARTITION BY segment_id ORDER BY factor_crash_count DESC) AS factor_rank
          FROM (SELECT segment_id, contributing_factor, count(DISTINCT collision_id) AS factor_crash_count
                FROM corridor_rows GROUP BY segment_id, contributing_factor)) r ON t.segment_id = r.segment_id
    JOIN dim_street_segments d ON t.segment_id = d.segment_id
    WHERE r.factor_rank <= 3
),
rate_rows AS (
    SELECT f.collision_id, cf.contributing_factor, d.bike_lane,
           CAST(d.speed_limit AS VARCHAR) AS speed_text, d.roadway_type
    FROM fct_crashes_enriched f
    JOIN fct_crash_factors cf ON f.collision_id = cf.collision_id
    JOIN dim_street_segments d ON f.segment_id = d.segment_id
),
factor_contributions AS (
    SELECT attribute_name, attribute_value, contributing_factor,
           CAST(crash_count AS BIGINT) AS crash_count, CAST(segment_count AS BIGINT) AS segment_count,
           sign(rate * 10000.0) * floor(abs(rate * 10000.0) + 0.5) / 10000.0 AS crash_rate,
           sign(baseline * 10000.0) * floor(abs(baseline * 10000.0) + 0.5) / 10000.0 AS baseline_rate,
           sign(rate / baseline * 100.0) * floor(abs(rate / baseline * 100.0) + 0.5) / 100.0 AS rate_ratio
    FROM (SELECT c.*, s.segment_count, CAST(c.crash_count AS DOUBLE) / s.segment_count AS rate,
                 CAST((SELECT count(DISTINCT collision_id) FROM rate_rows) AS DOUBLE)
                     / (SELECT count(DISTINCT segment_id) FROM dim_street_segments) AS baseline
          FROM (SELECT attribute_name, attribute_value, contributing_factor,
                       count(DISTINCT collision_id) AS crash_count
                FROM (SELECT collision_id, contributing_factor, 'bike_lane' AS attribute_name,
                             bike_lane AS attribute_value FROM rate_rows
                      UNION ALL SELECT collision_id, contributing_factor, 'speed_limit', speed_text FROM rate_rows
                      UNION ALL SELECT collision_id, contributing_factor, 'road_class', roadway_type FROM rate_rows)
                WHERE attribute_value IS NOT NULL GROUP BY ALL) c
          JOIN (SELECT attribute_name, attribute_value, count(*) AS segment_count
                FROM (SELECT 'bike_lane' AS attribute_name, bike_lane AS attribute_value FROM dim_street_segments
                      UNION ALL SELECT 'speed_limit', CAST(speed_limit AS VARCHAR) FROM dim_street_segments
                      UNION ALL SELECT 'road_class', roadway_type FROM dim_street_segments)
                WHERE attribute_value IS NOT NULL GROUP BY ALL) s
            ON c.attribute_name = s.attribute_name AND c.attribute_value = s.attribute_value)
)

