-- Matched crashes by hour and road class, with the injury share.
, hour_rows AS (
    SELECT f.collision_id, CAST(split_part(f.crash_time, ':', 1) AS INTEGER) AS hour,
           g.roadway_type AS road_class,
           coalesce(CAST((f.persons_injured + f.persons_killed) > 0 AS INTEGER), 0) AS hurt
    FROM fct_crashes_enriched f JOIN geocode_collisions g ON f.collision_id = g.collision_id
), per_crash AS (
    SELECT hour, road_class, collision_id, max(hurt) AS hurt FROM hour_rows GROUP BY ALL
)
SELECT hour, road_class, count(*) AS crash_count, CAST(sum(hurt) AS BIGINT) AS injury_crash_count,
       sum(hurt) / count(*) AS injury_share
FROM per_crash GROUP BY hour, road_class
