-- Crashes per million vehicles on counted driveable segments.
, volumes AS (
    SELECT segment_id, sum(volume) / count(DISTINCT count_ts) * 96.0 AS avg_daily_volume
    FROM dedupe_traffic_counts WHERE volume IS NOT NULL AND volume >= 0 GROUP BY segment_id
), crashes AS (
    SELECT segment_id, count(DISTINCT collision_id) AS n FROM fct_crashes_enriched GROUP BY segment_id
)
SELECT v.segment_id, d.roadway_type, CAST(coalesce(c.n, 0) AS BIGINT) AS crash_count, v.avg_daily_volume,
       CASE WHEN v.avg_daily_volume <> 0
            THEN coalesce(c.n, 0) / (v.avg_daily_volume * 1826.0 / 1000000.0) END AS crashes_per_million_vehicles
FROM volumes v JOIN dim_street_segments d ON v.segment_id = d.segment_id
LEFT JOIN crashes c ON v.segment_id = c.segment_id
