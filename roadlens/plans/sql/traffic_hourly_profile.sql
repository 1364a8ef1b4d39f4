-- Mean 15-minute volume by road class and hour.
SELECT d.roadway_type, CAST(hour(t.count_ts) AS INTEGER) AS hour, count(*) AS bin_count,
       avg(t.volume) AS mean_volume
FROM dedupe_traffic_counts t JOIN dim_street_segments d ON t.segment_id = d.segment_id
WHERE t.volume IS NOT NULL AND t.volume >= 0
GROUP BY 1, 2
