-- Average daily volume per counted segment.
SELECT segment_id, count(DISTINCT count_ts) AS bin_count, CAST(sum(volume) AS BIGINT) AS total_volume,
       sum(volume) / count(DISTINCT count_ts) * 96.0 AS avg_daily_volume
FROM dedupe_traffic_counts WHERE volume IS NOT NULL AND volume >= 0
GROUP BY segment_id
