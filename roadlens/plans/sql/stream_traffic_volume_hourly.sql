-- Final hourly volume per segment and direction over deduplicated, valid measurements.
SELECT segment_id, direction, date_trunc('hour', count_ts) AS hour_start, count(*) AS bins,
       CAST(sum(volume) AS BIGINT) AS volume
FROM dedupe_traffic_counts WHERE volume IS NOT NULL AND volume >= 0
GROUP BY 1, 2, 3
