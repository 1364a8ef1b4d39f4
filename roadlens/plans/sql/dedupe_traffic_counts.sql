SELECT * FROM dedupe_traffic_counts
