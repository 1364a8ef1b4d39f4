SELECT * FROM crash_segment_pairs_within_radius
