SELECT * FROM dim_street_segments
