SELECT * FROM stage_street_segments
