SELECT * FROM link_pavement_to_segments
