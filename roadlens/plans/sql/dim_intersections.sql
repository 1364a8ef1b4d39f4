SELECT * FROM dim_intersections
