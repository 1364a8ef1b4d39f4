SELECT * FROM geocode_collisions
