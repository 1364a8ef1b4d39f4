SELECT * FROM stage_collisions
