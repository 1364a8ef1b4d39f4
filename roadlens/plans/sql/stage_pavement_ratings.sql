SELECT * FROM stage_pavement_ratings
