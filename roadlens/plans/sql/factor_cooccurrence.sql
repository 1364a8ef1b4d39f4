-- Pairs of different factors cited in one crash.
SELECT a.contributing_factor AS factor_a, b.contributing_factor AS factor_b,
       count(DISTINCT a.collision_id) AS crash_count
FROM fct_crash_factors a JOIN fct_crash_factors b
  ON a.collision_id = b.collision_id AND a.contributing_factor < b.contributing_factor
GROUP BY 1, 2
