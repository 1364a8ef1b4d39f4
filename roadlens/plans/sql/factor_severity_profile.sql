-- Injury and fatal crash counts and mean severity per factor among matched crashes.
SELECT f.contributing_factor, count(*) AS crash_count,
       count(*) FILTER (WHERE c.severity > 0) AS injury_crash_count,
       count(*) FILTER (WHERE c.persons_killed > 0) AS fatal_crash_count,
       avg(c.severity) AS mean_severity
FROM fct_crash_factors f JOIN crash_severity c ON f.collision_id = c.collision_id
GROUP BY f.contributing_factor
