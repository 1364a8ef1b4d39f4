-- Yearly crashes citing each factor and their share of the year's crashes with a factor.
, id_years AS (SELECT DISTINCT collision_id, year(crash_date) AS year FROM stage_collisions)
, cited AS (
    SELECT f.contributing_factor, y.year, f.collision_id
    FROM fct_crash_factors f JOIN id_years y ON f.collision_id = y.collision_id
), per_year AS (SELECT year, count(DISTINCT collision_id) AS n FROM cited GROUP BY year)
SELECT c.contributing_factor, CAST(c.year AS INTEGER) AS year, count(DISTINCT c.collision_id) AS crash_count,
       count(DISTINCT c.collision_id) / any_value(p.n) AS share
FROM cited c JOIN per_year p ON c.year = p.year
GROUP BY c.contributing_factor, c.year
