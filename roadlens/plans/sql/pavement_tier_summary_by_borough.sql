-- Inspections and mean rating per normalized borough and tier.
SELECT lower(regexp_replace(borough, '^\s+|\s+$', '', 'g')) AS borough, rating_tier,
       count(*) AS inspection_count, avg(system_rating) AS mean_rating
FROM stage_pavement_ratings GROUP BY 1, 2
