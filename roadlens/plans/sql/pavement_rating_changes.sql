-- Change in rating between consecutive inspections of each block.
, per_time AS (
    SELECT oft_code, inspection_time, min(system_rating) AS system_rating
    FROM stage_pavement_ratings
    WHERE inspection_time IS NOT NULL AND system_rating IS NOT NULL
    GROUP BY oft_code, inspection_time
), with_prev AS (
    SELECT *, lag(inspection_time) OVER (PARTITION BY oft_code ORDER BY inspection_time) AS previous_time,
              lag(system_rating) OVER (PARTITION BY oft_code ORDER BY inspection_time) AS previous_rating
    FROM per_time
)
SELECT oft_code, inspection_time, system_rating, previous_time, previous_rating,
       system_rating - previous_rating AS rating_change
FROM with_prev WHERE previous_time IS NOT NULL
