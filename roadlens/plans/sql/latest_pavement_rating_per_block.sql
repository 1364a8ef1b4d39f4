-- Each block's latest inspection and its number of distinct inspections.
, timed AS (SELECT * FROM stage_pavement_ratings WHERE inspection_time IS NOT NULL)
, latest AS (
    SELECT *, row_number() OVER (PARTITION BY oft_code
                                 ORDER BY inspection_time DESC, system_rating ASC NULLS LAST) AS rn
    FROM timed
), counts AS (SELECT oft_code, count(DISTINCT inspection_time) AS n FROM timed GROUP BY oft_code)
SELECT l.oft_code, l.inspection_time AS latest_inspection_time, l.system_rating, l.rating_tier,
       c.n AS inspection_count
FROM latest l JOIN counts c ON l.oft_code = c.oft_code WHERE l.rn = 1
