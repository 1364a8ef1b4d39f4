-- Final daily report counts and injuries per reported borough.
SELECT CAST(strptime(crash_date, '%m/%d/%Y') AS DATE) AS crash_date, borough, count(*) AS report_count,
       CAST(sum(number_of_persons_injured) AS BIGINT) AS injured
FROM collisions GROUP BY 1, 2
