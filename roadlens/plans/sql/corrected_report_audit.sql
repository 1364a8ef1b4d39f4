-- Crash ids exported more than once with different values, and the columns that differ.
, repeated AS (SELECT collision_id FROM collisions GROUP BY collision_id HAVING count(*) > 1)
, per_id AS (
    SELECT c.collision_id, count(*) AS report_rows,
           count(DISTINCT (crash_date, crash_time, borough, zip_code, latitude, longitude, on_street_name, cross_street_name, number_of_persons_injured, number_of_persons_killed, contributing_factor_vehicle_1, contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4, contributing_factor_vehicle_5, vehicle_type_code_1, vehicle_type_code_2)) AS version_count,
           count(DISTINCT crash_date) + max(CASE WHEN crash_date IS NULL THEN 1 ELSE 0 END) AS n_crash_date,
           count(DISTINCT crash_time) + max(CASE WHEN crash_time IS NULL THEN 1 ELSE 0 END) AS n_crash_time,
           count(DISTINCT borough) + max(CASE WHEN borough IS NULL THEN 1 ELSE 0 END) AS n_borough,
           count(DISTINCT zip_code) + max(CASE WHEN zip_code IS NULL THEN 1 ELSE 0 END) AS n_zip_code,
           count(DISTINCT latitude) + max(CASE WHEN latitude IS NULL THEN 1 ELSE 0 END) AS n_latitude,
           count(DISTINCT longitude) + max(CASE WHEN longitude IS NULL THEN 1 ELSE 0 END) AS n_longitude,
           count(DISTINCT on_street_name) + max(CASE WHEN on_street_name IS NULL THEN 1 ELSE 0 END) AS n_on_street_name,
           count(DISTINCT cross_street_name) + max(CASE WHEN cross_street_name IS NULL THEN 1 ELSE 0 END) AS n_cross_street_name,
           count(DISTINCT number_of_persons_injured) + max(CASE WHEN number_of_persons_injured IS NULL THEN 1 ELSE 0 END) AS n_number_of_persons_injured,
           count(DISTINCT number_of_persons_killed) + max(CASE WHEN number_of_persons_killed IS NULL THEN 1 ELSE 0 END) AS n_number_of_persons_killed,
           count(DISTINCT contributing_factor_vehicle_1) + max(CASE WHEN contributing_factor_vehicle_1 IS NULL THEN 1 ELSE 0 END) AS n_contributing_factor_vehicle_1,
           count(DISTINCT contributing_factor_vehicle_2) + max(CASE WHEN contributing_factor_vehicle_2 IS NULL THEN 1 ELSE 0 END) AS n_contributing_factor_vehicle_2,
           count(DISTINCT contributing_factor_vehicle_3) + max(CASE WHEN contributing_factor_vehicle_3 IS NULL THEN 1 ELSE 0 END) AS n_contributing_factor_vehicle_3,
           count(DISTINCT contributing_factor_vehicle_4) + max(CASE WHEN contributing_factor_vehicle_4 IS NULL THEN 1 ELSE 0 END) AS n_contributing_factor_vehicle_4,
           count(DISTINCT contributing_factor_vehicle_5) + max(CASE WHEN contributing_factor_vehicle_5 IS NULL THEN 1 ELSE 0 END) AS n_contributing_factor_vehicle_5,
           count(DISTINCT vehicle_type_code_1) + max(CASE WHEN vehicle_type_code_1 IS NULL THEN 1 ELSE 0 END) AS n_vehicle_type_code_1,
           count(DISTINCT vehicle_type_code_2) + max(CASE WHEN vehicle_type_code_2 IS NULL THEN 1 ELSE 0 END) AS n_vehicle_type_code_2
    FROM collisions c JOIN repeated r ON c.collision_id = r.collision_id
    GROUP BY c.collision_id
)
SELECT collision_id, version_count, report_rows,
       list_sort(list_filter([
        CASE WHEN n_crash_date > 1 THEN 'crash_date' END,
        CASE WHEN n_crash_time > 1 THEN 'crash_time' END,
        CASE WHEN n_borough > 1 THEN 'borough' END,
        CASE WHEN n_zip_code > 1 THEN 'zip_code' END,
        CASE WHEN n_latitude > 1 THEN 'latitude' END,
        CASE WHEN n_longitude > 1 THEN 'longitude' END,
        CASE WHEN n_on_street_name > 1 THEN 'on_street_name' END,
        CASE WHEN n_cross_street_name > 1 THEN 'cross_street_name' END,
        CASE WHEN n_number_of_persons_injured > 1 THEN 'number_of_persons_injured' END,
        CASE WHEN n_number_of_persons_killed > 1 THEN 'number_of_persons_killed' END,
        CASE WHEN n_contributing_factor_vehicle_1 > 1 THEN 'contributing_factor_vehicle_1' END,
        CASE WHEN n_contributing_factor_vehicle_2 > 1 THEN 'contributing_factor_vehicle_2' END,
        CASE WHEN n_contributing_factor_vehicle_3 > 1 THEN 'contributing_factor_vehicle_3' END,
        CASE WHEN n_contributing_factor_vehicle_4 > 1 THEN 'contributing_factor_vehicle_4' END,
        CASE WHEN n_contributing_factor_vehicle_5 > 1 THEN 'contributing_factor_vehicle_5' END,
        CASE WHEN n_vehicle_type_code_1 > 1 THEN 'vehicle_type_code_1' END,
        CASE WHEN n_vehicle_type_code_2 > 1 THEN 'vehicle_type_code_2' END
       ], lambda x: x IS NOT NULL)) AS changed_columns
FROM per_id WHERE version_count >= 2
