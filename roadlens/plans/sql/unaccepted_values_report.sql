-- Values outside each column's accepted list, with their row counts.
, checked AS (
    SELECT 'stage_street_segments' AS model, 'roadway_type' AS column_name, roadway_type AS value
    FROM stage_street_segments
    WHERE roadway_type NOT IN ('street', 'highway', 'bridge', 'tunnel', 'boardwalk', 'path_trail',
        'step_street', 'driveway', 'ramp', 'alley', 'unknown', 'non_physical', 'u_turn', 'ferry_route')
    UNION ALL
    SELECT 'stage_street_segments', 'borough', borough FROM stage_street_segments
    WHERE borough NOT IN ('manhattan', 'bronx', 'brooklyn', 'queens', 'staten_island')
    UNION ALL
    SELECT 'stage_street_segments', 'bike_lane', bike_lane FROM stage_street_segments
    WHERE bike_lane NOT IN ('protected', 'painted', 'sharrow', 'link', 'protected_and_painted',
        'painted_and_sharrow', 'stairs', 'protected_and_sharrow', 'painted_and_protected',
        'sharrow_and_protected', 'sharrow_and_painted')
    UNION ALL
    SELECT 'dim_street_segments', 'roadway_type', roadway_type FROM dim_street_segments
    WHERE roadway_type NOT IN ('street', 'highway', 'ramp', 'alley', 'driveway')
    UNION ALL
    SELECT 'factor_contributions', 'attribute_name', attribute_name FROM factor_contributions
    WHERE attribute_name NOT IN ('bike_lane', 'speed_limit', 'road_class')
)
SELECT model, column_name, value, count(*) AS row_count FROM checked GROUP BY ALL
