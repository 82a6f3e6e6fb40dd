WITH cells AS (
    SELECT * FROM crash_features
    UNPIVOT INCLUDE NULLS (x FOR feature IN (* EXCLUDE (record_id, split_name, crash_type)))
),
modes AS (
    SELECT feature, first(x ORDER BY n DESC, x) AS fill
    FROM (SELECT feature, x, count(*) AS n FROM cells WHERE split_name = 'train' AND x IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
filled AS (
    SELECT cells.* REPLACE (coalesce(x, fill) AS x) FROM cells LEFT JOIN modes USING (feature)
),
moments AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation FROM filled WHERE split_name = 'train' GROUP BY ALL
),
scaled AS (
    SELECT filled.* REPLACE (CASE WHEN deviation = 0 THEN 0 ELSE (x - mean) / deviation END AS x)
    FROM filled LEFT JOIN moments USING (feature)
)
SELECT * EXCLUDE crash_type, crash_type
FROM scaled PIVOT (first(x) FOR feature IN (
    crash_date, weather_condition, lighting_condition, first_crash_type, trafficway_type, roadway_surface_cond,
    road_defect, intersection_related_i, damage, prim_contributory_cause, num_units, alignment_curvature,
    alignment_grade, traffic_control_device_group, crash_hour_sin, crash_hour_cos, crash_day_of_week_sin,
    crash_day_of_week_cos, crash_month_sin, crash_month_cos))
