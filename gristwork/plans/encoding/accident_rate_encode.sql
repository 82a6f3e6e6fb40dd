WITH
-- include plans/dated_rows.sql
known AS (
    SELECT * FROM dated_accidents WHERE COLUMNS(*)::VARCHAR IS DISTINCT FROM 'UNKNOWN'
),
rates AS (
    SELECT crash_id, column_name,
           round_even(100 * count(*) FILTER (crash_type = 'INJURY OR TOW') OVER alike
                      / nullif(count(crash_type) OVER alike, 0), 0) / 100 AS code
    FROM known UNPIVOT (category FOR column_name IN (
        first_crash_type, traffic_control_device, trafficway_type, alignment, roadway_surface_cond, road_defect,
        prim_contributory_cause))
    WINDOW alike AS (PARTITION BY column_name, category)
),
ordered AS (
    SELECT crash_id, column_name, category FROM known UNPIVOT (category FOR column_name IN (
        intersection_related_i, lighting_condition, damage, most_severe_injury, crash_type))
),
ordinals AS (
    SELECT crash_id, column_name,
           CASE WHEN bool_and(code_value IS NOT NULL) OVER (PARTITION BY column_name) THEN code_value
                ELSE dense_rank() OVER (PARTITION BY column_name ORDER BY category) - 1 END AS code
    FROM ordered LEFT JOIN code_maps USING (column_name, category)
),
codes AS (
    SELECT crash_id, map(list(column_name), list(code)) AS code FROM (FROM rates UNION ALL FROM ordinals) GROUP BY ALL
),
weathers AS (
    SELECT coalesce(list_sort(list(DISTINCT weather_condition)), []) AS weathers
    FROM known WHERE weather_condition IS NOT NULL
),
angled AS (
    SELECT *, [CASE WHEN pair[2] = 0 THEN 0 * pair[1] ELSE 2 * pi() * pair[1] / pair[2] END FOR pair IN [
        [crash_hour, max(crash_hour) OVER ()],
        [crash_day_of_week, max(crash_day_of_week) OVER ()],
        [crash_month, max(crash_month) OVER ()]]] AS angle
    FROM known
)
SELECT crash_id, epoch(moment)::BIGINT AS crash_date, code['first_crash_type'] AS first_crash_type,
       code['traffic_control_device'] AS traffic_control_device, code['trafficway_type'] AS trafficway_type,
       code['alignment'] AS alignment, code['roadway_surface_cond'] AS roadway_surface_cond,
       code['road_defect'] AS road_defect, code['prim_contributory_cause'] AS prim_contributory_cause,
       code['intersection_related_i'] AS intersection_related_i, code['lighting_condition'] AS lighting_condition,
       code['damage'] AS damage, code['most_severe_injury'] AS most_severe_injury,
       [one IS NOT DISTINCT FROM weather_condition FOR one IN weathers] AS weather_flags,
       num_units, COLUMNS('^injuries_'),
       round(sin(angle[1]), 6) AS crash_hour_sin, round(cos(angle[1]), 6) AS crash_hour_cos,
       round(sin(angle[2]), 6) AS crash_day_of_week_sin, round(cos(angle[2]), 6) AS crash_day_of_week_cos,
       round(sin(angle[3]), 6) AS crash_month_sin, round(cos(angle[3]), 6) AS crash_month_cos,
       code['crash_type'] AS crash_type
FROM angled LEFT JOIN codes USING (crash_id), weathers
